"""SentencePiece encoding and decoding with a Viterbi search shared between words.

No piece goes on after a word's end, so each marked word (its spaces written as U+2581, then its
characters) is encoded once.  A batch's distinct words are sorted, which puts them in the order of a
depth-first walk through their trie: each word takes over the search states of the prefix that it
shares with the word before and only goes on from there.

For a unigram vocabulary a state is the best score of any segmentation up to there.  For a BPE
vocabulary a segmentation is allowed if no merge joins characters across its piece borders, which can
be told from neighbouring pieces alone; exactly one is allowed for each prefix, and it is the one that
merging gives.  So the ids are those of the SentencePiece library for either kind.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.llm.text_arrays import SLICE_BYTES, cut_at_spaces, in_slices, joined_bytes, prefix_sums, span_hashes, tidy, unlike

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"

#: In place of a prefix's last piece: there is none yet, or its last character is in no piece.
_START, _UNKNOWN = -2, -1

#: Words and piece pairs that a task remembers between batches.
_REMEMBERED = 400_000

#: Bytes of text encoded at a time.
_SLICE = SLICE_BYTES // 2


@dataclass
class Vocabulary:
    """Pieces with their ids and scores; ``merges`` tells a BPE vocabulary from a unigram one.

    ``byte_ids`` has the ids of the 256 byte pieces, or is empty; then unknown characters get
    ``unknown_id``.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    merges: bool
    byte_ids: list[int] = field(default_factory=list)
    unknown_id: int = 0

    def __post_init__(self):
        self.names = {i: piece for piece, i in self.ids.items()}
        self.beginnings = dict.fromkeys((p[:n] for p in self.ids for n in range(1, len(p))), -1) | self.ids
        self.worst = min(self.scores.values(), default=0.0) - 10
        self._known: dict[bytes, tuple[int, ...]] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._edges: dict[str, tuple[list[str], list[str]]] = {}

    def __getstate__(self):
        return self.__dict__ | {"_known": {}, "_apart": {}, "_edges": {}}

    def merged(self, text: str) -> Iterator[list[str]]:
        """The characters, then what is left after each merge of the best-scored neighbours, leftmost first."""
        parts = list(text)
        yield parts
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in pairwise(parts)]
            at = joined.index(best := max(joined))
            if best == -np.inf:
                return
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
            yield parts

    def _edges_of(self, piece: str) -> tuple[list[str], list[str]]:
        """What stands first and what stands last in the piece while it is merged, from characters on."""
        if piece not in self._edges:
            steps = list(self.merged(piece))
            self._edges[piece] = [list(dict.fromkeys(parts[side] for parts in steps)) for side in (0, -1)]
        return self._edges[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging both together leaves these pieces; ``left`` is empty at a word's start."""
        if not left or left[-1] == right[0] == MARK:  # runs of spaces have pieces of equal scores
            return list(self.merged(left + right))[-1] == [p for p in (left, right) if p]
        ends, starts, score = self._edges_of(left)[1], self._edges_of(right)[0], self.scores.get
        if ends[-1] != left or starts[-1] != right:
            return False
        i = j = 0
        while True:  # both sides grow by their best merge, unless one across the border is better
            grown = score(ends[i + 1]) if i + 1 < len(ends) else -np.inf, score(starts[j + 1]) if j + 1 < len(starts) else -np.inf
            across = score(ends[i] + starts[j], -np.inf)
            if across > -np.inf and (across > grown[0] and across >= grown[1]):
                return False
            if grown[0] == grown[1] == -np.inf:
                return True
            i, j = (i + 1, j) if grown[0] >= grown[1] else (i, j + 1)

    def encode_words(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """Piece ids of distinct marked words."""
        out, before = {}, ""
        begins, apart, scores, names = self.beginnings.get, self._apart, self.scores, self.names
        # For each prefix: its score, last piece and ids, and where pieces that may still go on have begun.
        score, last, ids, open_starts = [0.0], [_START], [()], [[]]
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            for states in (score, last, ids, open_starts):
                del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best, piece, start, still_open = -np.inf, _UNKNOWN, end - 1, []
                for at in (*open_starts[-1], end - 1):
                    found = begins(word[at:end])
                    if found is None:
                        continue
                    still_open.append(at)
                    if found < 0 or best == 0.0:
                        continue
                    if not self.merges:
                        total = score[at] + scores[names[found]]
                        if total > best:
                            best, piece, start = total, found, at
                        continue
                    pair = last[at], found
                    good = apart.get(pair)
                    if good is None:
                        good = apart[pair] = pair[0] == _UNKNOWN or self._stay_apart(names.get(pair[0], ""), names[found])
                    if good:
                        best, piece, start = 0.0, found, at
                if not self.merges and score[-1] + self.worst > best:
                    best, piece, start = score[-1] + self.worst, _UNKNOWN, end - 1
                score.append(best)
                last.append(piece)
                ids.append(ids[start] + ((piece,) if piece >= 0 else self._unknown(word[end - 1])))
                open_starts.append(still_open)
            out[word], before = ids[-1], word
        return out

    def _unknown(self, character: str) -> tuple[int, ...]:
        return tuple(self.byte_ids[b] for b in character.encode()) if self.byte_ids else (self.unknown_id,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Piece ids of whole texts."""
        data, offsets = joined_bytes(texts, before=b" ")
        space, line = data == ord(" "), data == ord("\n")
        begins = line | (space & ~np.roll(space, 1)) | np.roll(line, 1)
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        text = np.searchsorted(offsets, starts, "right") - 1
        own = (ends < offsets[text + 1]) & (np.diff(offsets)[text] > 2)  # not the line end put after each text
        starts, ends, text = starts[own], ends[own], text[own]

        _, first, which = np.unique(span_hashes(prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
        other = unlike(data, starts, ends, first[which])  # words that share another one's hash
        which[other] = len(first) + np.arange(len(other))
        first = np.concatenate([first, other])
        if max(len(self._known), len(self._apart)) > _REMEMBERED:
            self._known.clear()
            self._apart.clear()
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        new = {word: word.decode().replace(" ", MARK) for word in words if word not in self._known}
        encoded = self.encode_words(set(new.values()))
        self._known.update((word, encoded[marked]) for word, marked in new.items())

        ids = [self._known[word] for word in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        n, at = sizes[which], (np.cumsum(sizes) - sizes)[which]
        flat = flat[np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())]
        ends = np.concatenate([[0], np.cumsum(np.bincount(text, n, minlength=len(texts)))]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, flat)

    def encode_slice(self, texts: pa.Array) -> pa.ListArray:
        """Piece ids of texts from :func:`in_slices`; a very long one is encoded part by part."""
        if len(texts) > 1 or pc.binary_length(texts)[0].as_py() < 2 * _SLICE:
            return self.encode(texts)
        ids = pa.concat_arrays([self.encode(pa.array([part])).values for part in cut_at_spaces(texts[0].as_py(), _SLICE)])
        return pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)

    def piece_bytes(self) -> list[bytes]:
        """What each id stands for."""
        out = [b""] * (1 + max([self.unknown_id, *self.ids.values(), *self.byte_ids]))
        out[self.unknown_id] = " ⁇ ".encode()
        for piece, i in self.ids.items():
            out[i] = piece.replace(MARK, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            out[i] = bytes([byte])
        return out


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file; by default that of the folder named by ``TOKENIZER_DIR``.

    The model must keep texts as they are but for the space put before them.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    every = range(model.get_piece_size())
    normal = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in normal]
    return Vocabulary(
        {model.id_to_piece(i): i for i in normal},
        {model.id_to_piece(i): s for i, s in zip(normal, scores, strict=True)},
        merges=all(s == int(s) for s in scores),  # the ranks of merges, not log probabilities
        byte_ids=[i for i in every if model.is_byte(i)],
        unknown_id=model.unk_id(),
    )


def encode(vocabulary: Vocabulary, text: Column) -> Column:
    """Each text's ``piece_ids``, an array of int, and the ``decoded`` text that they stand for.

    Empty texts have no ids; null has null for both.  One pass does both, so a task needs one Python
    process and one copy of the vocabulary.
    """
    shared = _broadcast(vocabulary)

    @F.arrow_udf("piece_ids array<int>, decoded string")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stands_for = shared.value.piece_bytes()

        def both(batch: pa.Array) -> pa.Array:
            parts = [pa.array([], pa.list_(pa.int32())), *map(shared.value.encode_slice, in_slices(batch, _SLICE))]
            ids = pa.concat_arrays(parts)
            null = batch.is_null()
            return pa.StructArray.from_arrays(
                [pc.if_else(null, None, ids), pc.if_else(null, None, decode(stands_for, ids))], ["piece_ids", "decoded"]
            )

        yield from map(both, tidy(batches))

    return encoded(text)


def decode(stands_for: list[bytes], ids: pa.ListArray) -> pa.Array:
    """The texts that piece ids stand for."""
    texts = (b"".join(map(stands_for.__getitem__, row.tolist())) for row in _rows(ids))
    return pa.array((t.decode(errors="replace").removeprefix(" ") for t in texts), pa.string())


def _rows(lists: pa.Array) -> Iterator[np.ndarray]:
    """Each list as an array, one at a time."""
    values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.tolist()
    for start, end in pairwise(offsets):
        yield values[start:end]


def _broadcast(value):
    from pyspark import SparkContext

    return SparkContext.getOrCreate().broadcast(value)
