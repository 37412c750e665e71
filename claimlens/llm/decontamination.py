"""Finding benchmark items inside training documents, edited ones included.

Edit distance is hard to search for, Hamming distance is easy.  A random walk over a passage's words
(the Chakraborty-Goldenberg-Koucky embedding) writes the current word again and again and moves on or
stays by coin tosses that depend on the word and the step.  Walks over two passages that differ by few
edits fall back into step, so what they write agrees in many places.  Sampling a few places gives a
hash key that such passages share with good probability, and repeating this with other walks and other
places reaches the recall asked for.  Candidates are then checked by their exact word edit distance.

Documents are cut into windows of each item's length, one at every word.  A window can only be within
the edit bound if most of its pairs of neighbouring words occur in items of that length, as one edit breaks two
pairs at most; other windows are not embedded, which loses nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.text_arrays import MARKS, SPACES, SortedTable, in_slices, joined_bytes, mix, prefix_sums, span_hashes, tidy, words_of

_ODD = np.uint64(0xA24BAED4963EE407)
#: Windows filtered at a time, and words of windows embedded at a time.
_WINDOWS, _WORDS = 20_000, 1_200_000
#: Edited copies on which the walks needed are counted.
_COPIES = 1000


#: First and last letters of scripts written without spaces: Thai and Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = [(0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3041, 0x30FA), (0x30FC, 0x30FF)]
_UNSPACED += [(0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
#: First and last of their spaces and punctuation marks.
_WIDE_MARKS = [(0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]


def _within(points: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    """Whether each code point is in one of the rising ``ranges``."""
    edges = np.array(ranges) + [0, 1]
    return np.searchsorted(edges.ravel(), points, "right") % 2 == 1


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words; in scripts without spaces every character is one."""
    lead = np.flatnonzero(data >= 0xE0)
    size = 3 + (data[lead] >= 0xF0)
    points = data[lead].astype(np.int64) & np.where(size == 3, 0x0F, 0x07)
    for step in range(1, 4):
        points = np.where(step < size, points << 6 | data[np.minimum(lead + step, len(data) - 1)] & 0x3F, points)
    letters, marks = _within(points, _UNSPACED), lead[_within(points, _WIDE_MARKS)]
    if not letters.any() and not len(marks):
        return words_of(data)
    inside, cut = np.concatenate([[False], ~SPACES[data], [False]]), np.zeros(len(data) + 1, bool)
    for step in range(1, 4):
        inside[marks + step] = False
    cut[lead[letters]] = cut[(lead + size)[letters]] = True
    return np.flatnonzero(inside[1:] & (cut | ~inside[:-1])), np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, lower-cased and without punctuation, and where each text's begin."""
    data, offsets = joined_bytes(pc.utf8_lower(texts))
    kept = ~MARKS[data]
    bounds = np.concatenate([[0], np.cumsum(kept)])[offsets]
    data = data[kept]
    starts, ends = _words(data)
    return span_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, bounds)


def _run_keys(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words."""
    n = max(0, len(words) - length + 1)
    keys = np.full(n, length, np.uint64)
    for step in range(length):
        keys = mix(keys * _ODD + words[step : step + n])
    return keys


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1]) + words[1:]


def _places(length: int, walk: int, bands: int, places: int) -> np.ndarray:
    """The steps that each band samples from a walk over ``length`` words."""
    rng = np.random.default_rng([length, walk])
    return np.stack([rng.choice(2 * length, places, replace=False) for _ in range(bands)])


def sampled_keys(windows: np.ndarray, lengths: np.ndarray, walk: int, bands: int, places: int) -> np.ndarray:
    """Hash keys of word windows from one random walk, one column for each band.

    ``windows`` has a row of word hashes for each window, of which ``lengths`` count; what follows is
    zero.  Only windows of one length can share a key.
    """
    rows = np.arange(len(windows))
    written = np.zeros((len(windows), 2 * windows.shape[1]), np.uint64)
    at = np.zeros(len(windows), np.int64)
    coins = mix(np.arange(written.shape[1], dtype=np.uint64) + np.uint64(walk << 32))
    for step, coin in enumerate(coins):
        word = np.where(at < lengths, windows[rows, np.minimum(at, windows.shape[1] - 1)], np.uint64(0))
        written[:, step] = word
        at += ((word ^ coin) * _ODD >> np.uint64(63)).astype(np.int64)
    kinds, kind = np.unique(lengths, return_inverse=True)
    steps = np.stack([_places(n, walk, bands, places) for n in kinds.tolist()])[kind]
    keys = mix(lengths.astype(np.uint64)[:, None] * _ODD + np.arange(bands, dtype=np.uint64) + np.uint64(walk * bands))
    for place in range(places):
        keys = mix(keys * _ODD + written[rows[:, None], steps[:, :, place]])
    return keys


def edits_within(item: np.ndarray, words: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into any run of ``words``."""
    columns = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for word in item:
        after = row + 1
        after[1:] = np.minimum(after[1:], row[:-1] + (words != word))
        row = np.minimum.accumulate(after - columns) + columns
    return int(row.min())


def _padded(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The windows ``[start, end)`` as rows, filled up with zeros."""
    at = starts[:, None] + np.arange(width)
    return np.where(at < ends[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))


def _runs_by_size(lengths: np.ndarray) -> Iterator[slice]:
    """Runs of windows, given from short to long, that have at most ``_WORDS`` words when padded to their longest."""
    begin = 0
    while begin < len(lengths):
        size = np.arange(1, min(_WORDS, len(lengths) - begin) + 1) * lengths[begin : begin + _WORDS]
        end = begin + max(1, int(np.searchsorted(size, _WORDS, "right")))
        yield slice(begin, end)
        begin = end


@dataclass
class ItemIndex:
    items: list[np.ndarray]
    edits: float
    walks: np.ndarray  # by length
    bands: int
    places: int
    phrases: list[np.ndarray]  # numbered after the items, and only found word for word

    def __post_init__(self):
        self.phrases_by_length = {}
        for n in {len(p) for p in self.phrases}:
            owners = np.array([i for i, p in enumerate(self.phrases) if len(p) == n])
            keys = np.concatenate([_run_keys(self.phrases[i], n) for i in owners])
            order = np.argsort(keys)
            self.phrases_by_length[n] = keys[order], owners[order] + len(self.items)
        if not self.items:
            return
        self.lengths = np.array([len(w) for w in self.items])
        words, ends = np.concatenate(self.items), np.cumsum(self.lengths)
        rising = np.argsort(self.lengths, kind="stable")
        owners, keys = zip(*self.keys_of(words, (ends - self.lengths)[rising], ends[rising], self.lengths[rising]))
        keys, owners = np.concatenate(keys).ravel(), np.repeat(rising[np.concatenate(owners)], self.bands)
        order = np.argsort(keys)
        self.keys, self.owner = keys[order], owners[order]
        pairs = [_pairs(w) for w in self.items]
        distinct, row = np.unique(np.concatenate(pairs), return_inverse=True)
        self.pairs = SortedTable(distinct)
        self.pairs_by_length = {}
        for n in np.unique(self.lengths).tolist():
            self.pairs_by_length[n] = np.zeros(len(distinct), bool)
            self.pairs_by_length[n][row[np.repeat(self.lengths, self.lengths - 1) == n]] = True
        self.own_pairs = np.unique(np.repeat(np.arange(len(pairs)), self.lengths - 1) * len(distinct) + row)
        self.kinds = np.bincount(self.own_pairs // len(distinct))

    def allowed(self, length):
        return np.floor(self.edits * length + 1e-9).astype(np.int64)

    def windows(self, n_words: int, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the windows with enough pairs that items of their length have."""
        known = np.flatnonzero(pair >= 0)
        starts, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for length, has in self.pairs_by_length.items():
            need = length - 1 - 2 * int(self.allowed(length))
            if need < 1:
                found = np.arange(n_words)
            else:
                at = known[has[pair[known]]]
                first, last = at[: max(0, len(at) - need + 1)], at[need - 1 :]
                near = last - first <= length - 2
                first, earliest = first[near], np.maximum(last[near] - (length - 2), 0)
                n = first - earliest + 1
                found = np.unique(np.repeat(earliest - np.cumsum(n) + n, n) + np.arange(n.sum()))
                # Words that a text repeats again and again count once.
                need = int(self.kinds[self.lengths == length].min()) - 2 * int(self.allowed(length))
                parts = [found[i : i + _WINDOWS] for i in range(0, len(found), _WINDOWS)]
                found = np.concatenate([found[:0], *(w[self._kinds_in(w, length, pair, has) >= need] for w in parts)])
            starts.append(found)
            lengths.append(np.full(len(found), length))
        return np.concatenate(starts), np.concatenate(lengths)

    def _kinds_in(self, starts: np.ndarray, length: int, pair: np.ndarray, has: np.ndarray) -> np.ndarray:
        """How many different pairs of items of that length each window has."""
        inside = pair[np.minimum(starts[:, None] + np.arange(length - 1), len(pair) - 1)]
        inside = np.sort(np.where((inside >= 0) & has[inside], inside, -1), axis=1)
        return (inside[:, 0] >= 0) + ((inside[:, 1:] != inside[:, :-1]) & (inside[:, 1:] >= 0)).sum(axis=1)

    def keys_of(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of windows, given from short to long, and their keys from one of the walks that their length needs."""
        for part in _runs_by_size(lengths):
            windows, walks = _padded(words, starts[part], ends[part], int(lengths[part].max())), self.walks[lengths[part]]
            for walk in range(int(walks.max())):
                left = np.flatnonzero(walks > walk)
                yield left + part.start, sampled_keys(windows[left], lengths[part][left], walk, self.bands, self.places)

    def candidates(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of windows and items that share a key."""
        shared = [np.zeros(0, np.int64)]
        for number, keys in self.keys_of(words, starts, ends, lengths):
            low = np.searchsorted(self.keys, keys.ravel())
            hits = np.searchsorted(self.keys, keys.ravel(), "right") - low
            at = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            shared.append(np.unique(np.repeat(np.repeat(number, self.bands), hits) * len(self.items) + self.owner[at]))
        return np.divmod(np.unique(np.concatenate(shared)), len(self.items))

    def search(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[list[dict]]:
        """For each text the items that it holds, with their edits.  ``texts``: see ``word_hashes``."""
        words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in texts)])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *(np.diff(b) for _, b in texts)]))])
        best: list[dict[int, int]] = [{} for _ in range(len(bounds) - 1)]
        if self.items and len(words) > 1:
            self._search(words, bounds, best)
        self._search_phrases(words, bounds, best)
        return [[{"item": i, "edits": e, "similarity": 1 - e / len(self.items[i]) if e else 1.0} for i, e in sorted(b.items())] for b in best]

    def _search_phrases(self, words: np.ndarray, bounds: np.ndarray, best: list[dict[int, int]]) -> None:
        for length, (known, owners) in self.phrases_by_length.items():
            keys = _run_keys(words, length)
            low = np.searchsorted(known, keys)
            start = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == keys)
            text = np.searchsorted(bounds, start, "right") - 1
            whole = start + length <= bounds[text + 1]
            for t, first in np.unique(np.stack([text[whole], low[start[whole]]], axis=1), axis=0).tolist():
                for item in owners[first : np.searchsorted(known, known[first], "right")].tolist():
                    best[t][item] = 0

    def _search(self, words: np.ndarray, bounds: np.ndarray, best: list[dict[int, int]]) -> None:
        pair = self.pairs.find(_pairs(words)).astype(np.int64)
        last = bounds[1:-1] - 1
        pair[last[(last >= 0) & (last < len(pair))]] = -1
        starts, lengths = self.windows(len(words), pair)
        text = np.searchsorted(bounds, starts, "right") - 1
        window, item = self.candidates(words, starts, np.minimum(starts + lengths, bounds[text + 1]), lengths)
        # The bound on broken pairs holds for the item's own pairs too.
        starts, text = starts[window], text[window]
        own = np.zeros(len(window), np.int64)
        for step in range(int(self.lengths.max()) - 1):
            at = np.minimum(starts + step, len(pair) - 1)
            code = item * len(self.pairs.order) + pair[at]
            there = self.own_pairs[np.minimum(np.searchsorted(self.own_pairs, code), len(self.own_pairs) - 1)] == code
            own += there & (pair[at] >= 0) & (step < self.lengths[item] - 1)
        allowed = self.allowed(self.lengths[item])
        likely = np.flatnonzero(own >= self.lengths[item] - 1 - 2 * allowed)
        checked = set()
        for k in likely[np.argsort(-own[likely], kind="stable")].tolist():
            i, t, most, first = int(item[k]), int(text[k]), int(allowed[k]), int(bounds[text[k]])
            # Windows a few words apart are checked as one: the span searched is wide enough for all.
            area = (i, t, (int(starts[k]) - first) // (most + 1))
            if area in checked or best[t].get(i) == 0:
                continue
            checked.add(area)
            begin = first + area[2] * (most + 1)
            edits = edits_within(self.items[i], words[max(first, begin - most) : min(int(bounds[t + 1]), begin + len(self.items[i]) + 3 * most + 1)])
            if edits <= most and edits < best[t].get(i, len(words)):
                best[t][i] = edits


def _walks_needed(items: list[np.ndarray], edits: float, recall: float, bands: int, places: int) -> int:
    """Walks after which items of about one length, edited as much as allowed, are found with probability ``recall``.

    Counted on ``_COPIES`` copies, each with replacements, removals and insertions spread evenly,
    as edits side by side do less harm.  Two standard deviations of the count are allowed for.
    """
    rng = np.random.default_rng(7)
    originals = [items[i * len(items) // _COPIES] for i in range(_COPIES)]
    copies = []
    for item in originals:
        copy, n = list(item), math.floor(edits * len(item) + 1e-9)
        for at in ((np.arange(n) + rng.random()) * len(item) / max(1, n)).astype(int)[::-1].tolist():
            other = np.uint64(rng.integers(1 << 62))
            copy[at : at + 1] = [[other], [], [copy[at], other]][int(rng.integers(3))]
        copies.append(np.array(copy, np.uint64))
    lengths = np.array([len(w) for w in originals])

    def rows(texts: list[np.ndarray]) -> np.ndarray:
        ends = np.cumsum([len(w) for w in texts])
        starts = ends - [len(w) for w in texts]
        return _padded(np.concatenate(texts), starts, np.minimum(ends, starts + lengths), int(lengths.max()))

    both, missed, walks = np.stack([rows(originals), rows(copies)]), np.arange(_COPIES), 0
    while walks == 0 or len(missed) + 2 * math.sqrt(len(missed)) > (1 - recall) * _COPIES:
        keys = [sampled_keys(windows[missed], lengths[missed], walks, bands, places) for windows in both]
        missed = missed[~(keys[0] == keys[1]).any(axis=1)]
        walks += 1
    return walks


def _walks_by_length(items: list[np.ndarray], *options) -> np.ndarray:
    """The walks needed for each length up to the longest; lengths within a factor of 1.2 are measured together."""
    lengths = np.array([len(w) for w in items])
    kinds = np.floor(np.log(lengths) / math.log(1.2)).astype(np.int64)
    walks = np.zeros(lengths.max() + 1, np.int64)
    for kind in np.unique(kinds):
        alike = np.flatnonzero(kinds == kind)
        walks[lengths[alike]] = _walks_needed([items[i] for i in alike], *options)
    return walks


def build_index(texts: list[str], edits: float = 0.2, recall: float = 0.99, min_words: int = 5, bands: int = 8, places: int = 2) -> tuple[ItemIndex | None, list[int]]:
    """An index of the texts that have any words, and which these are; below ``min_words``, only exact copies are found."""
    words, bounds = word_hashes(pa.array(texts, pa.string()))
    counts = np.diff(bounds)
    long_enough, short = np.flatnonzero(counts >= max(2, min_words)).tolist(), np.flatnonzero((counts > 0) & (counts < max(2, min_words))).tolist()
    items, phrases = ([words[bounds[i] : bounds[i + 1]] for i in which] for which in (long_enough, short))
    if not items and not phrases:
        return None, []
    walks = _walks_by_length(items, edits, recall, bands, places) if items else np.zeros(0, np.int64)
    return ItemIndex(items, edits, walks, bands, places, phrases), long_enough + short


def _held_items(index: ItemIndex, text: Column) -> Column:
    from pyspark import SparkContext

    shared = SparkContext.getOrCreate().broadcast(index)
    kind = pa.list_(pa.struct([("item", pa.int32()), ("edits", pa.int32()), ("similarity", pa.float64())]))

    @F.arrow_udf("array<struct<item: int, edits: int, similarity: double>>")
    def held(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in tidy(batches):
            yield pa.array(shared.value.search([word_hashes(texts) for texts in in_slices(batch)]), kind)

    return held(text)


def _indexed_blocks(benchmark: DataFrame, item_key: str, item_text: str, items_per_block: int, **options) -> Iterator[tuple[ItemIndex, list]]:
    """The benchmark in blocks of bounded size, each with its items' keys."""
    rows = benchmark.select(F.col(item_key), F.coalesce(F.col(item_text), F.lit("")))
    for block in batched(rows.toLocalIterator(), items_per_block):
        index, which = build_index([r[1] for r in block], **options)
        if index:
            yield index, [(n, block[i][0]) for n, i in enumerate(which)]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    items_per_block: int = 20_000,
    **options,
) -> DataFrame:
    """One row for each document and benchmark item that it holds: both keys, ``edits``, ``similarity``.

    An item is held if some run of the document's words is within ``edits`` (0.2) times the item's
    length in word edits; case and punctuation don't count, and in scripts without spaces every character
    is a word.  Items of fewer than ``min_words`` (5) words are held only word for word.  ``recall`` (0.99) is the probability to
    find an item edited as much as allowed; exact copies are always found.

    The benchmark is read in blocks of ``items_per_block``, and the documents once for each block.
    Null texts hold nothing.  Rows with repeated or null keys are each searched on their own.
    """
    spark = docs.sparkSession
    kind = benchmark.schema[item_key].dataType.simpleString()
    parts = [spark.createDataFrame([], f"`{key}` {docs.schema[key].dataType.simpleString()}, `{item_key}` {kind}, edits int, similarity double")]
    for index, keys in _indexed_blocks(benchmark, item_key, item_text, items_per_block, **options):
        held = docs.select(F.col(key).alias("doc"), F.explode(_held_items(index, F.col(text))).alias("h"))
        names = F.broadcast(spark.createDataFrame(keys, f"item int, item_key {kind}"))
        found = held.join(names, F.col("h.item") == names["item"])
        parts.append(found.select(F.col("doc").alias(key), F.col("item_key").alias(item_key), "h.edits", "h.similarity"))
    return reduce(DataFrame.union, parts)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", items_per_block: int = 20_000, **options) -> DataFrame:
    """The documents that hold no item, with all their columns; see ``find_leaks``."""
    for index, _ in _indexed_blocks(benchmark, item_key, item_text, items_per_block, **options):
        docs = docs.where(F.size(_held_items(index, F.col(text))) == 0)
    return docs
