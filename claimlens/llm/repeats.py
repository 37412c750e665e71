"""Removing passages that another document has already.

A byte goes if some ``length``-byte string over it also starts in a document with a smaller key.  All such
strings of the corpus have to meet their equals, but a table of them would be many times the corpus.  So
neighbouring strings travel together: each is led by the smallest hash among the shorter strings inside
it, which equal strings share wherever they stand, and runs of strings with one leader are sent as a
single piece of text to that leader's shard.  A shard sorts the strings of its pieces, which finds equal
ones and the smallest key that has each.

Passages with very many copies don't fill a shard.  A task sends on only the copy with the smallest key
of the pieces that it remembers, as the others are settled by then.  Leaders of very many pieces, found in
a sample of the texts, lead no shard: each of their strings goes to a shard of its own hash.  The sample
decides where strings meet, never what is found.

Strings are compared by 64-bit hashes, and only within a shard or a task, so in a hundred terabytes a few
strings may be taken for equal wrongly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.places import written
from claimlens.llm.text_arrays import SLICE_BYTES, in_slices, joined_bytes, mix, prefix_sums, runs, span_hashes

#: Text for which there is one shard; its pieces take some four times as much.
SHARD_BYTES = 2 << 20
#: Pieces that a task remembers; later ones take the places of earlier ones.
_REMEMBERED = 1 << 20
#: Pieces of a common leader that its sample should hold.
_SEEN_IN_SAMPLE = 64
#: Bits of a place that hold the byte's number; those above tell texts with the same key apart.
_PLACE_BITS = 40
_LAST = 2**63 - 1

PIECES = pa.schema([("shard", pa.int64()), *((n, pa.binary()) for n in ("content", "sizes", "keys", "places"))])


def _leaders(sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes, where its leader starts and the leader's hash."""
    short = length * 2 // 5
    at = np.arange(len(sums) - short)
    hashes = span_hashes(sums, at, at + short)
    lowest = (hashes >> np.uint64(24) << np.uint64(24)) | at.astype(np.uint64)
    width, wanted = 1, length - short + 1
    while 2 * width <= wanted:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    n = len(sums) - length
    lowest = np.minimum(lowest[:n], lowest[wanted - width :][:n])
    leader = (lowest & np.uint64(0xFFFFFF)).astype(np.int64)
    return leader, hashes[leader]


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Remembered:
    """The smallest key that recent pieces were sent with."""

    def __init__(self):
        self.pieces, self.keys = np.zeros(_REMEMBERED, np.uint64), np.full(_REMEMBERED, _LAST)

    def settled(self, pieces: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Which pieces were sent with a smaller key, or are about to be."""
        slot = (pieces % np.uint64(_REMEMBERED)).astype(np.int64)
        least = np.where(self.pieces[slot] == pieces, np.minimum(self.keys[slot], keys), keys)
        order = np.argsort(least, kind="stable")[::-1]  # of several for one slot, the last one stays
        self.pieces[slot[order]], self.keys[slot[order]] = pieces[order], least[order]
        return (self.pieces[slot] == pieces) & (self.keys[slot] < keys)


def _cut_pieces(data: np.ndarray, offsets: np.ndarray, length: int, common: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The pieces of texts in ``data``: start, number of strings, text, hash, and the hash that leads each."""
    for begin in range(0, max(0, len(data) - length), SLICE_BYTES):
        part = data[begin : begin + SLICE_BYTES + length - 1]
        if len(part) < length:
            return
        sums = prefix_sums(part)
        leader, hashes = _leaders(sums, length)
        at = np.arange(len(leader)) + begin
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + length < offsets[text + 1]  # the newline after a text is not part of it
        alone = np.isin(hashes, common) if len(common) else np.zeros(len(hashes), bool)
        changes = np.append(True, (leader[1:] != leader[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1])
        new = np.flatnonzero(inside & (changes | alone))
        ends = runs(inside)[1]
        if len(new):
            sizes = np.minimum(np.append(new[1:], len(leader)), ends[np.searchsorted(ends, new, "right")]) - new
            whole = span_hashes(sums, new, new + sizes + length - 1)
            yield new + begin, sizes, text[new], whole, np.where(alone[new], whole, hashes[new])


def _packed(content: np.ndarray | None, sizes: np.ndarray, keys: np.ndarray, places: np.ndarray) -> dict:
    parts = {"sizes": sizes.astype(np.int32), "keys": keys, "places": places} | ({} if content is None else {"content": content})
    return {name: zstandard.compress(part.tobytes()) for name, part in parts.items()}


def _sent(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, places: np.ndarray, length: int, shards: int, common: np.ndarray, remembered: _Remembered) -> Iterator[dict]:
    """What goes to the shards: pieces, gathered by shard, and runs of strings known to be repeated, without content."""
    for start, sizes, text, whole, lead in _cut_pieces(data, offsets, length, common):
        settled = remembered.settled(whole, keys[text])
        if settled.any():
            low = start[0]
            repeated = np.zeros(int(start[-1] + sizes[-1] - low), bool)
            repeated[_ragged(start[settled] - low, sizes[settled])] = True
            first, last = runs(repeated)  # texts are further apart than one string, so runs never join
            of = np.searchsorted(offsets, first + low, "right") - 1
            at = places[of] + first + low - offsets[of]
            yield {"shard": int(mix(at[:1].astype(np.uint64))[0] % np.uint64(shards)), **_packed(None, last - first, keys[of], at)}
        shard = (mix(lead) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        order = order[~settled[order]]
        start, sizes, shard, text = start[order], sizes[order], shard[order], text[order]
        content, ends = data[_ragged(start, sizes + length - 1)], np.append(0, np.cumsum(sizes + length - 1))
        at = places[text] + start - offsets[text]
        bounds = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
        for a, b in zip(bounds, bounds[1:]):
            yield {"shard": int(shard[a]), **_packed(content[ends[a] : ends[b]], sizes[a:b], keys[text[a:b]], at[a:b])}


def _unpacked(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, rows[name].to_pylist())), kind)


def _seen_before(shard: pa.Table, length: int) -> pa.Table:
    """Runs of strings that a smaller key has as well: key, first byte's place and bytes covered."""
    known, shard = shard.filter(shard["content"].is_null()), shard.filter(shard["content"].is_valid())
    sizes, keys, places = (_unpacked(known, n, k) for n, k in (("sizes", np.int32), ("keys", np.int64), ("places", np.int64)))
    settled = pa.table({"key": keys, "place": places, "size": sizes.astype(np.int64) + length - 1})
    if not len(shard):
        return settled
    content, sizes, keys, places = (
        _unpacked(shard, n, k) for n, k in (("content", np.uint8), ("sizes", np.int32), ("keys", np.int64), ("places", np.int64))
    )
    starts = np.cumsum(sizes + length - 1) - (sizes + length - 1)
    at = _ragged(starts, sizes)
    hashes = span_hashes(prefix_sums(content), at, at + length)
    order = np.argsort(hashes)
    key = np.repeat(keys, sizes)
    groups = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    least = np.empty_like(key)
    least[order] = np.repeat(np.minimum.reduceat(key[order], groups), np.diff(np.append(groups, len(order))))
    repeated = np.zeros(len(content) + 1, bool)
    repeated[at[least < key]] = True
    first, last = runs(repeated)  # pieces are longer than their strings, so runs never join
    piece = np.searchsorted(starts, first, "right") - 1
    found = pa.table({"key": keys[piece], "place": places[piece] + first - starts[piece], "size": last - first + length - 1})
    return pa.concat_tables([settled, found])


def _common_leaders(rows: DataFrame, length: int, pieces: int) -> np.ndarray:
    """Hashes that lead more than about ``pieces`` pieces, judged by a sample; there are few for their size."""
    share = min(1.0, _SEEN_IN_SAMPLE / pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in in_slices(batch["t"]):
                for *_, lead in _cut_pieces(*joined_bytes(texts), length, np.zeros(0, np.uint64)):
                    leaders, n = np.unique(lead, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"leader": leaders.view(np.int64), "n": n})

    counts = (rows if share == 1 else rows.sample(share, 1)).select("t").mapInArrow(count, "leader long, n long")
    common = counts.groupBy("leader").agg(F.sum("n").alias("n")).where(F.col("n") > pieces * share).select("leader")
    return np.array([r[0] for r in common.collect()], np.int64).view(np.uint64)


def _cut(text: str | None, spans: list[dict]) -> dict:
    """What is left of a text without the spans."""
    data, kept, end, removed, n = (text or "").encode(), hashlib.sha256(), 0, 0, 0
    for start, stop in sorted((s["start"], s["start"] + s["size"]) for s in spans):
        if start > end or not n:
            n += 1
            kept.update(data[end:start])
        removed += max(0, stop - max(start, end))
        end = max(end, stop)
    kept.update(data[end:])
    return {"n_bytes": len(data), "n_removed": removed, "n_spans": n, "kept_sha256": kept.hexdigest()}


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50, common: int = 250_000) -> DataFrame:
    """One row for each of ``docs``: ``key``, ``text`` and the ``spans`` (``start``, ``size`` in bytes) to remove.

    Texts are taken as UTF-8 bytes, null as empty.  Spans may overlap.  Rows with the same key leave each
    other alone; a null key counts as larger than any other.  The strings of leaders with more than
    ``common`` pieces are spread over the shards.
    """
    tag = F.shiftleft(F.xxhash64(F.col("t")).bitwiseAND(0x7FFFFF), _PLACE_BITS)
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("t"), F.coalesce(key, F.lit(_LAST)).cast("long").alias("key"))
    rows = rows.withColumn("tag", tag)
    shards = 1 + (rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // SHARD_BYTES
    leaders = docs.sparkSession.sparkContext.broadcast(_common_leaders(rows, length, common))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = _Remembered()
        for batch in batches:
            keys, tags, done = batch["key"].to_numpy(), batch["tag"].to_numpy(), 0
            for texts in in_slices(batch["t"]):
                data, offsets = joined_bytes(texts)
                part = slice(done, done := done + len(texts))
                found = list(_sent(data, offsets, keys[part], tags[part], length, shards, leaders.value, remembered))
                if found:
                    yield pa.RecordBatch.from_pylist(found, PIECES)

    pieces = rows.select("key", "tag", "t").mapInArrow(split, "shard long, content binary, sizes binary, keys binary, places binary")
    repeats = pieces.groupBy("shard").applyInArrow(lambda shard: _seen_before(shard, length), "key long, place long, size long")
    repeats = written(repeats, "repeated_passages")
    mask = (1 << _PLACE_BITS) - 1
    span = F.struct(F.col("place").bitwiseAND(mask).alias("start"), "size")
    spans = repeats.groupBy("key", (F.col("place") - F.col("place").bitwiseAND(mask)).alias("tag")).agg(F.collect_list(span).alias("spans"))
    found = rows.join(spans, ["key", "tag"], "left")
    return found.select(F.col("id").alias(key), F.col("t").alias(text), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50, common: int = 250_000) -> DataFrame:
    """For each of ``docs``: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    ``n_spans`` counts the maximal runs of removed bytes; the digest is that of all other bytes.
    """

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])
        return pa.array([_cut(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], kind)

    return find_repeats(docs, key, text, length, common).select(key, cut(F.col(text), F.col("spans")).alias("r")).select(key, "r.*")
