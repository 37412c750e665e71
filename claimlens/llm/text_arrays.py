"""Vectorised text helpers for Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time; the per-byte arrays built from it take some fifty times as much.
SLICE_BYTES = 2 << 20

# The first of the spaces after a word, if anything follows it.
_WORD_END = re.compile("[^ ] (?=.)", re.DOTALL)

_BASE = 0x9E3779B97F4A7C15  # odd, so powers have inverses modulo 2**64
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: What is no part of a word: ASCII punctuation and control characters, white space aside.
MARKS = np.array([b < 128 and not chr(b).isalnum() and not chr(b).isspace() for b in range(256)])

#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def in_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Whole texts in runs of at most ``max_bytes``; a longer text comes alone.  Nulls become empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def tidy(batches: Iterable) -> Iterator:
    """The batches, with freed memory given back to the system after each.

    Spark keeps Python workers for later tasks, and their allocators would keep what the largest batch took.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if trim:
            trim(0)


def joined_bytes(texts: pa.Array, before: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each between ``before`` and a newline, and the offsets where they start.

    The offsets have one entry more than there are texts.
    """
    begin, end, nothing = (pa.scalar(b, pa.large_binary()) for b in (before, b"\n", b""))
    closed = pc.binary_join_element_wise(begin, pc.fill_null(texts.cast(pa.large_binary()), nothing), end, nothing)
    if isinstance(closed, pa.ChunkedArray):
        closed = closed.combine_chunks()
    offsets = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset : closed.offset + len(closed) + 1]
    data = np.frombuffer(closed.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True."""
    edges = np.flatnonzero(np.diff(mask.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2]


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not white space."""
    return runs(~SPACES[data])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        for name, base in (("_POWERS", _BASE), ("_INVERSES", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _POWERS, _INVERSES


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over the whole range; one to one."""
    keys = keys ^ (keys >> np.uint64(31))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial prefix hashes, from which ``span_hashes`` reads the hash of any span."""
    powers, _ = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``[start, end)``; equal spans have equal hashes."""
    _, inverses = _powers(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def unlike(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which spans differ in their bytes from the span that ``others`` names for them.

    Hashes of spans can be made to clash, so spans found equal by hash are compared here.
    """
    sizes = ends - starts
    differ = sizes != sizes[others]
    same = np.flatnonzero(~differ & (others != np.arange(len(others))))
    n = sizes[same]
    upto = np.cumsum(n)
    place = np.arange(n.sum(), dtype=np.int32)
    own, theirs = (np.repeat((starts[of] - upto + n).astype(np.int32), n) + place for of in (same, others[same]))
    wrong = np.flatnonzero(data[own] != data[theirs])
    differ[same[np.searchsorted(upto, wrong, "right")]] = True
    return np.flatnonzero(differ)


def cut_at_spaces(text: str, size: int) -> Iterator[str]:
    """Parts of at least ``size`` characters, as far as spaces allow, without the one space between two."""
    start = 0
    while cut := _WORD_END.search(text, start + size):
        yield text[start : cut.start() + 1]
        start = cut.start() + 2
    yield text[start:]


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (rows) over ``[bounds[i], bounds[i + 1])``, zero where that is empty."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=np.float64)
    return out


class SortedTable:
    """Sorted 64-bit hashes with the place of each key's row; found through their leading bits."""

    def __init__(self, keys: np.ndarray):
        hashes = mix(keys.astype(np.uint64))
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.shift = np.uint64(64 - max(1, int(len(keys)).bit_length() + 1))
        counts = np.bincount((self.hashes >> self.shift).astype(np.int64), minlength=1 << (64 - int(self.shift)))
        self.starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key in the array that the table was built from, or -1."""
        hashes = mix(keys.astype(np.uint64))
        bucket = (hashes >> self.shift).astype(np.int32)
        at, end = self.starts[bucket], self.starts[bucket + 1]
        found = np.full(len(keys), -1, np.int32)
        left = np.flatnonzero(at < end)
        at, end, hashes = at[left], end[left], hashes[left]
        while len(left):
            there = self.hashes[at]
            hit = there == hashes
            found[left[hit]] = at[hit]
            at += 1
            go = ~hit & (at < end) & (there < hashes)
            left, at, end, hashes = left[go], at[go], end[go], hashes[go]
        seen = found >= 0
        found[seen] = self.order[found[seen]]
        return found
