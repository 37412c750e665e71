"""Compressing vectors to short codes: product quantisation with k-means bounds that stay tight.

Each vector is cut into equal parts, and every part is replaced by the number of the nearest entry of
its part position's codebook.  Codebooks are improved by rounds of k-means.

A row remembers, for each part, how near any other entry was when all were last compared, and in which
round that was.  All codebooks are kept, so an entry's move since that round is measured directly from
its old place to its new one, which is never more than the sum of its moves from round to round.  If
the own entry is still nearer than the others can have come, the others are not compared again.

Everything is counted in whole numbers (``floor(256 x)``), so results don't depend on how rows are
dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.places import discard, stored

SCALE = 256
#: Whole components stay below this, so that squared distances are exact in 64-bit floats.
LIMIT = 1 << 21
#: Vectors compared at a time.
_ROWS = 2048

_STATE = "parts binary, codes binary, bounds binary, stamps binary, sums array<long>"


def _packed(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    width = rows[0].nbytes if len(rows) else 0
    ends = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _unpacked(values: pa.Array, dtype: type) -> np.ndarray:
    """The rows that :func:`_packed` was given."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    flat = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return flat.view(dtype).reshape(len(values), -1)


def whole_parts(vectors: pa.Array, parts: int, size: int) -> np.ndarray:
    """Vectors as whole numbers, by row, part position and place within the part."""
    lengths = np.diff(vectors.offsets.to_numpy())
    if (lengths != parts * size).any():
        raise ValueError(f"all vectors must have the same length, {parts * size}")
    whole = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(whole) and np.abs(whole).max() >= LIMIT:
        raise ValueError(f"vector components must lie within {LIMIT // SCALE} of 0")
    return whole.astype(np.int32).reshape(-1, parts, size)


def displaced(history: Sequence[np.ndarray]) -> np.ndarray:
    """How far any entry but the own one has moved since each round, by round, part position and own entry."""
    moved = np.array([np.sqrt(((history[-1] - old) ** 2).sum(axis=2)) for old in history])
    most = np.repeat(moved.max(axis=2, keepdims=True), moved.shape[2], axis=2)
    if moved.shape[2] > 1:
        np.put_along_axis(most, moved.argmax(axis=2)[..., None], np.sort(moved, axis=2)[..., -2:-1], axis=2)
    return most


def assign(
    parts: np.ndarray, history: Sequence[np.ndarray], codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray
) -> tuple[np.ndarray, int]:
    """Bring ``codes``, ``bounds`` and ``stamps`` (rows by part position) up to the last codebooks of ``history``.

    Ties go to the lower entry.  Returns the squared distances and how many parts had to be compared
    with every entry.
    """
    books, rescans = history[-1], 0
    moved = displaced(history)
    distances = np.empty(codes.shape)
    for p in range(codes.shape[1]):
        x, book = parts[:, p].astype(np.float64), books[p]
        distances[:, p] = ((x - book[codes[:, p]]) ** 2).sum(axis=1)
        nearest_other = bounds[:, p] - moved[stamps[:, p], p, codes[:, p]]
        again = np.flatnonzero(~(np.sqrt(distances[:, p]) < nearest_other))
        if not len(again):
            continue
        rescans += len(again)
        x = x[again]
        every = (x**2).sum(axis=1)[:, None] - 2 * x @ book.T + (book**2).sum(axis=1)
        best, row = every.argmin(axis=1), np.arange(len(again))
        codes[again, p], distances[again, p], stamps[again, p] = best, every[row, best], len(history) - 1
        every[row, best] = np.inf
        bounds[again, p] = np.sqrt(every.min(axis=1)) * (1 - 1e-6)  # stays below when rounded to 32 bits
    return distances, rescans


def _sums(parts: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """For each part position and entry the number of its parts, then their sum."""
    n, positions, size = parts.shape
    flat = (codes + np.arange(positions) * entries).ravel()
    columns = [np.ones(n * positions), *parts.reshape(-1, size).T]
    return np.stack([np.bincount(flat, c, positions * entries) for c in columns], axis=1).astype(np.int64)


def compress(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` (a byte for each part) and ``error`` in place of ``vector``, and the codebooks.

    ``error`` is the squared distance between the scaled vector and what its code stands for.  The
    codebooks are indexed by part position, entry and place within the part; they start as the parts of
    the ``entries`` rows with the smallest keys.  Entries that no part uses stay as they are.

    Rows whose vector is null or holds a null, NaN or infinite component are left out; without any
    other row the result is empty.  Repeated rows count each time, ties in the key go to the smaller
    vector, and null keys come first.  Columns named ``code`` or ``error`` are replaced.  Vectors of
    different lengths, or that can't be cut evenly, raise an error.

    A round is one pass that stores every row's state for the next; only the sums of the parts of each
    entry reach the driver.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds one byte for each part, so there may be 1 to 256 entries")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = rows.where(F.col(vector).isNotNull() & ~bad)
    first = [r[0] for r in kept.orderBy(key, vector).select(vector).limit(entries).collect()]
    others = [c for c in rows.columns if c not in (vector, "code", "error")]
    kept = kept.select(F.struct(*others).alias("row"), F.col(vector).alias("vector"))
    with_row = lambda columns: T.StructType([T.StructField("row", kept.schema["row"].dataType), *T._parse_datatype_string(columns)])
    if not first:
        none = kept.select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return none.limit(0), np.zeros((parts, 0, 0), np.int64)
    if not first[0] or len(first[0]) % parts:
        raise ValueError(f"vectors of length {len(first[0])} can't be cut into {parts} equal parts")
    size = len(first[0]) // parts
    history = [whole_parts(pa.array(first, pa.list_(pa.float64())), parts, size).transpose(1, 0, 2).astype(np.float64)]

    def step(history: list[np.ndarray], last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts * history[0].shape[1], size + 1), np.int64)
            row = None
            for whole_batch in batches:
                row = whole_batch.schema.field("row").type
                for at in range(0, whole_batch.num_rows, _ROWS):
                    batch = whole_batch.slice(at, _ROWS)
                    n = batch.num_rows
                    if len(history) == 1:
                        x = whole_parts(batch["vector"], parts, size)
                        state = np.zeros((n, parts), np.uint8), np.full((n, parts), -np.inf, np.float32), np.zeros((n, parts), np.uint8)
                    else:
                        x = _unpacked(batch["parts"], np.int32).reshape(n, parts, size)
                        state = tuple(_unpacked(batch[c], t).copy() for c, t in (("codes", np.uint8), ("bounds", np.float32), ("stamps", np.uint8)))
                    distances, _ = assign(x, history, *state)
                    if last:
                        error = pa.array(distances.sum(axis=1).astype(np.int64))
                        yield pa.RecordBatch.from_arrays([batch["row"], _packed(state[0]), error], ["row", "code", "error"])
                        continue
                    total += _sums(x, state[0], history[0].shape[1])
                    columns = [batch["row"], _packed(x), *map(_packed, state), pa.nulls(n, pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "parts", "codes", "bounds", "stamps", "sums"])
            if not last and row is not None:
                columns = [pa.nulls(1, row), *[pa.nulls(1, pa.binary())] * 4, pa.array([total.ravel()], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "parts", "codes", "bounds", "stamps", "sums"])

        return run

    state, paths = kept, []
    for _ in range(rounds):
        state, path = stored(state.mapInArrow(step(list(history), False), with_row(_STATE)), "vector_codes")
        paths.append(path)
        sums = state.where("sums IS NOT NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).toPandas()
        sums = sums.sort_values("pos")["n"].to_numpy().reshape(parts, -1, size + 1)
        used = sums[..., :1] > 0
        history.append(np.where(used, sums[..., 1:] // np.maximum(sums[..., :1], 1), history[-1]).astype(np.float64))
        state = state.where("sums IS NULL")
    coded, _ = stored(state.mapInArrow(step(list(history), True), with_row("code binary, error long")), "vector_codes")
    for path in paths:
        discard(rows.sparkSession, path)
    return coded.select("row.*", "code", "error"), history[-1].astype(np.int64)
