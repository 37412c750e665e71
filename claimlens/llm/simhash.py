"""Near-duplicate detection with SimHash fingerprints and covering hash tables.

A text's fingerprint is the bitwise majority of its shingles' 64-bit hashes.  Fingerprints within
``max_distance`` differing bits link their texts.  They are found with covering masks: each table
keeps only the bits of its mask, and the masks are built so that any such pair agrees on all kept bits
of at least one table.  No pair within the distance can be missed.

Fingerprints that share a table entry are compared without forming pairs.  Two of them are near each
other exactly if flipping few bits of each leads to a common value, so each one reaches out to the
values around it, along the bits that its tables leave open, and whoever meets there is linked.  Only
a fixed number of fingerprints can meet at one value, however many near copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.components import components
from claimlens.llm.places import PLACE, placed, written
from claimlens.llm.text_arrays import LOWER, in_slices, joined_bytes, sums_by_text, tidy, words_of

SEED = 42


def covering_masks(max_distance: int, bits: int = 64) -> list[int]:
    """Masks of which, for any ``max_distance`` bits, at least one keeps none of them.

    Every bit gets a non-zero label of ``max_distance + 1`` binary digits, and there is a mask for each
    such label: it keeps the bits whose label has an odd number of digits in common with it.  Fewer
    labels than digits always leave one direction open, which is the mask sought.
    """
    labels = range(1, 2 ** (max_distance + 1))
    return [sum(1 << i for i in range(bits) if (labels[i % len(labels)] & v).bit_count() % 2) for v in labels]


def _shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and where each text's begin.  ``data`` holds single spaces only."""
    starts, ends = words_of(data)
    bounds = np.searchsorted(starts, offsets)
    n = np.diff(bounds)
    first = np.repeat(bounds[:-1], np.where(n > 0, np.maximum(n - words + 1, 1), 0))
    counts = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    shingles = np.concatenate([[0], np.cumsum(counts)])
    first = first + np.arange(len(first)) - np.repeat(shingles[:-1], counts)
    last = np.minimum(first + words, np.repeat(bounds[1:], counts)) - 1
    text, digest = memoryview(data), xxhash.xxh64_intdigest
    spans = zip(starts[first].tolist(), ends[last].tolist(), strict=True)
    return np.fromiter((digest(text[a:b], SEED) for a, b in spans), np.uint64, len(first)), shingles


def fingerprint(text: Column, words: int = 3) -> Column:
    """The text's fingerprint as a long: a bit is set if over half the shingles' hashes have it.

    Words are separated by ASCII white space and A-Z count as a-z.  A shingle is ``words`` words joined
    by single spaces and counts as often as it occurs; a shorter text is one shingle.  Texts without a
    word, and null, have fingerprint zero.
    """

    @F.arrow_udf("long")
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def majorities(batch: pa.Array) -> pa.Array:
            out = [np.zeros(0, np.int64)]
            for texts in in_slices(batch):
                single = [b" ".join(t.encode().split()) for t in texts.to_pylist()]
                data, offsets = joined_bytes(pa.array(single, pa.large_binary()))
                hashes, bounds = _shingle_hashes(LOWER[data], offsets, words)
                bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                majority = 2 * sums_by_text(bits, bounds) > np.diff(bounds)[:, None]
                out.append(np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel())
            return pa.array(np.concatenate(out))

        yield from map(majorities, tidy(batches))

    return computed(text)


def _links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``fp``, ``centre`` that join all distinct fingerprints within the distance."""
    masks = F.array(*[F.lit(m - (m >> 63 << 64)) for m in covering_masks(max_distance)])
    tables = fingerprints.select("fp", F.explode(masks).alias("mask")).withColumn("entry", F.expr("fp & mask"))
    shared = tables.groupBy("mask", "entry").agg(F.count("fp").alias("n")).where("n > 1")
    reached = tables.join(shared, ["mask", "entry"]).groupBy("fp").agg(F.expr("bit_or(~mask)").alias("open"))

    close = max_distance // 2
    step = points = reached.selectExpr("fp", "open", "fp AS met", "-1 AS last", "0 AS flips")
    for flips in range(1, max_distance - close + 1):
        step = step.selectExpr("fp", "open", "met", "explode(filter(sequence(0, 63), b -> b > last AND (shiftright(open, b) & 1) = 1)) AS last")
        step = step.selectExpr("fp", "open", "met ^ shiftleft(1L, last) AS met", "last", f"{flips} AS flips")
        points = points.union(step)
    centre = F.min(F.when(F.col("flips") <= close, F.col("fp"))).over(Window.partitionBy("met"))
    return points.select("fp", centre.alias("centre")).where("fp <> centre")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row for each of ``docs``: ``key``, ``row_place``, ``fingerprint``, ``component_id``, ``first``.

    ``component_id`` is the smallest key among all texts that can be reached over links, the text's own
    included, and ``first`` is true for one row of each such group: that with the smallest key (null
    comes last), and of several the first stored.  Other columns of ``docs`` are not read.
    """
    rows = placed(docs.select(F.col(key).alias("id"), F.col(text).alias("t")))
    rows = written(rows.select("id", PLACE, fingerprint(F.col("t"), words).alias("fp")), "fingerprints")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", PLACE)
    distinct = rows.groupBy("fp").agg(F.min(order).alias("least"))
    roots = components(_links(distinct.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("start")), "root").select("fp", "start")
    return rows.join(groups, "fp").select(
        F.col("id").alias(key),
        PLACE,
        F.col("fp").alias("fingerprint"),
        F.col("start.id").alias("component_id"),
        (F.col("start")[PLACE] == F.col(PLACE)).alias("first"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all its columns."""
    stay = near_duplicates(docs, key, text, words, max_distance).where("first").select(PLACE)
    return placed(docs).join(stay, PLACE, "left_semi").drop(PLACE)
