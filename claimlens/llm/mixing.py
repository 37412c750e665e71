"""Mixing sources of text to target weights, as output shards that each hold the same blend.

Texts are cut into pieces of a few hundred words, and hashing deals each source's pieces to as many
blocks.  A source is taken whole as often as its target allows, then in part: the first blocks of a
random order, up to the number that comes nearest to the target.

How many blocks of each source a shard gets is drawn by halving the shards again and again: each half
takes its number of blocks from what is there, as if drawn blindly without putting any back (the
multivariate hypergeometric distribution).  So the quotas add up exactly, and each shard is a fair
sample of the whole.  Shards then take their quotas from each source's random order one after another,
so no two get the same block of a copy, and every shard shuffles its own pieces.

Only the words in each block reach the driver: ``blocks`` numbers for each source, however much text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.places import written

WORD = r"[^\x20\x09-\x0D]+"


def shared_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Targets that add up to all sizes, by weight, none above ``most`` times its own size.

    What a source can't take is shared by the others, again by weight.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in sorted(open_) if share * weights[i] > most * sizes[i]]
        for i in full or sorted(open_):
            targets[i] = float(most * sizes[i]) if full else share * weights[i]
            left -= targets[i]
            open_.remove(i)
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Each shard's number of blocks of each source; the columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None]
    half = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards)
    return np.concatenate([split_quotas(drawn, half, rng), split_quotas(quotas - drawn, shards - half, rng)])


def dealt_blocks(words: np.ndarray, targets: Sequence[float], shards: int, seed: int) -> pa.Table:
    """Which shard gets which block of which copy of each source; ``words`` are those of each source's blocks."""
    blocks, orders, quotas = words.shape[1], [], []
    for source, (own, target) in enumerate(zip(words, targets, strict=True)):
        size = int(own.sum())
        copies = int(target // size) if size else 0
        order = [np.random.default_rng([seed, source, copy]).permutation(blocks) for copy in range(copies + 1)]
        upto = np.concatenate([[0], np.cumsum(own[order[-1]])])
        quotas.append(copies * blocks + int(np.abs(upto - (target - copies * size)).argmin()))
        orders.append(np.concatenate(order))
    by_shard = split_quotas(np.array(quotas, np.int64), shards, np.random.default_rng(seed))
    columns = {
        "source_no": np.repeat(np.arange(len(quotas), dtype=np.int32), quotas),
        "block": np.concatenate([o[:q] for o, q in zip(orders, quotas, strict=True)]).astype(np.int32),
        "copy": np.concatenate([np.arange(q) // blocks for q in quotas]).astype(np.int32),
        "shard": np.concatenate([np.repeat(np.arange(shards), n) for n in by_shard.T]).astype(np.int32),
    }
    return pa.table(columns)


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    most: int = 3,
    shards: int = 4096,
    blocks: int = 4096,
    piece_words: int = 256,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``docs``, whose ``weights`` repeat in the order of their names (code points, null last).

    Returns the documents and the mixture.  Documents have ``key``, ``source``, their number of words
    (``size``), and ``source_size``, ``target`` and ``taken`` in words; a document is taken at most
    ``most`` times.  The mixture has a row for each piece of text taken: ``shard``, its ``place`` there,
    ``row`` (the same as in the documents), ``copy``, ``first_word`` and ``n_words``.

    Null and empty texts have no words and are never taken; a null source is a source.  Rows with equal
    or null keys are documents of their own, and columns of other names are ignored.  An empty table
    gives two empty ones.  The same rows give the same mixture, however they are dealt to tasks.
    """
    spark = docs.sparkSession
    sized = written(
        docs.select(
            F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(key, text).alias("hash"), F.monotonically_increasing_id().alias("row"),
        ),
        "sized_documents",
    )
    found = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in found]
    targets = shared_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], most)
    sources = spark.createDataFrame(
        [(i, r[0], r[1], t) for i, (r, t) in enumerate(zip(found, targets, strict=True))],
        "source_no int, source string, source_size long, target double",
    )
    known = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    pieces = known.where("size > 0").select(
        "source_no", "row", "size", "hash", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(piece_words).cast("long"))).alias("first_word")
    )
    pieces = pieces.select(
        "source_no", "row", "hash", "first_word", F.least(F.lit(piece_words), F.col("size") - F.col("first_word")).alias("n_words"),
        F.pmod(F.xxhash64(F.lit(seed), "hash", "first_word"), F.lit(blocks)).cast("int").alias("block"),
    )
    counted = pieces.groupBy("source_no", "block").agg(F.sum("n_words").alias("n")).toArrow()
    words = np.zeros((len(found), blocks), np.int64)
    words[counted["source_no"].to_numpy(), counted["block"].to_numpy()] = counted["n"].to_numpy()
    if found:
        dealt = spark.createDataFrame(dealt_blocks(words, targets, shards, seed))
    else:
        dealt = spark.createDataFrame([], "source_no int, block int, copy int, shard int")

    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "copy", "hash", "first_word"), "copy", "hash", "first_word", "row")
    mixture = written(
        pieces.join(dealt, ["source_no", "block"]).select("shard", F.row_number().over(shuffled).alias("place"), "row", "copy", "first_word", "n_words"),
        "mixture",
    )
    taken = mixture.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = known.join(taken, "row", "left").select(
        F.col("key").alias(key), F.col("source").alias(source), "row", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
    return documents, mixture
