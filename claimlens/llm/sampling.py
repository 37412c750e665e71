"""Repeatable splits and bounded samples of labelled rows."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Parts in which the rows of one value are ranked before the best of each are ranked together.
_PARTS = 32


def remainder(key: str, folds: int) -> Column:
    """The row's fold: the CRC-32 of the key as text, modulo ``folds``; null keys have none."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def _last_hashes(ranked: DataFrame, limit: int) -> DataFrame:
    """For each ``v`` the greatest of its ``limit`` smallest ``h``; no task sorts all rows of a common value."""
    ranked = ranked.withColumn("part", F.pmod("h", F.lit(_PARTS)))
    for groups in (["v", "part"], ["v"]):
        ranked = ranked.withColumn("n", F.row_number().over(Window.partitionBy(*groups).orderBy("h"))).where(F.col("n") <= limit)
    return ranked.groupBy("v").agg(F.max("h").alias("h"))


def bounded_sample(rows: DataFrame, key: str, by: str, limit: int) -> DataFrame:
    """The ``limit`` rows of each value of ``by`` whose hashed ``key`` is smallest, with whole texts.

    Only keys are ranked; the chosen rows are then read by a filter, so no text is shuffled.  Rows
    that share a key are taken or left together.  Rows whose ``key`` or ``by`` is null are left out.
    """
    order = F.xxhash64(F.lit("sample"), F.col(key))
    ranked = rows.where(F.col(key).isNotNull() & F.col(by).isNotNull()).select(F.col(by).alias("v"), order.alias("h"))
    last = _last_hashes(ranked, limit).collect()
    chosen = [(F.col(by) == F.lit(r["v"])) & (order <= F.lit(r["h"])) for r in last]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int) -> pd.DataFrame:
    """Whole texts with their 0 or 1 ``label``, at most ``limit`` labels of each, brought to the driver.

    ``weight`` makes up for the classes' different shares in the sample: it is the number of labels that
    a row stands for.  The bounded sample of labels is sent to the documents, not the other way round.
    """
    labels = labels.where(F.col(label).isin(0, 1))
    chosen = bounded_sample(labels, key, label, limit).select(F.col(key).alias("k"), F.col(label).alias("label")).distinct()
    rows = docs.join(F.broadcast(chosen), F.col(key) == F.col("k")).select(F.coalesce(text, F.lit("")).alias("text"), "label").toPandas()
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    return rows.assign(weight=rows["label"].map(counts) / rows.groupby("label")["label"].transform("size"))
