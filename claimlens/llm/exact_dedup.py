"""Exact deduplication as a stateful stream.

Texts arrive as rows of digest, identifier and place.  The stream's state, kept on disk by RocksDB and
never expired, holds for each digest the smallest identifier seen, where that text is stored, and how
many texts had the digest.  State is merged from partial results of each task, so copies of one text
are reduced before they meet.  The state outlives the run: later arrivals given the same folder are
compared with everything seen before.

A digest alone doesn't decide.  Where it was seen before, the whole texts are compared: the smallest
and the largest text of a digest must be the same bytes, else its rows are grouped by their texts.
Texts of earlier runs are not read again; with them the digest decides.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.places import PLACE, placed
from claimlens.runtime import job_dir
from claimlens.streaming.common import latest_updates, run_available, write_updates


def normalised(text: Column) -> Column:
    """Runs of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text", state_dir: str | None = None, digest=sha256) -> DataFrame:
    """One row for each of ``docs``, dropped ones too, saying which of its equals stays.

    Columns: ``key``, ``row_place``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.  Of texts that
    are equal but for white space, the row with the smallest key stays; null keys come last, and among
    rows with the same key the first stored one stays.  Other columns of ``docs`` are not read.

    With ``state_dir``, texts of earlier runs given that folder count as well.  Rows given twice are
    counted twice.
    """
    spark = docs.sparkSession
    root = state_dir or job_dir(spark, "exact_dedup")
    texts = placed(docs.select(F.col(key).alias("id"), F.col(text).alias("t"))).select("id", PLACE, normalised(F.col("t")).alias("t"))
    texts = texts.withColumn("digest", digest(F.col("t")))
    run = f"{root}/arrivals/{uuid.uuid4().hex}"
    texts.select("id", PLACE, "digest").write.parquet(run)
    arrived = spark.read.parquet(run)

    first = F.struct(F.col("id").isNull().alias("no_id"), "id", PLACE)
    stream = spark.readStream.schema(arrived.schema).parquet(f"{root}/arrivals/*")
    seen = stream.groupBy("digest").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n"))
    run_available(seen, root, write_updates(f"{root}/seen"), output_mode="update")
    seen = latest_updates(spark, f"{root}/seen", ["digest"], seen.schema.simpleString()[7:-1])

    result = arrived.join(seen, "digest", "left")
    unequal = texts.groupBy("digest").agg(F.min("t").alias("a"), F.max("t").alias("b")).where("a <> b").select("digest")
    if not unequal.isEmpty():
        mixed = texts.join(unequal, "digest", "left_semi")
        exact = mixed.join(mixed.groupBy("digest", "t").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n")), ["digest", "t"])
        result = result.join(unequal, "digest", "left_anti").unionByName(exact.select(*result.columns))
    return result.select(
        F.col("id").alias(key),
        PLACE,
        "digest",
        F.col("first.id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("first")[PLACE] == F.col(PLACE)).alias("kept"),
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", state_dir: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    stay = deduplicate(docs, key, text, state_dir).where("kept").select(PLACE)
    return placed(docs).join(stay, PLACE, "left_semi").drop(PLACE)
