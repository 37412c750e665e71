"""Streaming jobs over arriving extract files.

Each distinct (file_name, line_no) counts once however often it arrives: the
streams deduplicate on that key with state kept in the checkpoint, or with the
ledger of merged lines that is stored beside a policy master.  Running
aggregates are emitted in complete mode and rewrite a small result table per
batch; row outputs are appended into one folder per batch id, which a
replayed batch rewrites, so restarts never duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import parse_number, utc_date
from claimlens.operators import feed
from claimlens.plans.feed_jobs import FIELDS, bad_field_sql, number_sql
from claimlens.sources import read_table
from claimlens.sources.versioned import commit_version, latest_version, read_version
from claimlens.streaming.common import (
    latest_updates,
    overwrite_result,
    read_feed_stream,
    run_available,
    source_glob,
    stream_dir,
    write_updates,
)


# Reference SQL (tables as views under their names) for the final result of
# each stream once all input has arrived; the tests compare the streams with it.

CLASS_COUNTS_STREAM_SQL = f"""
SELECT CASE WHEN (CASE WHEN c = 0 THEN 0.001 ELSE c END) > 0.001 THEN 1 ELSE 0 END AS has_claim,
       count(*) AS lines
FROM (SELECT {number_sql("ClaimNb")} AS c FROM (SELECT DISTINCT * FROM policy_feed))
GROUP BY 1
"""

FEED_QUALITY_STREAM_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE bad) AS bad_lines,
       count(*) - count(*) FILTER (WHERE bad) AS good_lines
FROM (SELECT file_name, {" OR ".join(bad_field_sql(c) for c in FIELDS)} AS bad
      FROM (SELECT DISTINCT * FROM policy_feed))
GROUP BY file_name
"""

FEED_LINES_BY_DAY_STREAM_SQL = f"""
SELECT timezone('UTC', f.as_of)::DATE AS as_of_day, l.Region AS region, count(*) AS lines,
       coalesce(sum(l.c), 0.0)::DOUBLE AS claims, count(*) FILTER (WHERE l.c IS NULL) AS bad_claims
FROM (SELECT *, {number_sql("ClaimNb")} AS c FROM (SELECT DISTINCT * FROM policy_feed)) l
JOIN feed_files f USING (file_name)
GROUP BY 1, 2
"""


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _lines(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """Distinct extract lines from the stream (dedupe state lives in the checkpoint)."""
    return read_feed_stream(spark, source, max_files).dropDuplicates(feed.LINE_KEY)


def class_counts_stream(
    spark: SparkSession, base_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running count of distinct extract lines with and without a claim."""
    src = source or source_glob(base_dir, "policy_feed")
    root = stream_dir(spark, "class_counts_stream", src)
    counts = (
        _lines(spark, src, max_files)
        .select(feed.feed_class().alias("has_claim"))
        .groupBy("has_claim")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    run_available(counts, root, overwrite_result(f"{root}/result"), "complete")
    return _read_or_empty(spark, f"{root}/result", "has_claim int, lines bigint")


def feed_quality_stream(
    spark: SparkSession, base_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Per extract file: distinct lines, bad lines and good lines, kept current as files arrive.

    Runs in update mode: each batch writes only the files whose counts it
    changed, and the result keeps each file's newest counts.
    """
    src = source or source_glob(base_dir, "policy_feed")
    root = stream_dir(spark, "feed_quality_stream", src)
    per_file = (
        _lines(spark, src, max_files)
        .select("file_name", feed.line_is_bad().alias("bad"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("bad_lines"))
        .withColumn("good_lines", F.col("lines") - F.col("bad_lines"))
    )
    run_available(per_file, root, write_updates(f"{root}/updates"), "update")
    return latest_updates(
        spark, f"{root}/updates", ["file_name"], "file_name string, lines bigint, bad_lines bigint, good_lines bigint"
    )


def feed_lines_by_day_stream(
    spark: SparkSession, base_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Lines and claims per snapshot day and region; late files update old days."""
    src = source or source_glob(base_dir, "policy_feed")
    root = stream_dir(spark, "feed_lines_by_day_stream", src)
    files = feed.broadcast_if_small(read_table(spark, base_dir, "feed_files").select("file_name", "as_of"))
    claim = parse_number("ClaimNb")
    per_day = (
        _lines(spark, src, max_files)
        .join(files, "file_name", "inner")
        .select(utc_date("as_of").alias("as_of_day"), F.col("Region").alias("region"), claim.alias("claim"))
        .groupBy("as_of_day", "region")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("claim"), F.lit(0.0)).alias("claims"),
            F.count_if(F.col("claim").isNull()).alias("bad_claims"),
        )
    )
    run_available(per_day, root, overwrite_result(f"{root}/result"), "complete")
    return _read_or_empty(
        spark, f"{root}/result", "as_of_day date, region string, lines bigint, claims double, bad_claims bigint"
    )


def ingest_policy_feed_stream(
    spark: SparkSession, base_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Typed extract lines appended as files arrive, invalid ones also to a quarantine table.

    Returns the typed table after everything available has been ingested.
    """
    src = source or source_glob(base_dir, "policy_feed")
    root = stream_dir(spark, "ingest_policy_feed_stream", src)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = feed.type_lines(batch).persist()
        typed.write.mode("overwrite").parquet(f"{root}/typed/batch={batch_id}")
        typed.filter(~F.col("is_valid")).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        typed.unpersist()

    run_available(_lines(spark, src, max_files), root, handle)
    schema = ", ".join(
        [f"{c} {'bigint' if c == 'policy_id' else 'string' if c in ('area', 'veh_brand', 'veh_gas', 'region_code') else 'double'}"
         for c in feed.TYPED_COLUMNS]
        + ["file_name string", "line_no bigint", "is_valid boolean"]
    )
    out = _read_or_empty(spark, f"{root}/typed", schema)
    return out.drop("batch") if "batch" in out.columns else out


def upsert_policy_master_stream(
    spark: SparkSession, base_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The policy master kept current from arriving extracts; late files never win."""
    src = source or source_glob(base_dir, "policy_feed")
    root = stream_dir(spark, "upsert_policy_master_stream", src)
    files = read_table(spark, base_dir, "feed_files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(spark, f"{root}/master", batch, files)

    run_available(read_feed_stream(spark, src, max_files), f"{root}/{_MERGED}", handle)
    version = latest_version(spark, f"{root}/master")
    if not version:
        return spark.createDataFrame([], _MASTER_SCHEMA)
    return read_version(spark, f"{root}/master", version, "master").select(*feed.MASTER_COLUMNS, "versions")


_MASTER_SCHEMA = (
    "policy_id bigint, claim_nb double, exposure double, area string, veh_power double, veh_age double, "
    "driv_age double, bonus_malus double, veh_brand string, veh_gas string, density double, region_code string, "
    "file_name string, line_no bigint, as_of timestamp, versions bigint"
)


# Folder for the progress of streams that merge into a master.  They keep no state but their tables.
_MERGED = "merged"


def _merge_batch(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    files: DataFrame,
    extra: dict[str, Callable[[int, DataFrame], DataFrame]] | None = None,
) -> int:
    """Merge one batch of extract lines into the versioned master; returns the new version.

    Copies within the batch collapse, and lines already merged (a copy that
    arrives later, or a replayed batch) are skipped, so they change nothing.
    ``extra`` may add tables to the same commit, each made from (old version,
    new lines) once the new master is stored.
    """
    version = latest_version(spark, root)
    master = read_version(spark, root, version, "master") if version else None
    seen = read_version(spark, root, version, "seen") if version else None
    typed = feed.type_lines(lines.dropDuplicates(feed.LINE_KEY)).drop("is_valid")
    delta = feed.new_lines(feed.listed_lines(typed, files), seen).persist()
    merged = feed.merge_master(master, delta)
    keys = delta.select(*feed.LINE_KEY)
    tables = {"master": merged, "seen": keys if seen is None else seen.unionByName(keys)}
    for name, make in (extra or {}).items():
        tables[name] = partial(make, version, delta)
    commit_version(spark, root, version + 1, tables)
    delta.unpersist()
    return version + 1


def score_policies_stream(
    spark: SparkSession, base_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Scores of the current policy book, kept current as extract files arrive.

    Each batch merges into the master and rescoring touches only the policies
    whose newest line changed; the scores table is versioned with the master,
    so a restart resumes with the newest score per policy.
    """
    from claimlens.plans.model_jobs import score_policies, tuned_models

    src = source or source_glob(base_dir, "policy_feed")
    root = stream_dir(spark, "score_policies_stream", src)
    files = read_table(spark, base_dir, "feed_files")
    models = tuned_models(spark, base_dir)
    master_root = f"{root}/master"

    def rescore(version: int, delta: DataFrame) -> DataFrame:
        merged = read_version(spark, master_root, version + 1, "master")
        if not version:
            return score_policies(merged, models)
        touched = delta.select("policy_id").distinct()
        fresh = score_policies(merged.join(touched, "policy_id", "left_semi"), models)
        old = read_version(spark, master_root, version, "scores").join(touched, "policy_id", "left_anti")
        return old.unionByName(fresh)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(spark, master_root, batch, files, {"scores": rescore})

    run_available(read_feed_stream(spark, src, max_files), f"{root}/{_MERGED}", handle)
    version = latest_version(spark, master_root)
    if not version:
        return spark.createDataFrame([], "policy_id bigint, model string, prediction double, reason string")
    return read_version(spark, master_root, version, "scores")
