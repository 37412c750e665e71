"""Streams over files that arrive in stages, with restarts and a repeated delivery."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from claimlens.operators import feed
from claimlens.plans import feed_jobs
from claimlens.sources import FEED_SCHEMA
from claimlens.streaming import feed_streams
from claimlens.streaming.common import source_glob, stream_dir


def _stage_files(small_dir: str, landing: str) -> list[str]:
    """Cut the small extract table into four arrival files; the last repeats the first."""
    table = pq.read_table(os.path.join(small_dir, "policy_feed.parquet"))
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    paths = []
    for i in range(3):
        path = os.path.join(landing, f"part{i}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        paths.append(path)
    return paths


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_streams_resume_and_match_batch(spark, small_dir):
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    landing = tempfile.mkdtemp(prefix="stream-landing-")
    parts = _stage_files(small_dir, staging)
    source = os.path.join(landing, "policy_feed*.parquet")

    def deliver(i: int, name: str) -> None:
        shutil.copy(parts[i], os.path.join(landing, f"policy_feed_{name}.parquet"))

    deliver(2, "a")
    first = feed_streams.class_counts_stream(spark, small_dir, source=source)
    assert sum(r["lines"] for r in first.collect()) > 0
    feed_streams.ingest_policy_feed_stream(spark, small_dir, source=source)

    deliver(0, "b")
    deliver(1, "c")
    deliver(2, "d")  # the first file delivered again under a new name
    counts = feed_streams.class_counts_stream(spark, small_dir, source=source, max_files=1)
    ingested = feed_streams.ingest_policy_feed_stream(spark, small_dir, source=source, max_files=1)
    again = feed_streams.class_counts_stream(spark, small_dir, source=source)

    whole = feed_jobs.read_feed_lines(spark, small_dir)
    batch_counts = whole.dropDuplicates(feed.LINE_KEY).groupBy(feed.feed_class().alias("has_claim")).count()
    assert _sorted(counts) == _sorted(batch_counts) == _sorted(again)
    assert _sorted(ingested) == _sorted(feed.ingest(whole))


def test_quality_stream_keeps_newest_counts_per_file(spark, small_dir):
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    landing = tempfile.mkdtemp(prefix="stream-landing-")
    parts = _stage_files(small_dir, staging)
    source = os.path.join(landing, "policy_feed*.parquet")
    for i, name in enumerate(["a", "b"]):
        shutil.copy(parts[i], os.path.join(landing, f"policy_feed_{name}.parquet"))
        feed_streams.feed_quality_stream(spark, small_dir, source=source)
    shutil.copy(parts[2], os.path.join(landing, "policy_feed_c.parquet"))
    shutil.copy(parts[0], os.path.join(landing, "policy_feed_d.parquet"))
    got = feed_streams.feed_quality_stream(spark, small_dir, source=source, max_files=1)
    lines = feed_jobs.read_feed_lines(spark, small_dir).dropDuplicates(feed.LINE_KEY)
    want = (
        lines.groupBy("file_name")
        .agg({"*": "count"})
        .withColumnRenamed("count(1)", "lines")
        .join(
            lines.filter(feed.line_is_bad()).groupBy("file_name").count().withColumnRenamed("count", "bad_lines"),
            "file_name",
            "left",
        )
        .fillna(0, ["bad_lines"])
    )
    assert sorted((r["file_name"], r["lines"], r["bad_lines"]) for r in got.collect()) == sorted(
        (r["file_name"], r["lines"], r["bad_lines"]) for r in want.collect()
    )


def test_master_stream_counts_copies_once_without_keeping_line_state(spark, tmp_path):
    # Lines made up for this test.
    fields = ["7", "1", "0.5", "A", "5", "3", "40", "50", "B1", "Regular", "100", "R24"]
    older, newer = (*fields, "a.csv", 1), ("7", "2", *fields[2:], "b.csv", 1)
    files = [("a.csv", datetime(2024, 1, 1), datetime(2024, 1, 2)), ("b.csv", datetime(2024, 2, 1), datetime(2024, 2, 2))]
    spark.createDataFrame(files, "file_name string, as_of timestamp, sent_at timestamp").write.parquet(f"{tmp_path}/feed_files.parquet")

    def arrive(part, lines):
        spark.createDataFrame(lines, FEED_SCHEMA).write.parquet(f"{tmp_path}/policy_feed-{part}.parquet")
        (row,) = feed_streams.upsert_policy_master_stream(spark, str(tmp_path)).collect()
        return row["claim_nb"], row["versions"]

    assert arrive(1, [newer, newer]) == (2.0, 1)
    assert arrive(2, [newer, older, older]) == (2.0, 2)
    root = stream_dir(spark, "upsert_policy_master_stream", source_glob(str(tmp_path), "policy_feed"))
    assert not list(Path(root).glob("*/checkpoint/state")) and not (Path(root) / "checkpoint" / "state").exists()
