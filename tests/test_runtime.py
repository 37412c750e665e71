"""How tables are spread over tasks."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from claimlens import runtime
from claimlens.plans import feed_jobs


def test_a_task_never_gets_more_rows_than_fit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_PARTITION", 100)
    rows = spark.range(0, 10_000, 1, 2)
    placed = runtime.spread(rows, "id")
    sizes = [r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect()]
    assert placed.rdd.getNumPartitions() == 100 and sum(sizes) == 10_000 and max(sizes) < 200
    # A table that is split finely enough stays as it is.
    assert runtime.spread(placed, "id") is placed


def test_an_aggregate_over_a_finely_split_table_gets_enough_partitions(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_PARTITION", 100)
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(0, 15_000, 1, 300)
    groups = runtime.spread_by(rows, "id").groupBy("id").count()
    sizes = [r["count"] for r in groups.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > own and sum(sizes) == 15_000 and max(sizes) < 200
    # Larger partitions are taken before the shuffle has to sort.
    monkeypatch.setattr(runtime, "ROWS_PER_PARTITION", 30)
    assert runtime.spread_by(rows, "id").rdd.getNumPartitions() == runtime.UNSORTED_PARTITIONS


def test_derived_tables_are_dealt_out_by_their_rows(spark, small_dir, monkeypatch):
    # A low limit makes the small tables too large for the session's 8 partitions.
    monkeypatch.setattr(runtime, "ROWS_PER_PARTITION", 50)
    for query in (feed_jobs.policy_book, feed_jobs.claims_known_at_scoring):
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        by_policy = re.findall(r"Exchange hashpartitioning\(policy_id#\d+L(?:, month#\d+)?, (\d+)\)", plan)
        assert by_policy and all(int(n) > 8 for n in by_policy), (query.__name__, by_policy)
