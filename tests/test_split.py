"""Exact stratified splits: quotas, determinism, and agreement with SQL."""

from __future__ import annotations

import math
import os
from fractions import Fraction

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlens.operators.split import SplitStage, holdout_split, quotas, stratified_split, validation_split


@given(st.dictionaries(st.integers(0, 5), st.integers(0, 500), min_size=1, max_size=6), st.integers(1, 99))
@settings(max_examples=200, deadline=None)
def test_quotas_are_exact(sizes, pct):
    frac = Fraction(pct, 100)
    q = quotas(sizes, frac)
    n = sum(sizes.values())
    total = math.ceil(frac * n)
    assert sum(q.values()) == total
    for c, m in sizes.items():
        assert 0 <= q[c] <= m
        if n:
            assert abs(q[c] - Fraction(m * total, n)) < 1


def _rows(spark, n, positives):
    # Made-up policies: ids with gaps, the first `positives` of them with a claim.
    return spark.createDataFrame(
        [(i * 7 + 3, 1.0 if i < positives else 0.0) for i in range(n)], "policy_id bigint, claim_nb double"
    )


def test_holdout_counts_disjoint_and_stable(spark):
    df = _rows(spark, 1003, 61)
    a = holdout_split(df).select("policy_id", "claim_nb", "split")
    counts = a.groupBy("split", (F.col("claim_nb") > 0).alias("pos")).count().collect()
    got = {(r["split"], r["pos"]): r["count"] for r in counts}
    q = quotas({0: 942, 1: 61}, Fraction(3, 10))
    assert got[("test", True)] == q[1] and got[("test", False)] == q[0]
    assert got[("train", True)] == 61 - q[1] and got[("train", False)] == 942 - q[0]
    assert a.count() == 1003 and a.select("policy_id").distinct().count() == 1003

    again = holdout_split(df.repartition(7, "claim_nb")).select("policy_id", "split")
    assert sorted(map(tuple, a.select("policy_id", "split").collect())) == sorted(map(tuple, again.collect()))
    other_seed = holdout_split(df, seed=6).select("policy_id", "split")
    assert sorted(map(tuple, other_seed.collect())) != sorted(map(tuple, again.collect()))


def test_validation_split_nests(spark):
    df = _rows(spark, 2000, 120)
    s = validation_split(df)
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts["test"] == 600
    assert counts["validation"] == 140
    assert counts["fit"] == 1260
    # The test rows are those of the 70/30 split with the same seed.
    test_ids = {r[0] for r in s.filter("split = 'test'").select("policy_id").collect()}
    holdout_ids = {r[0] for r in holdout_split(df).filter("split = 'test'").select("policy_id").collect()}
    assert test_ids == holdout_ids


def test_rows_are_split_in_place(spark):
    # Joining or shuffling all policies to place a few takes most of the time on large tables.
    df = _rows(spark, 1003, 61)
    plan = validation_split(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan and "Repartition" not in plan


def test_many_buckets_match_plain_rank(spark):
    # Enough rows that the boundary search uses two hex digits of the hash.
    df = spark.range(0, 120_000).select(
        (F.col("id") * 3 + 1).alias("policy_id"), (F.col("id") % 17 == 0).cast("int").alias("label")
    )
    stage = SplitStage.of("test", "0.3")
    got = stratified_split(df, "label", "policy_id", [stage], rest="train").filter("split = 'test'")
    sizes = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    q = quotas(sizes, stage.fraction)
    h = F.md5(F.concat(F.lit("5:test:"), F.col("policy_id").cast("string")))
    w = Window.partitionBy("label").orderBy(h, "policy_id")
    ranked = df.withColumn("r", F.row_number().over(w))
    cond = None
    for c, k in q.items():
        part = (F.col("label") == c) & (F.col("r") <= k)
        cond = part if cond is None else cond | part
    want = ranked.filter(cond).select("policy_id")
    assert got.select("policy_id").exceptAll(want).count() == 0
    assert want.exceptAll(got.select("policy_id")).count() == 0


def test_matches_sql_on_policy_table(spark, small_dir):
    path = os.path.join(small_dir, "policy_years.parquet")
    policies = spark.read.parquet(path)
    got = {r[0] for r in holdout_split(policies).filter("split = 'test'").select("policy_id").collect()}
    con = duckdb.connect()
    sizes = dict(
        con.execute(
            f"SELECT (claim_nb > 0)::INT, count(*) FROM read_parquet('{path}') GROUP BY 1"
        ).fetchall()
    )
    q = quotas(sizes, Fraction(3, 10))
    want = {
        r[0]
        for r in con.execute(
            f"""
            SELECT policy_id FROM (
              SELECT policy_id, (claim_nb > 0)::INT AS c,
                     row_number() OVER (PARTITION BY (claim_nb > 0)::INT
                                        ORDER BY md5('5:test:' || policy_id::VARCHAR), policy_id) AS r
              FROM read_parquet('{path}'))
            WHERE (c = 0 AND r <= {q.get(0, 0)}) OR (c = 1 AND r <= {q.get(1, 0)})
            """
        ).fetchall()
    }
    assert got == want
