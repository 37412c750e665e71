"""Model reviews against NumPy, from the rows of each split and the coefficients of models fitted apart."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators import feed
from claimlens.operators.hindsight import claims_known_at_scoring
from claimlens.operators.split import validation_split
from claimlens.plans.study import  prepare_study
from claimlens.sources import read_table

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def policies(spark, small_dir):
    return read_table(spark, small_dir, "policy_years")


def _eta(row, model) -> float:
    """A policy's linear predictor from the model's vocabulary, scaling and named coefficients."""
    beta = {name: c for _, name, c in model.coefficient_rows()}
    scaler = model.encoder.scaler
    eta = beta["intercept"] + sum(beta[n] * (row[n] - m) / s for n, m, s in zip(scaler.features, scaler.means, scaler.stds) if s)
    return eta + sum(beta.get(f"{c}_{row[c]}", 0.0) for c in model.encoder.categorical)


def _deviance(y, mu):
    return np.mean(2 * (np.where(y > 0, y * np.log(np.maximum(y, 1e-9) / mu), 0) - (y - mu)))


def _delivered(policies, spark):
    """Made-up deliveries: a third of the policies in each of two quarters and, after a gap, the rest."""
    sent = [dt.datetime(2024, 3, 31, 23, 30, tzinfo=UTC), dt.datetime(2024, 4, 1, tzinfo=UTC), dt.datetime(2024, 12, 5, tzinfo=UTC)]
    files = spark.createDataFrame([(i, t, t, f"f{i}") for i, t in enumerate(sent)], "third int, sent_at timestamp, as_of timestamp, file_name string")
    lines = policies.withColumn("third", (F.col(preset.KEY) % 3).cast("int")).join(files, "third").withColumn("line_no", F.col(preset.KEY))
    # Policies of the first file are restated in the last one, with one claim more.
    again = lines.where("third = 0").drop("sent_at", "as_of", "file_name").withColumn("claim_nb", F.col("claim_nb") + 1)
    again = again.join(files.where("third = 2").drop("third"))
    return lines.unionByName(again).select(*feed.TYPED_COLUMNS, "file_name", "line_no", "as_of", "sent_at")


def test_runs_know_only_what_was_sent_by_then(spark):
    def day(d):
        return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=d)

    # (policy, as_of, sent_at, line, claims): the second file came late, with an older snapshot.
    sent = [(1, 10, 11, 1, 0.0), (1, 5, 40, 1, 9.0), (1, 70, 71, 1, 1.0), (1, 70, 71, 2, None), (2, 70, 71, 3, 2.0)]
    lines = spark.createDataFrame(
        [(p, day(a), day(s), n, f"f{s}", c, 0.5) for p, a, s, n, c in sent],
        "policy_id bigint, as_of timestamp, sent_at timestamp, line_no bigint, file_name string, claim_nb double, exposure double",
    )
    scores = spark.createDataFrame([(r, p) for r in (1, 2, 3, 4, 9) for p in (1, 2, 3, 3)], "run_id bigint, policy_id bigint")
    runs = spark.createDataFrame([(1, day(0)), (2, day(10)), (2, day(11)), (3, day(50)), (4, day(71))], "run_id bigint, logged_at timestamp")
    got = {(r["run_id"], r["policy_id"]): (r["exposure_then"], r["claim_nb_then"], r["claim_nb_now"]) for r in claims_known_at_scoring(scores, runs, lines).collect()}
    want = {(r, p): (None, None, {1: None, 2: 2.0, 3: None}[p]) for r in (1, 2, 3, 4) for p in (1, 2, 3)}
    want |= {(2, 1): (0.5, 0.0, None), (3, 1): (0.5, 0.0, None), (4, 1): (0.5, None, None), (4, 2): (0.5, 2.0, 2.0)}
    assert got == want
