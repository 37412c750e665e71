"""Gaps between distributions and areas under curves against brute force over made-up values."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from claimlens.operators.distributions import area_under_curve, largest_gap, share_distance
from claimlens.operators.metrics import discrimination


def _rows():
    rng = random.Random(1)
    rows = [("ties", float(rng.randrange(6)), rng.random() < 0.3) for _ in range(400)]
    rows += [("fine", rng.gauss(0, 1) + left, left) for left in (False, True) for _ in range(150)]
    rows += [("same", float(v), left) for v in range(3) for left, n in ((True, 2), (False, 6)) for _ in range(n)]
    rows += [("apart", 1.0 + left, left) for left in (False, True, True)]
    return rows + [("one side", 1.0, True), (None, 3.0, True), (None, 4.0, False)]


@pytest.fixture(scope="module", params=[1, 7])
def rows(spark, request):
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # so that groups do lie in pieces
    yield spark.createDataFrame(_rows(), "g string, v double, side boolean").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _sides(g):
    left = [v for h, v, s in _rows() if h == g and s]
    return left, [v for h, v, s in _rows() if h == g and not s]


def _share(values, v):
    return sum(x <= v for x in values) / len(values)


GROUPS = ["ties", "fine", "same", "apart", "one side", None]


def test_largest_gap(rows):
    got = {r["g"]: r["gap"] for r in largest_gap(rows, ["g"], "v", F.col("side"), ~F.col("side")).collect()}
    swapped = {r["g"]: r["gap"] for r in largest_gap(rows, ["g"], "v", ~F.col("side"), F.col("side")).collect()}
    assert got == swapped and set(got) == set(GROUPS)
    for g in GROUPS:
        left, right = _sides(g)
        expected = max(abs(_share(left, v) - _share(right, v)) for v in left + right) if left and right else None
        assert got[g] == (None if expected is None else pytest.approx(expected, abs=1e-12))
    assert got["same"] == 0.0 and got["apart"] == 1.0


def test_area_under_curve(rows):
    got = {r["g"]: r["auc"] for r in area_under_curve(rows, ["g"], "v", F.col("side")).collect()}
    for g in GROUPS:
        left, right = _sides(g)
        pairs = [(a > b) + (a == b) / 2 for a in left for b in right]
        assert got[g] == (pytest.approx(sum(pairs) / len(pairs), abs=1e-12) if pairs else None)


def test_share_distance(rows):
    got = {r["g"]: r["distance"] for r in share_distance(rows, ["g"], "v", F.col("side"), ~F.col("side")).collect()}
    for g in GROUPS:
        left, right = _sides(g)
        apart = [abs(left.count(v) / len(left) - right.count(v) / len(right)) for v in {*left, *right}] if left and right else None
        assert got[g] == (pytest.approx(sum(apart) / 2, abs=1e-12) if apart else None)
    assert got["same"] == 0.0 and got["apart"] == 1.0


def test_no_rows_have_no_groups(rows):
    assert largest_gap(rows.limit(0), ["g"], "v", F.col("side"), ~F.col("side")).count() == 0
    assert area_under_curve(rows.limit(0), ["g"], "v", F.col("side")).count() == 0


def test_discrimination_of_a_constant_and_a_telling_model(spark):
    claims = [True, False, False, False]
    scored = [(m, s, p, c) for s in ("train", "test") for m, ps in (("flat", [0.25] * 4), ("good", [0.6, 0.2, 0.1, 0.1])) for p, c in zip(ps, claims)]
    got = {(r["model"], r["split"]): r for r in discrimination(spark.createDataFrame(scored, "model string, split string, p double, claim boolean")).collect()}
    base = -(math.log(0.25) + 3 * math.log(0.75)) / 4
    for (model, _), r in got.items():
        assert (r["n"], r["positives"], r["auc"]) == (4, 1, 0.5 if model == "flat" else 1.0)
        assert r["base_log_loss"] == pytest.approx(base)
        assert r["log_loss"] == pytest.approx(base if model == "flat" else -math.log(0.6 * 0.8 * 0.9 * 0.9) / 4)
