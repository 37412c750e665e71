"""Poisson-bootstrap weights, weighted fits and the coefficient summary."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators import resample
from claimlens.operators.models import fit_model
from claimlens.plans.study import TRAIN, prepare_study
from claimlens.sources import read_table


def test_weights_follow_poisson_one(spark):
    n = 200_000
    keys = spark.range(n).withColumnRenamed("id", "policy_id")
    w = keys.select(resample.poisson_weight("policy_id", 5, 0).alias("a"), resample.poisson_weight("policy_id", 5, 1).alias("b"))
    counts = {r["a"]: r["count"] for r in w.groupBy("a").count().collect()}
    for k in range(6):
        p = math.exp(-1.0) / math.factorial(k)
        assert abs(counts.get(float(k), 0) - n * p) < 5 * math.sqrt(n * p * (1 - p)), k
    stats = w.agg(F.avg("a"), F.corr("a", "b")).first()
    assert abs(stats[0] - 1.0) < 0.01
    assert abs(stats[1]) < 0.01


def test_weighted_fit_equals_repeated_rows(spark):
    pol = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "policy_years")
    prep = prepare_study(pol)
    try:
        spec = preset.MODELS_BY_NAME["poisson"]
        enc = prep.encoders["final"]
        design = resample.weighted_design(prep.rows(TRAIN), enc, spec.target, preset.KEY, 5, 1).cache()
        weighted = fit_model(design, spec, 0.01, enc, weight="w0")
        repeated = design.select("features", spec.target, F.explode(F.array_repeat(F.lit(1), F.col("w0").cast("int"))))
        plain = fit_model(repeated, spec, 0.01, enc)
        assert math.isclose(weighted.intercept, plain.intercept, abs_tol=1e-6)
        assert np.allclose(weighted.coefficients, plain.coefficients, atol=1e-6)
        design.unpersist()
    finally:
        prep.release()


def test_stability_summary_matches_numpy(spark):
    # Made-up draws of two coefficients, one of them flipping sign.
    rng = np.random.default_rng(3)
    rows = []
    for b in range(25):
        rows.append(("poisson", 0.01, b, 0, "exposure", float(0.5 + rng.normal(0, 0.05)), 0.5))
        rows.append(("poisson", 0.01, b, 1, "density", float(rng.normal(0.01, 0.02)), 0.01))
    schema = (
        "model string, reg_param double, resample int, position int, feature_name string, "
        "coefficient double, estimate double"
    )
    got = {r["position"]: r for r in resample.coefficient_stability(spark.createDataFrame(rows, schema)).collect()}
    for pos in (0, 1):
        draws = np.array([r[5] for r in rows if r[3] == pos])
        est = rows[pos][6]
        r = got[pos]
        assert r["resamples"] == 25 and r["estimate"] == est
        assert math.isclose(r["boot_mean"], draws.mean(), abs_tol=1e-12)
        assert math.isclose(r["boot_std"], draws.std(ddof=1), abs_tol=1e-12)
        assert math.isclose(r["ci_low"], np.percentile(draws, 2.5), abs_tol=1e-12)
        assert math.isclose(r["ci_high"], np.percentile(draws, 97.5), abs_tol=1e-12)
        assert math.isclose(r["same_sign_share"], float(np.mean(np.sign(draws) == np.sign(est))), abs_tol=1e-12)
