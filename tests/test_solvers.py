"""Models fitted together against MLlib's own fits, and the number of passes they take."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators import models, solvers, tuning
from claimlens.operators.features import FeatureEncoder, ScalerStats, Vocabulary
from claimlens.plans import study
from claimlens.sources import read_table


@pytest.fixture(scope="module")
def design(spark):
    # Made-up policies: two numbers, one category with a rare level, and claims that depend on both.
    rng = np.random.default_rng(1)
    n = 3000
    x, z, level = rng.normal(size=n), rng.normal(size=n), rng.choice(["a", "b", "c"], n, p=[0.6, 0.38, 0.02])
    y = rng.poisson(np.exp(-1 + 0.5 * x + (level == "b")))
    floored = np.where(y == 0, 0.001, y)
    rows = zip(x.tolist(), z.tolist(), level.tolist(), floored.tolist(), np.log(floored).tolist(), (y > 0).astype(int).tolist())
    df = spark.createDataFrame(list(rows), f"x double, z double, level string, {preset.FLOORED} double, {preset.LOG_COUNT} double, {preset.HAS_CLAIM} int")
    scaler = ScalerStats(("x", "z"), (n, n), (0.0, 0.0), (1.0, 1.0))
    encoder = FeatureEncoder(("x", "z"), ("level",), Vocabulary({"level": ("a", "b", "c")}), scaler)
    return df, encoder


def test_models_fitted_together_equal_single_fits(design, monkeypatch):
    df, encoder = design
    passes = []
    advance = solvers._advance
    monkeypatch.setattr(solvers, "_advance", lambda *a: passes.append(1) or advance(*a))
    jobs = [(m, r) for m in preset.MODELS for r in (0.001, 0.1, 10.0)]
    targets = [preset.FLOORED, preset.LOG_COUNT, preset.HAS_CLAIM]
    together = models.fit_models(models.design_table(df, encoder, targets).cache(), jobs, encoder)
    # 15 models take no more passes than the slowest of them.
    assert 0 < len(passes) <= 15
    monkeypatch.setattr(models, "SHARED_PASS_WIDTH", 0)
    alone = models.fit_models(models.design_table(df, encoder, targets).cache(), jobs, encoder)
    for a, b in zip(together, alone, strict=True):
        assert np.allclose([a.intercept, *a.coefficients], [b.intercept, *b.coefficients], rtol=1e-5, atol=1e-6), (a.name, a.reg_param)
        assert [c == 0 for c in a.coefficients] == [c == 0 for c in b.coefficients]


def test_models_measured_together_equal_their_expressions(design, monkeypatch):
    df, encoder = design
    jobs = [(m, r) for m in preset.MODELS for r in (0.001, 10.0)]
    targets = [preset.FLOORED, preset.LOG_COUNT, preset.HAS_CLAIM]
    fitted = list(enumerate(models.fit_models(models.design_table(df, encoder, targets).cache(), jobs, encoder)))
    # Some rows lack a label or have a level that no model knows.
    rows = df.withColumn("split", F.expr("CASE WHEN z > 1 THEN 'validation' WHEN z > -1 THEN 'fit' ELSE 'test' END"))
    rows = rows.withColumns({
        "level": F.expr("CASE WHEN x < -1 THEN 'new' ELSE level END"),
        preset.LOG_COUNT: F.expr(f"CASE WHEN x < 1 THEN {preset.LOG_COUNT} END"),
    })
    together = sorted(map(tuple, tuning.evaluate(rows, fitted).collect()))
    monkeypatch.setattr(models, "SHARED_PASS_WIDTH", 0)
    alone = sorted(map(tuple, tuning.evaluate(rows, fitted).collect()))
    assert len(together) == 2 * len(jobs) and [r[:5] for r in together] == [r[:5] for r in alone]
    assert np.allclose([r[5] for r in together], [r[5] for r in alone], rtol=1e-9)


def test_measuring_takes_no_expression_for_each_model(design):
    df, encoder = design
    spec = preset.MODELS_BY_NAME["poisson"]
    model = models.FittedModel(spec, 0.1, 0.0, (0.1,) * encoder.width, encoder)
    # The result holds the finished figures: nothing is left to compute row by row.
    plan = tuning.evaluate(df.withColumn("split", F.lit("fit")), [(0, model)] * 50)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_unseen_levels_and_missing_numbers_stop_a_fit(design):
    df, encoder = design
    spec = preset.MODELS_BY_NAME["poisson"]
    for column, bad in (("level", "'new'"), ("level", "CAST(NULL AS STRING)"), ("x", "CAST(NULL AS DOUBLE)")):
        rows = df.withColumn(column, F.expr(bad))
        with pytest.raises(Exception, match="unseen level|holds no number"):
            models.fit_model(models.design_table(rows, encoder, [spec.target]), spec, 0.1, encoder)


def test_blocks_of_rows_give_the_same_models(design):
    df, encoder = design
    spec = preset.MODELS_BY_NAME["poisson"]
    rows = models.design_table(df.withColumn("w", F.expr("CAST(abs(hash(x)) % 3 AS TINYINT)")), encoder, [spec.target, "w"])
    blocks = solvers.gather(rows.withColumn("part", F.expr("CAST(w AS INT)")), len(encoder.numeric))
    assert blocks.count() < rows.count() / 100
    for weight in (None, "w"):
        a, b = (models.fit_model(d, spec, 0.1, encoder, weight) for d in (rows, blocks))
        assert np.allclose([a.intercept, *a.coefficients], [b.intercept, *b.coefficients], rtol=1e-9, atol=1e-9)
    some = models.fit_model(blocks.where("part = 1"), spec, 0.1, encoder)
    same = models.fit_model(rows.where("w = 1"), spec, 0.1, encoder)
    assert np.allclose(some.coefficients, same.coefficients, rtol=1e-9, atol=1e-9)
    missing = df.select(encoder.packed(strict=False).alias("features"), F.lit(1).alias("part"), spec.target)
    missing = missing.withColumn("features", F.expr("transform(features, (v, i) -> CASE WHEN i <> 1 THEN v END)"))
    with pytest.raises(Exception, match="numeric column z holds no number"):
        models.fit_model(solvers.gather(missing, len(encoder.numeric)), spec, 0.1, encoder)


def test_a_study_hands_its_rows_to_python_once(spark, small_dir, monkeypatch):
    packed, passes = [], []
    gather, advance = study.gather, solvers._advance
    monkeypatch.setattr(study, "gather", lambda *a: packed.append(1) or gather(*a))
    monkeypatch.setattr(solvers, "_advance", lambda design, encoder, fits: passes.append(encoder) or advance(design, encoder, fits))
    prep = study.prepare_study(read_table(spark, small_dir, "policy_years"))
    study.run_study(prep, [preset.MODELS_BY_NAME["poisson"]], grid=(0.01, 0.1))
    assert len(packed) == 1
    # The refit starts from the tuned model, so it needs fewer passes.
    assert passes.count(prep.encoders["final"]) < passes.count(prep.encoders["tuning"])
    prep.release()
