"""Model fits checked against closed forms and first-order conditions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators.models import estimator
from claimlens.plans import model_jobs
from claimlens.plans.study import fit_final, fit_holdout, prepare_study, retrain, run_study
from claimlens.preset import ModelSpec
from claimlens.sources import read_table


def _one_feature(spark, n=400):
    # Made-up rows: a feature with ties and a noisy linear response.
    xs = [float(i % 37) / 3.0 for i in range(n)]
    ys = [0.4 * x + math.sin(i * 1.7) for i, x in enumerate(xs)]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(df), np.array(xs), np.array(ys)


def test_ridge_matches_closed_form(spark):
    design, x, y = _one_feature(spark)
    spec = ModelSpec("linear_l2", "linear", "l2", "y", "rmse")
    for lam in (0.01, 0.1, 1.0):
        m = estimator(spec, lam).fit(design)
        c = np.mean((x - x.mean()) * (y - y.mean()))
        beta = c / (x.var() * (1.0 + lam / y.std()))
        assert abs(m.coefficients[0] - beta) < 1e-9
        assert abs(m.intercept - (y.mean() - beta * x.mean())) < 1e-9


def test_lasso_matches_closed_form(spark):
    design, x, y = _one_feature(spark)
    spec = ModelSpec("linear_l1", "linear", "l1", "y", "rmse")
    c = np.mean((x - x.mean()) * (y - y.mean()))
    for lam in (0.01, 0.5, 10.0):
        m = estimator(spec, lam).fit(design)
        beta = math.copysign(max(abs(c) - lam * x.std(), 0.0), c) / x.var()
        assert abs(m.coefficients[0] - beta) < 1e-7
        assert abs(m.intercept - (y.mean() - beta * x.mean())) < 1e-7
    # A large penalty zeroes the coefficient exactly.
    assert estimator(spec, 10.0).fit(design).coefficients[0] == 0.0


def test_full_width_models_are_optimal(spark, small_dir):
    report = model_jobs.optimality_check(spark, small_dir)
    rows = report.collect()
    models = {r["model"] for r in rows}
    assert models == {m.name for m in preset.MODELS}
    width = len([r for r in rows if r["model"] == "poisson"])
    assert width > len(preset.NUMERIC_FEATURES) + 1
    # The gradient scale differs per model; compare violations with the largest gradient.
    for name in models:
        mine = [r for r in rows if r["model"] == name]
        scale = max(abs(r["gradient"]) for r in mine) or 1.0
        worst = max(r["violation"] for r in mine)
        assert worst <= max(1e-3 * scale, 1e-6), (name, worst, scale)
    l1_zeros = [r for r in rows if r["model"] in ("linear_l1", "logistic_l1") and r["coefficient"] == 0.0]
    assert all(r["violation"] == 0.0 for r in l1_zeros)


def _by_hand(row, model) -> float:
    """A policy's linear predictor from the model's vocabulary, scaling and named coefficients."""
    beta = {name: c for _, name, c in model.coefficient_rows()}
    scaler = model.encoder.scaler
    eta = beta["intercept"]
    for name, mean, std in zip(scaler.features, scaler.means, scaler.stds):
        eta += beta[name] * (row[name] - mean) / std
    return eta + sum(beta.get(f"{c}_{row[c]}", 0.0) for c in model.encoder.categorical)


def test_retrained_and_current_model_keep_their_own_scaling(spark, small_dir):
    policies = read_table(spark, small_dir, "policy_years")
    # Made-up newer book: older cars, more claims, one region fewer.
    book = policies.where("region_code <> 'R22'").withColumn("veh_age", F.col("veh_age") * 2 + 1).withColumn("claim_nb", F.col("claim_nb") * 2)
    comparison, retrained = retrain(policies, book)
    got = {r["model"]: r for r in comparison.collect()}
    current, new = fit_holdout(policies), fit_holdout(book)
    assert new.model == retrained and new.model.encoder != current.model.encoder
    test = new.rows("test").collect()
    y = np.array([r[preset.FLOORED] for r in test])
    for name, fit in (("current", current), ("retrained", new)):
        mu = np.exp([_by_hand(r, fit.model) for r in test])
        r = got[name]
        assert (r["train_rows"], r["test_rows"]) == (fit.rows("train").count(), len(test))
        assert np.allclose([r["mean_label"], r["mean_prediction"], r["rmse"]], [y.mean(), mu.mean(), np.sqrt(np.mean((y - mu) ** 2))])
    current.data.unpersist(), new.data.unpersist()


def test_predictions_match_the_coefficients(spark, small_dir):
    prep = prepare_study(read_table(spark, small_dir, "policy_years"))
    names = {"poisson": model_jobs.predict_poisson, "linear": model_jobs.predict_linear, "logistic": model_jobs.predict_logistic}
    models = {m.name: m for m in fit_final(prep, [(s, preset.DEFAULT_REG) for s in preset.MODELS])}
    policies = {r[preset.KEY]: r for r in prep.rows(["test"]).collect()}
    prep.release()
    for family, job in names.items():
        rows = job(spark, small_dir).collect()
        used = {r["model"] if "model" in r else family for r in rows}
        assert len(rows) == len(policies) * len(used) and len(used) == (1 if family == "poisson" else 2)
        for r in rows:
            model = models[r["model"] if "model" in r else family]
            eta, label = _by_hand(policies[r[preset.KEY]], model), policies[r[preset.KEY]][model.spec.target]
            expected = {"poisson": math.exp(eta), "linear": eta, "logistic": float(eta > 0)}[family]
            assert r["label"] == label and math.isclose(r["prediction"], expected, rel_tol=1e-6, abs_tol=1e-9)
            if family == "logistic":
                assert math.isclose(r["probability"], 1 / (1 + math.exp(-eta)), rel_tol=1e-6)


def test_study_scores_match_numpy(spark, small_dir):
    """Every score of a study, from the rows of its split and the models that the study kept."""
    prep = prepare_study(read_table(spark, small_dir, "policy_years"))
    specs = [preset.MODELS_BY_NAME[n] for n in ("poisson", "linear_l2", "logistic_l2")]
    result = run_study(prep, specs, grid=(0.01, 1.0))
    rows = {s: prep.rows([s]).collect() for s in ("fit", "validation", "test")}
    prep.release()

    def score(model, split):
        eta = np.array([_by_hand(r, model) for r in rows[split]])
        y = np.array([r[model.spec.target] for r in rows[split]])
        if model.spec.metric == "accuracy":
            return np.mean((eta > 0) == (y == 1))
        return np.sqrt(np.mean((y - (np.exp(eta) if model.name == "poisson" else eta)) ** 2))

    table = {(r["model"], r["grid_pos"], r["split"]): r for r in result.sweep.collect()}
    assert len(table) == len(specs) * (2 * 2 + 1)
    for pos, model in result.tuned_models:
        for split in ("fit", "validation"):
            assert math.isclose(table[model.name, pos, split]["value"], score(model, split), rel_tol=1e-6)
    for model in result.final_models:
        by_pos = {pos: table[model.name, pos, "validation"]["value"] for pos in (0, 1)}
        best = (max if model.spec.metric == "accuracy" else min)(by_pos, key=by_pos.get)  # ties to the earliest
        assert model.reg_param == (0.01, 1.0)[best] and table[model.name, best, "test"]["chosen"]
        assert math.isclose(table[model.name, best, "test"]["value"], score(model, "test"), rel_tol=1e-6)
    compared = {r["model"]: r["test_value"] for r in result.comparison.collect()}
    assert compared == {m.name: table[k]["value"] for m in result.final_models for k in table if k[0] == m.name and k[2] == "test"}
