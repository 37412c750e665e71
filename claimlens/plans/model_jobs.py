"""Model jobs: fit, score, tune, compare, export and verify the five models.

Each job reads ``policy_years`` from the folder it is given, prepares the
63/7/30 split and the encoders once, and fits only the models it reports.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators import feed, interactions, metrics, resample, segments, tariff
from claimlens.operators.models import (
    FittedModel,
    coefficients_frame,
    load_models,
    save_models,
)
from claimlens.operators.optimality import optimality_report
from claimlens.plans import review
from claimlens.plans.feed_jobs import listed_feed_lines, policy_book
from claimlens.plans.study import (
    TRAIN,
    PreparedStudy,
    fit_final,
    fit_on,
    minimum_slice,
    prepare_study,
    retrain,
    run_study,
)
from claimlens.runtime import job_dir, keep
from claimlens.sources import read_table, write_and_read_back, write_results

COEFFICIENT_COLUMNS = ["position", "feature_name", "coefficient"]
# Poisson-bootstrap resamples behind each coefficient interval.
BOOTSTRAP_RESAMPLES = 40


def _prep(spark: SparkSession, base_dir: str) -> PreparedStudy:
    return prepare_study(read_table(spark, base_dir, "policy_years"))


def _run_key(base_dir: str) -> str:
    """A stable folder name per input, so a re-run overwrites its own output."""
    return hashlib.md5(base_dir.rstrip("/").encode()).hexdigest()[:16]


def minimum_slice_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train/test RMSE of one Poisson model at a fixed penalty (70/30 split)."""
    return minimum_slice(read_table(spark, base_dir, "policy_years"))


def _fit_one(spark: SparkSession, base_dir: str, name: str, reg_param: float) -> DataFrame:
    prep = _prep(spark, base_dir)
    (model,) = fit_final(prep, [(preset.MODELS_BY_NAME[name], reg_param)])
    prep.release()
    return coefficients_frame(spark, [model]).select(*COEFFICIENT_COLUMNS)


def poisson_fit(spark: SparkSession, base_dir: str, reg_param: float = preset.DEFAULT_REG) -> DataFrame:
    """Named coefficients of the L2 Poisson model of the floored count."""
    return _fit_one(spark, base_dir, "poisson", reg_param)


def linear_l1_fit(spark: SparkSession, base_dir: str, reg_param: float = preset.DEFAULT_REG) -> DataFrame:
    """Named coefficients of the lasso model of the log count, zeros included."""
    return _fit_one(spark, base_dir, "linear_l1", reg_param)


def linear_l2_fit(spark: SparkSession, base_dir: str, reg_param: float = preset.DEFAULT_REG) -> DataFrame:
    """Named coefficients of the ridge model of the log count."""
    return _fit_one(spark, base_dir, "linear_l2", reg_param)


def logistic_l1_fit(spark: SparkSession, base_dir: str, reg_param: float = preset.DEFAULT_REG) -> DataFrame:
    """Named coefficients of the L1 logistic model of has-a-claim, zeros included."""
    return _fit_one(spark, base_dir, "logistic_l1", reg_param)


def logistic_l2_fit(spark: SparkSession, base_dir: str, reg_param: float = preset.DEFAULT_REG) -> DataFrame:
    """Named coefficients of the L2 logistic model of has-a-claim."""
    return _fit_one(spark, base_dir, "logistic_l2", reg_param)


def predict_poisson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected claims per test policy from the Poisson model at λ = 0.01."""
    prep = _prep(spark, base_dir)
    (m,) = fit_final(prep, [(preset.MODELS_BY_NAME["poisson"], preset.DEFAULT_REG)])
    prep.release()
    return prep.rows(["test"]).select(
        preset.KEY, F.col(preset.FLOORED).alias("label"), m.eta().alias("eta"), m.prediction().alias("prediction")
    )


def predict_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-count predictions per test policy from the lasso and ridge models."""
    prep = _prep(spark, base_dir)
    models = fit_final(prep, [(preset.MODELS_BY_NAME[n], preset.DEFAULT_REG) for n in ("linear_l1", "linear_l2")])
    prep.release()
    entries = [
        F.struct(F.lit(m.name).alias("model"), F.col(preset.LOG_COUNT).alias("label"), m.prediction().alias("prediction"))
        for m in models
    ]
    return prep.rows(["test"]).select(preset.KEY, F.explode(F.array(*entries)).alias("e")).select(preset.KEY, "e.*")


def predict_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim / no-claim classes and probabilities per test policy from both logistic models."""
    prep = _prep(spark, base_dir)
    models = fit_final(prep, [(preset.MODELS_BY_NAME[n], preset.DEFAULT_REG) for n in ("logistic_l1", "logistic_l2")])
    prep.release()
    entries = [
        F.struct(
            F.lit(m.name).alias("model"),
            F.col(preset.HAS_CLAIM).cast("double").alias("label"),
            m.probability().alias("probability"),
            m.prediction().alias("prediction"),
        )
        for m in models
    ]
    return prep.rows(["test"]).select(preset.KEY, F.explode(F.array(*entries)).alias("e")).select(preset.KEY, "e.*")


STUDY_OUTPUT = ["model", "grid_pos", "reg_param", "split", "metric", "value", "chosen"]


def _study(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prep = _prep(spark, base_dir)
    result = run_study(prep, [preset.MODELS_BY_NAME[name]])
    prep.release()
    return result.sweep.select(*STUDY_OUTPUT)


def poisson_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune, choose, refit and test the Poisson model over the penalty grid."""
    return _study(spark, base_dir, "poisson")


def linear_l1_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune, choose, refit and test the lasso model over the penalty grid."""
    return _study(spark, base_dir, "linear_l1")


def linear_l2_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune, choose, refit and test the ridge model over the penalty grid."""
    return _study(spark, base_dir, "linear_l2")


def logistic_l1_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune, choose (on validation accuracy), refit and test the L1 classifier."""
    return _study(spark, base_dir, "logistic_l1")


def logistic_l2_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune, choose (on validation accuracy), refit and test the L2 classifier."""
    return _study(spark, base_dir, "logistic_l2")


def reg_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model at every penalty: fit on fit rows, scored on fit and validation rows."""
    from claimlens.plans.study import reg_sweep as sweep

    prep = _prep(spark, base_dir)
    table, _ = sweep(prep)
    rows = table.collect()  # a few for each model and penalty
    prep.release()
    return spark.createDataFrame(rows, table.schema)


def refit_and_compare(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five tuned models on held-out policies: chosen penalty and test score.

    Writes the comparison and each refitted model's named coefficients.
    """
    prep = _prep(spark, base_dir)
    result = run_study(prep)
    prep.release()
    out = out_dir or job_dir(spark, "refit_and_compare", _run_key(base_dir))
    write_results(result.coefficients(), f"{out}/coefficients")
    return write_and_read_back(result.comparison, f"{out}/comparison")


def claim_study_full_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole study; writes curves, coefficients and the comparison.

    Returns every tuning, validation and test measurement with the chosen
    penalty marked.
    """
    prep = _prep(spark, base_dir)
    result = run_study(prep)
    prep.release()
    out = out_dir or job_dir(spark, "claim_study", _run_key(base_dir))
    write_results(result.coefficients(), f"{out}/coefficients")
    write_results(result.comparison, f"{out}/comparison")
    save_models(result.final_models, f"{out}/models")
    return write_and_read_back(result.sweep.select(*STUDY_OUTPUT), f"{out}/curves")


def coefficient_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every named coefficient of each model at every penalty (fit rows, fit-row scaling)."""
    prep = _prep(spark, base_dir)
    jobs = [(s, float(r)) for s in preset.MODELS for r in preset.GRID]
    models = fit_on(prep, ["fit"], "tuning", jobs)
    prep.release()
    rows = [
        (m.name, pos, float(m.reg_param), p, n, c)
        for m, pos in zip(models, [g for _ in preset.MODELS for g in range(len(preset.GRID))])
        for p, n, c in m.coefficient_rows()
    ]
    return spark.createDataFrame(
        rows, "model string, grid_pos int, reg_param double, position int, feature_name string, coefficient double"
    )


def export_model_coefficients(
    spark: SparkSession, base_dir: str, reg_params: dict[str, float] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Fit all five models on train rows and write every named coefficient as one table."""
    regs = {m.name: preset.DEFAULT_REG for m in preset.MODELS} | (reg_params or {})
    prep = _prep(spark, base_dir)
    models = fit_final(prep, [(m, regs[m.name]) for m in preset.MODELS])
    prep.release()
    out = out_dir or job_dir(spark, "model_coefficients", _run_key(base_dir))
    return write_and_read_back(coefficients_frame(spark, models), out)


def coefficient_stability(
    spark: SparkSession,
    base_dir: str,
    model: str = "poisson",
    reg_param: float = preset.DEFAULT_REG,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = preset.SEED,
) -> DataFrame:
    """Spread of each named coefficient over Poisson-bootstrap resamples of the train rows.

    Tells stable effects (narrow interval, sign never flips) from noise.  The
    estimate is the model fitted on all train rows with train-row scaling, as
    in the refit; every resample reuses that encoder and the cached rows.
    """
    spec = preset.MODELS_BY_NAME[model]
    prep = _prep(spark, base_dir)
    encoder = prep.encoders["final"]
    design = keep(resample.weighted_design(prep.rows(TRAIN), encoder, spec.target, preset.KEY, seed, resamples))
    try:
        estimate, draws = resample.bootstrap_fits(design, spec, reg_param, encoder, resamples)
    finally:
        design.unpersist()
        prep.release()
    return resample.coefficient_stability(resample.coefficient_draws(spark, estimate, draws))


def optimality_check(spark: SparkSession, base_dir: str, reg_param: float = preset.DEFAULT_REG) -> DataFrame:
    """First-order optimality of each full-width model over all its training rows."""
    prep = _prep(spark, base_dir)
    try:
        models = fit_final(prep, [(m, reg_param) for m in preset.MODELS])
        return optimality_report(prep.rows(("fit", "validation")), models)
    finally:
        prep.release()


def classifier_discrimination(spark: SparkSession, base_dir: str, reg_param: float = preset.GRID[0]) -> DataFrame:
    """How well both classifiers tell policies with a claim from the others, on train and test rows.

    ``auc`` is the share of pairs of one policy with and one without a claim that the model puts in the
    right order; NULL without such pairs.  ``base_log_loss`` is what the train rows' share of claims
    would score as everyone's probability.
    """
    prep = _prep(spark, base_dir)
    try:
        models = fit_final(prep, [(preset.MODELS_BY_NAME[n], reg_param) for n in preset.CLASSIFIER_MODELS])
        entries = F.array(*[F.struct(F.lit(m.name).alias("model"), m.probability().alias("p")) for m in models])
        split = F.when(F.col("split") == "test", "test").otherwise("train").alias("split")
        claim = (F.col(preset.HAS_CLAIM) == 1).alias("claim")
        scored = prep.data.select(split, claim, F.explode(entries).alias("e")).select("e.*", "split", "claim")
        measured = metrics.discrimination(scored)
        return spark.createDataFrame(measured.collect(), measured.schema)  # a row for each model and split
    finally:
        prep.release()


def tariff_relativities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tariff: a base claim rate per year insured and one multiplier per rating factor level."""
    return tariff.relativities(read_table(spark, base_dir, "policy_years"))


def feature_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much worse claim frequency is explained without each rating factor, and whether chance explains it."""
    return tariff.significance(read_table(spark, base_dir, "policy_years"))


def rating_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of rating factors whose combinations explain claims that separate multipliers miss."""
    return interactions.interactions(read_table(spark, base_dir, "policy_years"))


def risk_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments of policies that differ most in claim frequency, with the conditions that describe them."""
    return segments.risk_segments(read_table(spark, base_dir, "policy_years"))


def tuned_models(spark: SparkSession, base_dir: str) -> list[FittedModel]:
    """The five tuned and refitted models, trained once for each content of ``policy_years`` and stored."""
    policies = read_table(spark, base_dir, "policy_years")
    rows, digest = policies.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(policies.columns)).cast("decimal(38,0)"))).first()
    path = job_dir(spark, "tuned_models", f"{_run_key(base_dir)}-{rows}-{digest}")
    try:
        return load_models(spark, path)
    except AnalysisException:
        prep = _prep(spark, base_dir)
        result = run_study(prep)
        prep.release()
        save_models(result.final_models, path)
        return load_models(spark, path)


def score_policies(master: DataFrame, models: Sequence[FittedModel]) -> DataFrame:
    """One row per policy and model: prediction, or NULL with the reason it cannot be scored.

    Each model reads ``master``, which should be stored, by itself: predictions of several models in one
    projection take many times longer.
    """
    reason = models[0].encoder.unusable_reason()
    scored = [
        master.select(preset.KEY, F.lit(m.name).alias("model"), m.prediction().alias("prediction"), reason.alias("reason"))
        for m in models
    ]
    usable = F.when(F.col("reason").isNull(), F.col("prediction")).alias("prediction")
    return reduce(DataFrame.union, scored).select(preset.KEY, "model", usable, "reason")


def score_new_policies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the current policy book from the extracts with the five tuned models."""
    models = tuned_models(spark, base_dir)
    out = out_dir or job_dir(spark, "scored_policies", _run_key(base_dir))
    book = keep(policy_book(spark, base_dir))
    try:
        return write_and_read_back(score_policies(book, models), out)
    finally:
        book.unpersist()


def _usable_book(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """The current book with known category levels, stored under ``out`` without its unusable policies.

    Those go to a table of their own (``quarantine``), each with the field to blame.
    """
    raw = policy_book(spark, base_dir).select(*feed.TYPED_COLUMNS, *feed.LINE_KEY, F.struct(*preset.CATEGORICAL_FEATURES).alias("as_sent"))
    cleaned = feed.known_levels(raw, read_table(spark, base_dir, "policy_years")).withColumn("bad_field", feed.unusable_field())
    cleaned = write_and_read_back(cleaned, f"{out}/cleaned")
    write_results(cleaned.where("bad_field IS NOT NULL"), f"{out}/quarantine")
    return write_and_read_back(cleaned.where("bad_field IS NULL").select(*feed.TYPED_COLUMNS), f"{out}/book")


def retrain_on_extracts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retrain the claim-count model on the latest extracts and compare it with the current one.

    Writes the cleaned book (``book``), the policies left out with the field to blame
    (``quarantine``) and the retrained model with its vocabulary and scaling (``model``).  A category
    field to blame shows its text as the extract has it.
    """
    out = out_dir or job_dir(spark, "retrained", _run_key(base_dir))
    book = _usable_book(spark, base_dir, out)
    comparison, model = retrain(read_table(spark, base_dir, "policy_years"), book)
    save_models([model], f"{out}/model")
    return comparison


def retraining_impact(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whose expected claims rise or fall if the model retrained on the latest extracts replaces the current one."""
    out = out_dir or job_dir(spark, "retraining_impact", _run_key(base_dir))
    return review.retraining_impact(read_table(spark, base_dir, "policy_years"), _usable_book(spark, base_dir, out))


def rolling_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the claim-count model, retrained each quarter, would have done on the policies that arrived next."""
    return review.rolling_backtest(listed_feed_lines(spark, base_dir), read_table(spark, base_dir, "policy_years"))


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether more policies would still improve the claim-count model."""
    return review.learning_curve(read_table(spark, base_dir, "policy_years"))


def compare_models_in_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five tuned models on one scale: the claims they expect from held-out policies."""
    return review.compare_in_claims(read_table(spark, base_dir, "policy_years"), tuned_models(spark, base_dir))
