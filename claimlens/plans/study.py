"""The claim-frequency study: prepare, split, encode, tune, refit and test.

Policy rows stay on the executors throughout.  The policies are cached once to
find the split and the encoders, and once more in packed blocks, which every
fit and evaluation reads; every batch of models is scored in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators.features import FeatureEncoder, fit_encoders, fit_scalers, fit_vocabulary
from claimlens.operators.models import FIT_CONCURRENCY, FittedModel, coefficients_frame, design_table, fit_models, shares_passes, stored_design
from claimlens.operators.prepare import with_targets
from claimlens.operators.solvers import gather
from claimlens.operators.split import holdout_split, validation_split
from claimlens.operators.tuning import SWEEP_SCHEMA, choose_best, evaluate, evaluate_packed
from claimlens.preset import ModelSpec
from claimlens.runtime import keep, spread

STUDY_COLUMNS = [preset.KEY, preset.CLAIM_COUNT, *preset.NUMERIC_FEATURES, *preset.CATEGORICAL_FEATURES]
TARGETS = [preset.FLOORED, preset.LOG_COUNT, preset.HAS_CLAIM]
TRAIN = ("fit", "validation")


SPLITS = ("fit", "validation", "test")


@dataclass
class PreparedStudy:
    """Policies with targets and split, plus the per-stage encoders."""

    data: DataFrame
    encoders: dict[str, FeatureEncoder]
    source: DataFrame  # the cached rows that ``data`` adds targets and split to
    _packed: DataFrame | None = None

    def rows(self, splits: Sequence[str]) -> DataFrame:
        return self.data.filter(F.col("split").isin(list(splits)))

    def packed(self) -> DataFrame:
        """All rows in cached blocks, which serve every fit and evaluation whatever its scaling.

        ``part`` is the number of the split, counted from 1, and negative for rows that lack a number.
        """
        if self._packed is None:
            encoder = self.encoders["final"]
            part = F.array_position(F.array(*[F.lit(s) for s in SPLITS]), F.col("split")).cast("int")
            sign = F.when(encoder.has_numbers(), 1).otherwise(-1)
            design = self.data.select(encoder.packed(strict=False).alias("features"), (part * sign).alias("part"), *TARGETS)
            self._packed = keep(gather(design, len(encoder.numeric)))
        return self._packed

    def release(self) -> None:
        self.source.unpersist()
        if self._packed is not None:
            self._packed.unpersist()
            self._packed = None


def cached_policies(policies: DataFrame) -> DataFrame:
    """The study's columns, spread over every core and cached: finding a split takes several passes."""
    return keep(spread(policies.select(*STUDY_COLUMNS), preset.KEY))


def prepare_study(policies: DataFrame, seed: int = preset.SEED) -> PreparedStudy:
    """Targets, the 63/7/30 split and the tuning and final encoders."""
    source = cached_policies(policies)
    data = validation_split(with_targets(source), seed=seed)
    return PreparedStudy(data, fit_encoders(data), source)


def fit_on(
    prep: PreparedStudy,
    splits: Sequence[str],
    stage: str,
    jobs: Sequence[tuple[ModelSpec, float]],
    parallelism: int = FIT_CONCURRENCY,
    start: Sequence[FittedModel] | None = None,
) -> list[FittedModel]:
    """Fit each (model, penalty) on the rows of ``splits`` with the ``stage`` encoder.

    ``start`` holds a model close to each of them, if such are known.
    """
    encoder = prep.encoders[stage]
    if shares_passes(encoder):
        wanted = [SPLITS.index(s) + 1 for s in splits]
        return fit_models(prep.packed().where(F.abs("part").isin(wanted)), jobs, encoder, parallelism, start)
    targets = sorted({spec.target for spec, _ in jobs})
    design = keep(design_table(prep.rows(splits), encoder, targets))
    try:
        return fit_models(design, jobs, encoder, parallelism)
    finally:
        design.unpersist()


def evaluate_on(prep: PreparedStudy, splits: Sequence[str], models: Sequence[tuple[int, FittedModel]]) -> DataFrame:
    """Measure every model, given with its grid position, on the rows of each of ``splits``."""
    if shares_passes(models[0][1].encoder):
        parts = {SPLITS.index(s) + 1: s for s in splits}
        return evaluate_packed(prep.packed().where(F.col("part").isin(list(parts))), models, parts)
    return evaluate(prep.data, models, splits=splits)


def fit_final(
    prep: PreparedStudy,
    jobs: Sequence[tuple[ModelSpec, float]],
    parallelism: int = FIT_CONCURRENCY,
    start: Sequence[FittedModel] | None = None,
) -> list[FittedModel]:
    """Fit on train rows (fit plus validation) with train-row scaling."""
    return fit_on(prep, TRAIN, "final", jobs, parallelism, start)


def reg_sweep(
    prep: PreparedStudy,
    specs: Sequence[ModelSpec] = preset.MODELS,
    grid: Sequence[float] = preset.GRID,
    parallelism: int = FIT_CONCURRENCY,
) -> tuple[DataFrame, list[tuple[int, FittedModel]]]:
    """Fit every model at every penalty on fit rows; score fit and validation rows.

    Returns the (model, grid_pos, reg_param, split, metric, value) table and
    the fitted models with their grid positions.
    """
    jobs = [(s, float(r)) for s in specs for r in grid]
    models = fit_on(prep, ["fit"], "tuning", jobs, parallelism)
    positions = [pos for _ in specs for pos in range(len(grid))]
    pairs = list(zip(positions, models))
    return evaluate_on(prep, TRAIN, pairs), pairs


@dataclass
class StudyResult:
    """Everything one study run produces."""

    sweep: DataFrame  # model, grid_pos, reg_param, split, metric, value, chosen
    comparison: DataFrame  # model, target, reg_param, metric, test_value
    final_models: list[FittedModel]
    tuned_models: list[tuple[int, FittedModel]]

    def coefficients(self) -> DataFrame:
        return coefficients_frame(self.sweep.sparkSession, self.final_models)


def run_study(
    prep: PreparedStudy,
    specs: Sequence[ModelSpec] = preset.MODELS,
    grid: Sequence[float] = preset.GRID,
    parallelism: int = FIT_CONCURRENCY,
) -> StudyResult:
    """Tune each model over ``grid``, choose on validation rows, refit on train
    rows and measure test rows once."""
    spark = prep.data.sparkSession
    sweep, tuned = reg_sweep(prep, specs, grid, parallelism)
    sweep_rows = sweep.collect()  # models x penalties x 2 rows
    sweep = spark.createDataFrame(sweep_rows, SWEEP_SCHEMA)
    chosen = {r["model"]: (r["grid_pos"], r["reg_param"]) for r in choose_best(sweep, ["model"]).collect()}
    by_name = {s.name: s for s in specs}
    jobs = [(by_name[name], reg) for name, (_, reg) in chosen.items()]
    # The same models without the validation rows are close to those wanted.
    near = {(m.name, pos): m for pos, m in tuned}
    finals = fit_final(prep, jobs, parallelism, [near[name, pos] for name, (pos, _) in chosen.items()])
    test = evaluate_on(prep, ("test",), [(chosen[m.name][0], m) for m in finals]).collect()
    all_rows = spark.createDataFrame(sweep_rows + test, SWEEP_SCHEMA)
    chosen_pos = F.col("grid_pos") == _chosen_lookup(chosen)
    table = all_rows.withColumn("chosen", F.coalesce(chosen_pos, F.lit(False)))
    comparison = spark.createDataFrame(
        [(r["model"], by_name[r["model"]].target, r["reg_param"], r["metric"], r["value"]) for r in test],
        "model string, target string, reg_param double, metric string, test_value double",
    )
    return StudyResult(table, comparison, finals, tuned)


def _chosen_lookup(chosen: dict):
    expr = None
    for name, (pos, _) in chosen.items():
        expr = F.when(F.col("model") == name, F.lit(pos)) if expr is None else expr.when(F.col("model") == name, F.lit(pos))
    return expr if expr is not None else F.lit(None)


@dataclass
class HoldoutFit:
    """Policies split 70/30 and the Poisson model fitted on the train rows."""

    data: DataFrame
    model: FittedModel
    source: DataFrame  # the cached rows that ``data`` adds targets and split to

    def rows(self, split: str) -> DataFrame:
        return self.data.filter(F.col("split") == split)

    def release(self) -> None:
        self.source.unpersist()


def fit_holdout(policies: DataFrame, reg_param: float = preset.DEFAULT_REG, seed: int = preset.SEED) -> HoldoutFit:
    """Fit one Poisson model on the train rows of the 70/30 stratified split.

    Numerics are scaled with train statistics; the vocabulary is that of all rows.
    """
    source = cached_policies(policies)
    data = holdout_split(with_targets(source), seed=seed)
    vocab = fit_vocabulary(data, preset.CATEGORICAL_FEATURES)
    scaler = fit_scalers(data, preset.NUMERIC_FEATURES, "split", {"train": ["train"]})["train"]
    encoder = FeatureEncoder(tuple(preset.NUMERIC_FEATURES), tuple(preset.CATEGORICAL_FEATURES), vocab, scaler)
    spec = preset.MODELS_BY_NAME["poisson"]
    design = keep(stored_design(data.filter(F.col("split") == "train"), encoder, [spec.target]))
    try:
        return HoldoutFit(data, fit_models(design, [(spec, reg_param)], encoder)[0], source)
    finally:
        design.unpersist()


def minimum_slice(policies: DataFrame, reg_param: float = preset.DEFAULT_REG, seed: int = preset.SEED) -> DataFrame:
    """How well one Poisson model predicts claims on held-out policies: (split, n_rows, rmse) for train and test."""
    fit = fit_holdout(policies, reg_param, seed)
    err = F.col(preset.FLOORED) - fit.model.prediction()
    measured = fit.data.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(err * err)).alias("rmse"))
    rows = measured.collect()
    fit.release()
    return policies.sparkSession.createDataFrame([tuple(r) for r in rows], "split string, n_rows bigint, rmse double")


def retrain(
    current: DataFrame, book: DataFrame, reg_param: float = preset.DEFAULT_REG, seed: int = preset.SEED
) -> tuple[DataFrame, FittedModel]:
    """Train the Poisson model on either table and compare both on the book's held-out policies.

    Returns (model, train_rows, test_rows, mean_label, mean_prediction, rmse) for the models 'current'
    and 'retrained', and the retrained model.  Each keeps its own vocabulary and scaling.
    """
    spark = book.sparkSession
    old, new = fit_holdout(current, reg_param, seed), fit_holdout(book, reg_param, seed)
    fits = {"current": old, "retrained": new}
    label = F.col(preset.FLOORED)
    measures = [F.count(F.lit(1)), F.avg(label)]
    for fit in fits.values():
        predicted = fit.model.prediction()
        measures += [F.avg(predicted), F.sqrt(F.avg((label - predicted) * (label - predicted)))]
    n, mean_label, *scores = new.rows("test").agg(*measures).first()
    rows = [
        (name, fit.rows("train").count(), n, mean_label, scores[2 * i], scores[2 * i + 1])
        for i, (name, fit) in enumerate(fits.items())
    ]
    for fit in fits.values():
        fit.release()
    schema = "model string, train_rows bigint, test_rows bigint, mean_label double, mean_prediction double, rmse double"
    return spark.createDataFrame(rows, schema), new.model
