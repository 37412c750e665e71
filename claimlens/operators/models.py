"""The study's five regularised linear models.

With η = b + x·β and an unpenalised intercept b, the fits minimise
(σ population and s sample deviations of each feature, ȳ the mean label,
σ_y the label's population deviation):

* poisson      mean(exp(η) - yη) + (λ·ȳ/2)·Σβj²           (IRLS)
* linear_l1    mean((y - η)²)/2 + λ·Σσj·|βj|             (OWL-QN on the normal equations)
* linear_l2    mean((y - η)²)/2 + (λ/(2σ_y))·Σσj²βj²      (normal equations)
* logistic_l1  mean(ln(1 + e^η) - yη) + λ·Σsj·|βj|       (OWL-QN)
* logistic_l2  mean(ln(1 + e^η) - yη) + (λ/2)·Σsj²βj²     (L-BFGS)

They are fitted together in shared passes over the rows, or by MLlib's solvers
(named above) when the model vector is very wide.  Either way, every fit is a
sequence of distributed aggregations over the rows; only
the sufficient statistics and the coefficients reach the driver.  A fitted
model is kept as plain numbers (:class:`FittedModel`) and scored with column
expressions, so many models can be evaluated in one pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators.features import FeatureEncoder
from claimlens.operators.solvers import Fit, gather, solve
from claimlens.preset import ModelSpec

# Solver tolerances tight enough that coefficients agree with the exact
# optimum to well under 1e-3 relative.
GLM_TOL, GLM_MAX_ITER = 1e-10, 100
LINEAR_TOL, LINEAR_MAX_ITER = 1e-12, 1000
LOGISTIC_TOL, LOGISTIC_MAX_ITER = 1e-11, 1000
# Fits run this many at a time.  Each fit is a chain of short distributed
# passes with driver-side steps between them, so overlapping fits keeps the
# executors busy; measured on 8 cores, 12 at a time halves a 25-fit sweep
# against 4.
FIT_CONCURRENCY = 12
# Widest model vector whose models are fitted together in shared passes.
SHARED_PASS_WIDTH = 256


def estimator(spec: ModelSpec, reg_param: float, features: str = "features"):
    """An MLlib estimator for ``spec`` at penalty ``reg_param``."""
    if spec.family == "poisson":
        if spec.penalty != "l2":
            raise ValueError("the Poisson model supports an L2 penalty only")
        return GeneralizedLinearRegression(
            family="poisson", link="log", featuresCol=features, labelCol=spec.target,
            regParam=reg_param, maxIter=GLM_MAX_ITER, tol=GLM_TOL,
        )
    alpha = 1.0 if spec.penalty == "l1" else 0.0
    if spec.family == "linear":
        return LinearRegression(
            featuresCol=features, labelCol=spec.target, regParam=reg_param, elasticNetParam=alpha,
            solver="normal", standardization=True, maxIter=LINEAR_MAX_ITER, tol=LINEAR_TOL,
        )
    if spec.family == "logistic":
        return LogisticRegression(
            featuresCol=features, labelCol=spec.target, regParam=reg_param, elasticNetParam=alpha,
            family="binomial", standardization=True, maxIter=LOGISTIC_MAX_ITER, tol=LOGISTIC_TOL,
        )
    raise ValueError(f"unknown model family {spec.family}")


@dataclass(frozen=True)
class FittedModel:
    """A fitted model as numbers, with the encoder that defines its inputs."""

    spec: ModelSpec
    reg_param: float
    intercept: float
    coefficients: tuple[float, ...]
    encoder: FeatureEncoder

    @property
    def name(self) -> str:
        return self.spec.name

    def eta(self) -> Column:
        """The linear predictor b + x·β over the raw policy columns."""
        return self.encoder.linear_predictor(self.intercept, self.coefficients)

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.eta()))

    def prediction(self) -> Column:
        """exp(η) for Poisson, η for linear, class 1.0 when sigmoid(η) > 0.5."""
        if self.spec.family == "poisson":
            return F.exp(self.eta())
        if self.spec.family == "logistic":
            return F.when(self.probability() > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
        return self.eta()

    def coefficient_rows(self) -> list[tuple[int, str, float]]:
        """(position, feature_name, coefficient), the intercept at position -1."""
        rows = [(-1, "intercept", float(self.intercept))]
        rows += [(j, n, float(c) + 0.0) for j, (n, c) in enumerate(zip(self.encoder.names, self.coefficients))]
        return rows


def check_width(encoder: FeatureEncoder) -> None:
    """Fail before fitting when the input is wider than the solvers accept."""
    if encoder.width > preset.SOLVER_FEATURE_LIMIT:
        widths = {c: encoder.vocab.width(c) for c in encoder.categorical}
        widest = max(widths, key=widths.get)
        raise ValueError(
            f"{encoder.width} features exceed the solver limit of {preset.SOLVER_FEATURE_LIMIT}; "
            f"widest block is {widest} ({widths[widest]})"
        )


def shares_passes(encoder: FeatureEncoder) -> bool:
    """Whether models of this width are fitted together (:mod:`claimlens.operators.solvers`), not one by one by MLlib."""
    return encoder.width <= SHARED_PASS_WIDTH


def model_input(encoder: FeatureEncoder, df: DataFrame) -> DataFrame:
    """Append ``features`` in the form that the models of this width are fitted on."""
    return df.withColumn("features", encoder.packed()) if shares_passes(encoder) else encoder.transform(df)


def fit_weighted(
    design: DataFrame,
    jobs: Sequence[tuple[ModelSpec, float, str | None]],
    encoder: FeatureEncoder,
    parallelism: int = FIT_CONCURRENCY,
    start: Sequence[FittedModel] | None = None,
) -> list[FittedModel]:
    """Fit several (model, penalty, weight column) on the same cached design table.

    ``start`` holds a model close to each of them, if such are known.  Wide models are fitted a few at a time
    instead, as their curvatures would not fit into a task.
    """
    check_width(encoder)
    if shares_passes(encoder):
        near = [None if start is None else np.array([start[i].intercept, *start[i].coefficients]) for i in range(len(jobs))]
        fits = [Fit(spec, reg_param, weight, beta=beta) for (spec, reg_param, weight), beta in zip(jobs, near, strict=True)]
        solve(design, encoder, fits)
        return [FittedModel(f.spec, f.reg_param, float(f.beta[0]), tuple(f.beta[1:].tolist()), encoder) for f in fits]

    def fit_alone(job: tuple[ModelSpec, float, str | None]) -> FittedModel:
        spec, reg_param, weight = job
        est = estimator(spec, reg_param)
        m = (est if weight is None else est.setWeightCol(weight)).fit(design)
        return FittedModel(spec, reg_param, float(m.intercept), tuple(float(v) for v in m.coefficients.toArray()), encoder)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        return list(pool.map(fit_alone, jobs))


def fit_model(
    design: DataFrame, spec: ModelSpec, reg_param: float, encoder: FeatureEncoder, weight: str | None = None
) -> FittedModel:
    """Fit one model on ``design`` (see :func:`design_table`),
    each row weighted by the ``weight`` column when one is named."""
    return fit_weighted(design, [(spec, reg_param, weight)], encoder)[0]


def fit_models(
    design: DataFrame,
    jobs: Sequence[tuple[ModelSpec, float]],
    encoder: FeatureEncoder,
    parallelism: int = FIT_CONCURRENCY,
    start: Sequence[FittedModel] | None = None,
) -> list[FittedModel]:
    """Fit several (model, penalty) pairs on the same cached design table."""
    return fit_weighted(design, [(spec, reg_param, None) for spec, reg_param in jobs], encoder, parallelism, start)


def coefficients_frame(spark: SparkSession, models: Sequence[FittedModel]) -> DataFrame:
    """(model, target, reg_param, position, feature_name, coefficient) for each model.

    Every position is reported, zeros included, with the intercept at -1.
    """
    rows = [
        (m.name, m.spec.target, float(m.reg_param), p, n, c)
        for m in models
        for p, n, c in m.coefficient_rows()
    ]
    schema = "model string, target string, reg_param double, position int, feature_name string, coefficient double"
    return spark.createDataFrame(rows, schema)


def design_table(df: DataFrame, encoder: FeatureEncoder, targets: Sequence[str]) -> DataFrame:
    """The model vector plus the targets, ready to fit on."""
    return model_input(encoder, df).select("features", *targets)


def stored_design(df: DataFrame, encoder: FeatureEncoder, targets: Sequence[str]) -> DataFrame:
    """:func:`design_table` in the form that many passes read fastest."""
    design = design_table(df, encoder, targets)
    return gather(design.withColumn("part", F.lit(1)), len(encoder.numeric)) if shares_passes(encoder) else design


def save_models(models: Sequence[FittedModel], path: str) -> None:
    """Store fitted models as three small tables under ``path`` (overwriting).

    ``coefficients`` holds every named coefficient; ``scaler`` and
    ``vocabulary`` hold the encoder state the models were trained with.
    """
    if not models:
        raise ValueError("no models to save")
    spark = SparkSession.getActiveSession()
    enc = models[0].encoder
    if any(m.encoder != enc for m in models):
        raise ValueError("models saved together must share one encoder")
    coefficients_frame(spark, models).write.mode("overwrite").parquet(f"{path}/coefficients")
    spark.createDataFrame(
        [(j, f, int(n), float(m), None if s is None else float(s))
         for j, (f, n, m, s) in enumerate(zip(enc.numeric, enc.scaler.rows, enc.scaler.means, enc.scaler.stds))],
        "position int, feature_name string, rows bigint, mean double, std double",
    ).write.mode("overwrite").parquet(f"{path}/scaler")
    spark.createDataFrame(
        [(b, c, lv, i) for b, c in enumerate(enc.categorical) for i, lv in enumerate(enc.vocab.levels[c])],
        "block int, column_name string, level string, level_index int",
    ).write.mode("overwrite").parquet(f"{path}/vocabulary")


def load_models(spark: SparkSession, path: str) -> list[FittedModel]:
    """Rebuild the models stored by :func:`save_models`."""
    from claimlens.operators.features import ScalerStats, Vocabulary

    scaler_rows = sorted(spark.read.parquet(f"{path}/scaler").collect(), key=lambda r: r["position"])
    vocab_rows = spark.read.parquet(f"{path}/vocabulary").collect()
    levels: dict[str, list] = {}
    block: dict[str, int] = {}
    for r in sorted(vocab_rows, key=lambda r: (r["block"], r["level_index"])):
        levels.setdefault(r["column_name"], []).append(r["level"])
        block[r["column_name"]] = r["block"]
    categorical = sorted(levels, key=block.get)
    coef_rows = spark.read.parquet(f"{path}/coefficients").collect()
    numeric = tuple(r["feature_name"] for r in scaler_rows)
    scaler = ScalerStats(
        numeric, tuple(r["rows"] for r in scaler_rows), tuple(r["mean"] for r in scaler_rows),
        tuple(r["std"] for r in scaler_rows),
    )
    encoder = FeatureEncoder(numeric, tuple(categorical), Vocabulary({c: tuple(levels[c]) for c in categorical}), scaler)
    out = []
    for name in sorted({r["model"] for r in coef_rows}, key=lambda n: [m.name for m in preset.MODELS].index(n)):
        mine = sorted((r for r in coef_rows if r["model"] == name), key=lambda r: r["position"])
        out.append(
            FittedModel(
                preset.MODELS_BY_NAME[name], mine[0]["reg_param"], mine[0]["coefficient"],
                tuple(r["coefficient"] for r in mine[1:]), encoder,
            )
        )
    return out
