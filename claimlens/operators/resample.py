"""Poisson bootstrap of model coefficients.

A bootstrap resample draws n rows with replacement; each row then appears
k times with k close to Poisson(1) distributed, independently per row.  The
Poisson bootstrap uses exactly that: every row gets an independent Poisson(1)
weight per resample, drawn from a seeded hash of its key, so a resample is a
weighted fit on the same cached table.  No rows are copied or shuffled, the
draw does not depend on partitioning, and all resamples are fitted in the same
passes over the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.features import FeatureEncoder
from claimlens.operators.models import FIT_CONCURRENCY, FittedModel, fit_model, fit_weighted, model_input
from claimlens.preset import ModelSpec


def _poisson_one_cdf() -> list[float]:
    """P(K <= k) for K ~ Poisson(1), for every k until it rounds to 1.0."""
    out, term, total, k = [], math.exp(-1.0), 0.0, 0
    while True:
        total += term
        if total >= 1.0:
            return out
        out.append(total)
        k += 1
        term /= k


POISSON_ONE_CDF = _poisson_one_cdf()


def poisson_one(u: Column) -> Column:
    """The Poisson(1) draw at a uniform ``u`` in [0, 1), by inverse CDF."""
    expr = None
    for k, p in enumerate(POISSON_ONE_CDF):
        expr = F.when(u < F.lit(p), F.lit(float(k))) if expr is None else expr.when(u < F.lit(p), F.lit(float(k)))
    return expr.otherwise(F.lit(float(len(POISSON_ONE_CDF))))


def _uniform(key: str, seed: int, resample: Column) -> Column:
    hashed = F.xxhash64(F.lit(seed), F.lit("bootstrap"), resample, F.col(key))
    return F.pmod(hashed, F.lit(1 << 53)) / F.lit(float(1 << 53))


def poisson_weight(key: str, seed: int, resample: int) -> Column:
    """A Poisson(1) draw per row of resample ``resample``, by inverse CDF.

    The uniform comes from a 53-bit slice of ``xxhash64(seed, resample, key)``;
    the draw is exact at that resolution (the last threshold is the largest k
    whose CDF is still below 1.0 in double precision).
    """
    return poisson_one(_uniform(key, seed, F.lit(resample)))


def weighted_design(
    rows: DataFrame, encoder: FeatureEncoder, target: str, key: str, seed: int, resamples: int
) -> DataFrame:
    """The model vector, the target and one weight column per resample (see :func:`poisson_weight`).

    The weights are drawn in an array: one expression for each would make generated code too long to
    be compiled.
    """
    uniforms = F.transform(F.array(*[F.lit(b) for b in range(resamples)]), lambda b: _uniform(key, seed, b))
    drawn = model_input(encoder, rows).select(
        "features", target, F.transform(uniforms, lambda u: poisson_one(u).cast("tinyint")).alias("weights")
    )
    return drawn.select("features", target, *[F.col("weights")[b].alias(f"w{b}") for b in range(resamples)])


def bootstrap_fits(
    design: DataFrame,
    spec: ModelSpec,
    reg_param: float,
    encoder: FeatureEncoder,
    resamples: int,
    parallelism: int = FIT_CONCURRENCY,
) -> tuple[FittedModel, list[FittedModel]]:
    """The unweighted fit and one weighted fit per resample, which all start from it."""
    estimate = fit_model(design, spec, reg_param, encoder)
    jobs = [(spec, reg_param, f"w{b}") for b in range(resamples)]
    return estimate, fit_weighted(design, jobs, encoder, parallelism, start=[estimate] * resamples)


def coefficient_draws(spark: SparkSession, estimate: FittedModel, draws: Sequence[FittedModel]) -> DataFrame:
    """(model, reg_param, resample, position, feature_name, coefficient, estimate) per resample."""
    point = {p: c for p, _, c in estimate.coefficient_rows()}
    rows = [
        (estimate.name, float(estimate.reg_param), b, p, n, c, point[p])
        for b, m in enumerate(draws)
        for p, n, c in m.coefficient_rows()
    ]
    schema = (
        "model string, reg_param double, resample int, position int, feature_name string, "
        "coefficient double, estimate double"
    )
    return spark.createDataFrame(rows, schema)


def coefficient_stability(draws: DataFrame) -> DataFrame:
    """Per named coefficient: estimate, bootstrap mean and deviation, 95 % interval
    (2.5th and 97.5th percentiles of the draws) and the share of draws with the
    estimate's sign (for a zero estimate, the share of zero draws)."""
    same_sign = (F.signum("coefficient") == F.signum("estimate")).cast("double")
    return draws.groupBy("model", "reg_param", "position", "feature_name").agg(
        F.first("estimate").alias("estimate"),
        F.count(F.lit(1)).alias("resamples"),
        F.avg("coefficient").alias("boot_mean"),
        F.stddev_samp("coefficient").alias("boot_std"),
        F.percentile("coefficient", 0.025).alias("ci_low"),
        F.percentile("coefficient", 0.975).alias("ci_high"),
        F.avg(same_sign).alias("same_sign_share"),
    )
