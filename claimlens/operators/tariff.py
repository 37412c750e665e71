"""Claim frequency per year insured: the tariff, and which rating factors matter.

Expected claims are μ = exposure·exp(b + x·β), fitted by maximum likelihood without a penalty, so the
expected claims of every level add up to its claims.  x holds the standardised numeric features and an
indicator for each level but its column's base level, the one with most exposure.

A level without claims would drive its coefficient to minus infinity.  Such levels get a multiplier of
0 and their rows, which have no claims either, stay out of the fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators.features import FeatureEncoder, ScalerStats, Vocabulary
from claimlens.operators.metrics import poisson_deviance
from claimlens.operators.models import FIT_CONCURRENCY, GLM_MAX_ITER, GLM_TOL, check_width
from claimlens.runtime import keep, spread

EXPOSURE = "exposure"
RATING_NUMERIC = [c for c in preset.NUMERIC_FEATURES if c != EXPOSURE]
RATING_FACTORS = [*RATING_NUMERIC, *preset.CATEGORICAL_FEATURES]


@dataclass(frozen=True)
class RatingDesign:
    """Rows that can be fitted, with their model vector, and what each part of the vector stands for."""

    rows: DataFrame  # features, claims, log exposure and the categorical columns; cached
    encoder: FeatureEncoder  # numerics that vary and categories with several levels; base levels last
    levels: dict[str, tuple[str, ...]]  # levels with claims, base level last
    claimless: dict[str, tuple[str, ...]]
    claims: float
    exposure: float

    def positions(self, feature: str) -> list[int]:
        """Where the feature's coefficients stand in the vector."""
        if feature in self.encoder.numeric:
            return [self.encoder.numeric.index(feature)]
        at = len(self.encoder.numeric)
        for c in self.encoder.categorical:
            width = self.encoder.vocab.width(c)
            if c == feature:
                return list(range(at, at + width))
            at += width
        return []


def _level_sums(rows: DataFrame, cols: Sequence[str], *sums: str) -> list:
    """Sums of the named columns for each (column_name, level)."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols])).alias("p")
    return rows.select(stacked, *sums).groupBy("p.column_name", "p.level").agg(*[F.sum(s).alias(s) for s in sums]).collect()


def rating_design(policies: DataFrame) -> RatingDesign:
    """The insured rows of ``policies`` with the model vector; release ``rows`` after use.

    Three passes find the levels with claims, each column's base level and the scaling.  Only sums by
    level reach the driver.
    """
    cats = preset.CATEGORICAL_FEATURES
    insured = policies.select(preset.CLAIM_COUNT, EXPOSURE, *RATING_NUMERIC, *cats).where(F.col(EXPOSURE) > 0)
    sums = _level_sums(insured, cats, preset.CLAIM_COUNT)
    live = {c: [r["level"] for r in sums if r["column_name"] == c and r[preset.CLAIM_COUNT] > 0] for c in cats}
    claimless = {c: tuple(sorted(r["level"] for r in sums if r["column_name"] == c and not r[preset.CLAIM_COUNT] > 0)) for c in cats}
    for c in cats:
        insured = insured.where(F.col(c).isin(live[c]))

    # Base levels last.  Rounding keeps ties that the order of summation would break.
    by_level = sorted(_level_sums(insured, cats, EXPOSURE), key=lambda r: r["level"], reverse=True)
    by_exposure = sorted(by_level, key=lambda r: round(r[EXPOSURE], 6))
    levels = {c: tuple(r["level"] for r in by_exposure if r["column_name"] == c) for c in cats}
    shape = insured.agg(
        F.count(F.lit(1)).alias("n"), F.sum(preset.CLAIM_COUNT).alias("claims"), F.sum(EXPOSURE).alias("years"),
        *[f(c).alias(f"{name}_{c}") for c in RATING_NUMERIC for name, f in
          (("mean", F.avg), ("std", F.stddev_samp), ("low", F.min), ("high", F.max))],
    ).first()
    numeric = tuple(c for c in RATING_NUMERIC if shape[f"low_{c}"] != shape[f"high_{c}"])
    scaler = ScalerStats(
        numeric, (shape["n"],) * len(numeric), tuple(shape[f"mean_{c}"] for c in numeric), tuple(shape[f"std_{c}"] for c in numeric)
    )
    several = tuple(c for c in cats if len(levels[c]) > 1)
    encoder = FeatureEncoder(numeric, several, Vocabulary({c: levels[c] for c in several}), scaler)
    check_width(encoder)
    rows = insured.withColumn("log_exposure", F.log(EXPOSURE))
    if encoder.width:
        rows = encoder.transform(spread(rows))
    return RatingDesign(keep(rows), encoder, levels, claimless, shape["claims"] or 0.0, shape["years"] or 0.0)


@dataclass(frozen=True)
class FrequencyFit:
    """Coefficients of the features used, by their position in the design's vector."""

    intercept: float
    coefficients: dict[int, float]

    def expected(self, design: RatingDesign) -> Column:
        """Expected claims of each of the design's rows."""
        weights = [self.coefficients.get(i, 0.0) for i in range(design.encoder.width)]
        return F.exp(F.col("log_exposure") + design.encoder.linear_predictor(self.intercept, weights))


def fit_frequency(design: RatingDesign, without: str | None = None) -> FrequencyFit:
    """The maximum-likelihood fit on all of the design's rows, leaving out one feature if named."""
    left_out = design.positions(without) if without else []
    used = [i for i in range(design.encoder.width) if i not in left_out]
    if not used or not design.claims:
        return FrequencyFit(math.log(design.claims / design.exposure) if design.claims else -math.inf, {})
    rows = design.rows
    if left_out:
        rows = VectorSlicer(inputCol="features", outputCol="used", indices=used).transform(rows)
    model = GeneralizedLinearRegression(
        family="poisson", link="log", offsetCol="log_exposure", labelCol=preset.CLAIM_COUNT,
        featuresCol="used" if left_out else "features", regParam=0.0, maxIter=GLM_MAX_ITER, tol=GLM_TOL,
    ).fit(rows)
    return FrequencyFit(float(model.intercept), dict(zip(used, model.coefficients.toArray().tolist(), strict=True)))


def relativities(policies: DataFrame) -> DataFrame:
    """(feature_name, relativity, claims, expected_claims): the base rate, then every feature and level.

    A numeric feature's relativity is the multiplier for one standard deviation more.  Its claims, and
    those of the base rate, are those of all fitted rows.  Without any claim the base rate is 0.
    """
    design = rating_design(policies)
    try:
        fit = fit_frequency(design)
        sums = {}
        if design.claims:
            rows = design.rows.select(preset.CLAIM_COUNT, fit.expected(design).alias("expected"), *preset.CATEGORICAL_FEATURES)
            for r in _level_sums(rows, preset.CATEGORICAL_FEATURES, preset.CLAIM_COUNT, "expected"):
                sums[r["column_name"], r["level"]] = r[preset.CLAIM_COUNT], r["expected"]
    finally:
        design.rows.unpersist()
    first = preset.CATEGORICAL_FEATURES[0]
    expected = math.fsum(e for (c, _), (_, e) in sums.items() if c == first)
    names = {name: fit.coefficients.get(i, 0.0) for i, name in enumerate(design.encoder.names)}
    out = [("intercept", math.exp(fit.intercept), design.claims, expected)]
    out += [(c, math.exp(names.get(c, 0.0)), design.claims, expected) for c in RATING_NUMERIC]
    for c in preset.CATEGORICAL_FEATURES:
        out += [(f"{c}_{lv}", math.exp(names.get(f"{c}_{lv}", 0.0)), *sums[c, lv]) for lv in design.levels[c]]
        out += [(f"{c}_{lv}", 0.0, 0.0, 0.0) for lv in design.claimless[c]]
    schema = "feature_name string, relativity double, claims double, expected_claims double"
    return policies.sparkSession.createDataFrame([(n, *map(float, v)) for n, *v in out], schema)


def chi_square_tail(x: float, dof: int) -> float:
    """The probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``x``.

    Two more degrees add one positive term each to the tail of one or two degrees.
    """
    half = max(x, 0.0) / 2
    if half == 0.0:
        return 1.0
    a, tail = (0.5, math.erfc(math.sqrt(half))) if dof % 2 else (1.0, math.exp(-half))
    while a < dof / 2:
        tail += math.exp(a * math.log(half) - half - math.lgamma(a + 1))
        a += 1
    return min(tail, 1.0)


def significance(policies: DataFrame) -> DataFrame:
    """(feature_name, parameters, deviance_increase, p_value) for every rating factor.

    Each factor is left out in turn and the rest fitted again on the same rows.  ``p_value`` is the
    chance of so large an increase if the factor had no effect, NULL if it adds no coefficient.
    """
    design = rating_design(policies)
    try:
        tried = [None, *(c for c in RATING_FACTORS if design.positions(c))] if design.claims else [None]
        with ThreadPoolExecutor(FIT_CONCURRENCY) as pool:
            fits = list(pool.map(lambda c: fit_frequency(design, c), tried))
        increase = {}
        if design.claims:
            measured = [F.sum(poisson_deviance(preset.CLAIM_COUNT, fit.expected(design))) for fit in fits]
            whole, *parts = design.rows.agg(*measured).first()
            increase = {c: d - whole for c, d in zip(tried[1:], parts, strict=True)}
    finally:
        design.rows.unpersist()
    sizes = {c: len(design.positions(c)) for c in RATING_FACTORS}
    rows = [(c, n, increase.get(c, 0.0), chi_square_tail(increase[c], n) if c in increase else None) for c, n in sizes.items()]
    return policies.sparkSession.createDataFrame(rows, "feature_name string, parameters int, deviance_increase double, p_value double")
