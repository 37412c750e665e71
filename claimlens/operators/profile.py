"""Descriptive statistics of the typed policy table.

Each profile is one aggregate pass over the policies; windows, where used,
run over the small aggregated result (a handful of distinct values), never
over policy rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens import preset

PROFILE_COLUMNS = [preset.CLAIM_COUNT, *preset.NUMERIC_FEATURES]


def claim_count_distribution(policies: DataFrame, count: str = preset.CLAIM_COUNT) -> DataFrame:
    """Policies, exposure and claims per distinct claim count, with shares."""
    per = policies.groupBy(count).agg(F.count(F.lit(1)).alias("policies"), F.sum("exposure").alias("exposure"))
    total = F.sum("policies").over(Window.partitionBy(F.lit(1)))
    upto = F.sum("policies").over(
        Window.partitionBy(F.lit(1)).orderBy(count).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per.select(
        count, "policies", (F.col("policies") / total).alias("share"), "exposure",
        (F.col(count) * F.col("policies")).alias("claims"), (upto / total).alias("cumulative_share"),
    )


def claim_counts_by_level(policies: DataFrame, cols: Sequence[str] = preset.CATEGORICAL_FEATURES) -> DataFrame:
    """One-way table: policies, policies with a claim, claims and exposure per level."""
    stacked = policies.select(
        preset.CLAIM_COUNT, "exposure",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols])).alias("p"),
    )
    out = stacked.groupBy("p.column_name", "p.level").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_if(F.col(preset.CLAIM_COUNT) > 0).alias("claim_policies"),
        F.sum(preset.CLAIM_COUNT).alias("claims"),
        F.sum("exposure").alias("exposure"),
    )
    return out.withColumn("claim_frequency", F.when(F.col("exposure") != 0, F.col("claims") / F.col("exposure")))


def feature_correlation(policies: DataFrame, cols: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns (diagonal included).

    One pass computes each unordered pair once; NULL when either column is
    constant.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs.append(F.var_pop(c).alias(f"v_{c}"))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    for a, b in pairs:
        aggs.append(F.corr(a, b).alias(f"c_{a}_{b}"))
    one = policies.agg(*aggs)

    def value(a: str, b: str):
        both_vary = (F.col(f"v_{a}") > 0) & (F.col(f"v_{b}") > 0)
        if a == b:
            return F.when(both_vary, F.lit(1.0))
        key = f"c_{a}_{b}" if (a, b) in pairs else f"c_{b}_{a}"
        return F.when(both_vary & ~F.isnan(F.col(key)), F.col(key))

    entries = [
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col("n").alias("n"), value(a, b).alias("corr"))
        for a, b in product(cols, cols)
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def numeric_feature_profile(policies: DataFrame, cols: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Count, NULLs, range, mean, sample deviation and distinct values per column."""
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"n_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"z_{c}"),
            F.min(c).alias(f"lo_{c}"),
            F.max(c).alias(f"hi_{c}"),
            F.avg(c).alias(f"m_{c}"),
            F.stddev_samp(c).alias(f"s_{c}"),
            F.count_distinct(c).alias(f"d_{c}"),
        ]
    one = policies.agg(*aggs)
    entries = []
    for c in cols:
        std = F.when(F.col(f"n_{c}") >= 2, F.col(f"s_{c}"))
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n"), F.col(f"z_{c}").alias("nulls"),
                F.col(f"lo_{c}").cast("double").alias("min"), F.col(f"hi_{c}").cast("double").alias("max"),
                F.col(f"m_{c}").alias("mean"), std.alias("std"), (std == 0).alias("zero_std"),
                F.col(f"d_{c}").alias("distinct_values"),
            )
        )
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_quantiles(
    policies: DataFrame,
    cols: Sequence[str] = (*preset.NUMERIC_FEATURES, preset.CLAIM_COUNT),
    probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per column from mergeable sketches (rank error <= n/accuracy)."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"n_{c}"), F.percentile_approx(c, list(probabilities), accuracy).alias(f"q_{c}")]
    one = policies.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature_name"), F.lit(float(p)).alias("p"), F.col(f"n_{c}").alias("n"),
            F.col(f"q_{c}")[i].cast("double").alias("value"),
        )
        for c in cols
        for i, p in enumerate(probabilities)
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def numeric_band_frequency(
    policies: DataFrame,
    cols: Sequence[str] = preset.NUMERIC_FEATURES,
    bands: int = 10,
    accuracy: int = 10_000,
) -> DataFrame:
    """One-way claim table per numeric feature, banded at approximate quantiles.

    One pass finds each feature's cut points (distinct approximate
    ``bands``-quantiles, a few numbers per feature); a second pass counts
    policies, claims and exposure per (feature, band) with every feature
    stacked in one aggregate.  Band ``b`` holds values in [lower, upper):
    ``lower`` is NULL for the first band and ``upper`` NULL for the last;
    NULL feature values fall in band NULL.
    """
    probs = [i / bands for i in range(1, bands)]
    row = policies.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in cols]).first()
    cuts = {c: sorted({float(v) for v in (row[c] or [])}) for c in cols}

    entries = []
    for c in cols:
        band = sum(((F.col(c) >= F.lit(v)).cast("int") for v in cuts[c]), F.lit(0))
        entries.append(F.struct(F.lit(c).alias("feature_name"), band.alias("band")))
    stacked = policies.select(preset.CLAIM_COUNT, "exposure", F.explode(F.array(*entries)).alias("e"))
    counted = stacked.groupBy("e.feature_name", "e.band").agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum(preset.CLAIM_COUNT).alias("claims"),
        F.sum("exposure").alias("exposure"),
    )
    bounds = policies.sparkSession.createDataFrame(
        [
            (c, b, cuts[c][b - 1] if b > 0 else None, cuts[c][b] if b < len(cuts[c]) else None)
            for c in cols
            for b in range(len(cuts[c]) + 1)
        ],
        "feature_name string, band int, lower double, upper double",
    )
    out = counted.join(F.broadcast(bounds), ["feature_name", "band"], "left")
    return out.select(
        "feature_name", "band", "lower", "upper", "policies", "claims", "exposure",
        F.when(F.col("exposure") != 0, F.col("claims") / F.col("exposure")).alias("claim_frequency"),
    )
