"""Segments of policies that differ most in claim frequency, each described by a few conditions.

The tree grows by depth.  Each depth takes one pass over the policies, which sums claims and years
insured by segment, feature and value; running sums over these values then weigh every possible split
at once.  A policy's segment follows from the splits found so far, so policies are never moved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators.distributions import running_sums
from claimlens.operators.tariff import EXPOSURE, RATING_FACTORS, RATING_NUMERIC
from claimlens.runtime import keep, spread

DEPTH = 4
MIN_SHARE = 0.01  # of all policies, in every segment
MIN_GAIN = 1e-6
TIE = 1e-9  # relative difference below which gains count as equal
SUMS = ("policies", "exposure", "claims")


@dataclass(frozen=True)
class Split:
    """Policies that meet the condition go to segment 2n, the others to 2n + 1."""

    feature: str
    threshold: float | None  # numeric features: up to this value
    levels: list[str] | None  # categories: one of these levels
    gain: float

    def condition(self) -> Column:
        return F.col(self.feature) <= self.threshold if self.levels is None else F.col(self.feature).isin(self.levels)


def _segment(splits: dict[int, Split], node: int = 1) -> Column:
    """The number of the segment that a policy falls into."""
    if node not in splits:
        return F.lit(node)
    return F.when(splits[node].condition(), _segment(splits, 2 * node)).otherwise(_segment(splits, 2 * node + 1))


def _log_likelihood(claims: Column, exposure: Column) -> Column:
    return F.when(claims > 0, claims * F.log(claims / exposure)).otherwise(0.0)


def _best_splits(rows: DataFrame, total: int, min_share: float) -> dict[int, Split]:
    """The best split of each ``node`` of ``rows`` that has one."""
    entries = [
        F.struct(
            F.lit(i).alias("feature"),
            (F.col(c) if c in RATING_NUMERIC else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if c in RATING_NUMERIC else F.col(c)).cast("string").alias("level"),
        )
        for i, c in enumerate(RATING_FACTORS)
    ]
    values = rows.select("node", EXPOSURE, preset.CLAIM_COUNT, F.explode(F.array(*entries)).alias("e"))
    values = values.groupBy("node", "e.feature", "e.number", "e.level").agg(
        F.count(F.lit(1)).alias("policies"), F.sum(EXPOSURE).alias("exposure"), F.sum(preset.CLAIM_COUNT).alias("claims")
    )
    # Numbers stand in their own order, levels in that of their frequency.
    placed = values.withColumn("at", F.coalesce("number", F.col("claims") / F.col("exposure")))
    summed = running_sums(placed, ["node", "feature"], ["at", "level"], SUMS)

    left = {s: F.col(f"{s}_upto") for s in SUMS}
    right = {s: F.col(f"{s}_all") - F.col(f"{s}_upto") for s in SUMS}
    gain = 2 * (
        _log_likelihood(left["claims"], left["exposure"]) + _log_likelihood(right["claims"], right["exposure"])
        - _log_likelihood(F.col("claims_all"), F.col("exposure_all"))
    )
    large = (left["policies"] >= min_share * total) & (right["policies"] >= min_share * total)
    tried = summed.where(large).withColumn("gain", gain).where(F.col("gain") > MIN_GAIN)
    most = tried.groupBy("node").agg(F.max("gain").alias("most"))
    first = F.struct("feature", "at", "level", "gain")
    chosen = tried.join(most, "node").where(F.col("gain") >= F.col("most") * (1 - TIE)).groupBy("node").agg(F.min(first).alias("s"))
    chosen = {r["node"]: r["s"] for r in chosen.collect()}  # one for each node

    splits = {}
    for node, s in chosen.items():
        name = RATING_FACTORS[s["feature"]]
        if name in RATING_NUMERIC:
            splits[node] = Split(name, s["at"], None, s["gain"])
            continue
        upto = (F.col("at") < s["at"]) | ((F.col("at") == s["at"]) & (F.col("level") <= s["level"]))
        levels = summed.where((F.col("node") == node) & (F.col("feature") == s["feature"]) & upto).select("level").collect()
        splits[node] = Split(name, None, sorted(r["level"] for r in levels), s["gain"])
    return splits


def risk_segments(policies: DataFrame, depth: int = DEPTH, min_share: float = MIN_SHARE) -> DataFrame:
    """One row per segment: its size, claim frequency and the split that divides it further, if any.

    Segment 1 holds all policies with a positive exposure, and n divides into 2n and 2n + 1.  A split's
    ``gain`` is how much the Poisson deviance falls.  Of equal gains the first feature wins, then the
    smaller threshold or the fewer levels.  A table without insured policies has no segments.
    """
    insured = policies.select(preset.CLAIM_COUNT, EXPOSURE, *RATING_FACTORS).where(F.col(EXPOSURE) > 0)
    insured = keep(spread(insured))
    try:
        total, splits = insured.count(), {}
        for d in range(depth):
            rows = insured.withColumn("node", _segment(splits)).where(F.col("node") >= 2**d)
            found = _best_splits(rows, total, min_share)
            if not found:
                break
            splits |= found
        ends = insured.groupBy(_segment(splits).alias("node")).agg(
            F.count(F.lit(1)), F.sum(EXPOSURE), F.sum(preset.CLAIM_COUNT)
        ).collect()
    finally:
        insured.unpersist()
    sums = {node: tuple(s) for node, *s in ends}
    for node in sorted(splits, reverse=True):
        sums[node] = tuple(a + b for a, b in zip(sums[2 * node], sums[2 * node + 1], strict=True))
    rows = []
    for node, (n, exposure, claims) in sorted(sums.items()):
        s = splits.get(node)
        rows.append((node, n, exposure, claims, claims / exposure, *((s.feature, s.threshold, s.levels, s.gain) if s else [None] * 4)))
    schema = ("node int, policies bigint, exposure double, claims double, frequency double, "
              "feature_name string, threshold double, levels array<string>, gain double")
    return policies.sparkSession.createDataFrame(rows, schema)
