"""Pairs of rating factors that act together, which a tariff of separate multipliers misses.

For each pair of factors, claims and the tariff's expected claims are summed over the combinations of
their groups.  The expected claims are first fitted to the claims of every single group, so that only
what the combinations add is left to measure.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.operators.distributions import running_sums
from claimlens.operators.tariff import RATING_FACTORS, RATING_NUMERIC, chi_square_tail, fit_frequency, rating_design

BANDS = 10
MAX_ROUNDS, TOLERANCE = 10_000, 1e-10


def band_starts(rows: DataFrame, cols: list[str], bands: int = BANDS) -> dict[str, list[float]]:
    """The smallest value of each band but the lowest, per column.

    A value with s rows below it, of N, lies in band floor(bands * s / N); equal values share a band,
    so some bands may be empty.
    """
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in cols])).alias("e")
    counts = rows.select(entries).groupBy("e.name", "e.value").agg(F.count(F.lit(1)).alias("n"))
    below = F.col("n_upto") - F.col("n")
    band = F.floor(bands * below / F.col("n_all"))
    starts = running_sums(counts, ["name"], ["value"], ["n"]).groupBy("name", band.alias("band")).agg(F.min("value").alias("start"))
    found = starts.where("band > 0").collect()  # fewer than ``bands`` for each column
    return {c: sorted(r["start"] for r in found if r["name"] == c) for c in cols}


def _group_of(c: str, starts: dict[str, list[float]]) -> Column:
    if c not in starts:
        return F.col(c)
    return sum(((F.col(c) >= s).cast("int") for s in starts[c]), F.lit(0)).cast("string")


def fit_margins(a: np.ndarray, b: np.ndarray, claims: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """``expected`` times one factor per group of either side, so that every group's sum is that of ``claims``.

    ``a`` and ``b`` number each cell's groups.  Both sides are fitted in turn until the sums agree.
    """
    sides = [(g, np.bincount(g, claims)) for g in (a, b)]
    fitted = expected.astype(float)
    for _ in range(MAX_ROUNDS):
        before = fitted
        for g, wanted in sides:
            have = np.bincount(g, fitted)
            fitted = fitted * np.divide(wanted, have, out=np.zeros_like(wanted), where=have > 0)[g]
        if np.abs(fitted - before).max() <= TOLERANCE * max(claims.sum(), 1.0):
            break
    return fitted


def _measure(cells: pd.DataFrame) -> pd.DataFrame:
    """The deviance explained by one pair's combinations, and the parameters they take."""
    a, b = (pd.factorize(cells[c])[0] for c in ("group_a", "group_b"))
    claims, expected = cells["claims"].to_numpy(), cells["expected"].to_numpy()
    fitted = fit_margins(a, b, claims, expected)
    some = claims > 0
    decrease = 2 * float(np.sum(claims[some] * np.log(claims[some] / fitted[some])))
    live_a, live_b = np.bincount(a, claims) > 0, np.bincount(b, claims) > 0
    parameters = max(int((live_a[a] & live_b[b]).sum() - live_a.sum() - live_b.sum()) + 1, 0)
    return pd.DataFrame({"a": cells["a"].iloc[:1], "b": cells["b"].iloc[:1], "parameters": parameters, "decrease": decrease})


def interactions(policies: DataFrame) -> DataFrame:
    """(feature_a, feature_b, parameters, deviance_decrease, p_value) for every pair of rating factors.

    Numeric factors are cut into ten bands of about equal size.  ``p_value`` is the chance of so large
    a decrease if the factors acted separately, NULL if their combinations add no parameter.  Without
    any claim, nothing is explained.
    """
    design = rating_design(policies)
    found = {}
    try:
        if design.claims:
            starts = band_starts(design.rows, RATING_NUMERIC)
            rows = design.rows.select(
                preset.CLAIM_COUNT, fit_frequency(design).expected(design).alias("expected"),
                *[_group_of(c, starts).alias(f"g{i}") for i, c in enumerate(RATING_FACTORS)],
            )
            pairs = [
                F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.col(f"g{i}").alias("group_a"), F.col(f"g{j}").alias("group_b"))
                for i, j in combinations(range(len(RATING_FACTORS)), 2)
            ]
            cells = rows.select(preset.CLAIM_COUNT, "expected", F.explode(F.array(*pairs)).alias("p")).groupBy(
                "p.a", "p.b", "p.group_a", "p.group_b"
            ).agg(F.sum(preset.CLAIM_COUNT).alias("claims"), F.sum("expected").alias("expected"))
            measured = cells.groupBy("a", "b").applyInPandas(_measure, "a int, b int, parameters int, decrease double")
            found = {(r["a"], r["b"]): (r["parameters"], r["decrease"]) for r in measured.collect()}  # one for each pair
    finally:
        design.rows.unpersist()
    out = []
    for (i, a), (j, b) in combinations(enumerate(RATING_FACTORS), 2):
        parameters, decrease = found.get((i, j), (0, 0.0))
        out.append((a, b, parameters, decrease, chi_square_tail(decrease, parameters) if parameters else None))
    schema = "feature_a string, feature_b string, parameters int, deviance_decrease double, p_value double"
    return policies.sparkSession.createDataFrame(out, schema)
