"""Risk segments and rating interactions against brute force on made-up policies."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from claimlens import preset
from claimlens.operators import interactions, segments
from claimlens.operators.tariff import EXPOSURE, RATING_FACTORS, RATING_NUMERIC, chi_square_tail, fit_frequency, rating_design

COLUMNS = ["exposure", *RATING_FACTORS, "claim_nb"]


def _policies(n=900):
    rng = random.Random(8)
    rows = []
    for _ in range(n):
        malus, age, area, gas = float(rng.choice([50, 50, 50, 60, 80, 100])), float(rng.randrange(12)), rng.choice("ABCD"), rng.choice(["Diesel", "Regular"])
        # Area and fuel act together: only diesel cars in area D claim more often.
        rate = 0.3 + 0.01 * (malus - 50) + (1.5 if area == "D" and gas == "Diesel" else 0)
        exposure = rng.randrange(1, 9) / 8
        claims = float(sum(rng.random() < rate * exposure / 4 for _ in range(4)))
        brand = rng.choice(["B1", "B2", "B3"])
        claims = 0.0 if brand == "B3" else claims  # B3 never claims
        rows.append((exposure, 6.0, age, float(rng.randrange(18, 80)), malus, float(rng.randrange(1, 500)), area, brand, gas, f"R{rng.randrange(1, 5)}", claims))
    rows.append((0.0, 9.0, 1.0, 40.0, 50.0, 1.0, "Z", "B1", "Regular", "R1", 3.0))  # not insured: left out
    return rows


@pytest.fixture(scope="module")
def policies(spark):
    return spark.createDataFrame(_policies(), COLUMNS).repartition(5)


def _term(claims, exposure):
    return claims * math.log(claims / exposure) if claims else 0.0


def _sums(rows):
    return sum(r["claim_nb"] for r in rows), sum(r["exposure"] for r in rows)


def _grow(rows, total, node=1, depth=4):
    """Every segment below ``node``, trying each split of its rows in turn."""
    claims, exposure = _sums(rows)
    best, out = None, {node: (len(rows), exposure, claims)}
    for c in RATING_FACTORS if node < 2**depth else ():
        values = sorted({r[c] for r in rows})
        if c not in RATING_NUMERIC:
            rate = {v: _sums([r for r in rows if r[c] == v]) for v in values}
            values.sort(key=lambda v: (rate[v][0] / rate[v][1], v))
        for k in range(1, len(values)):
            left = [r for r in rows if r[c] in values[:k]]
            if min(len(left), len(rows) - len(left)) < 0.01 * total:
                continue
            (c1, e1), (c2, e2) = _sums(left), _sums([r for r in rows if r[c] not in values[:k]])
            gain = 2 * (_term(c1, e1) + _term(c2, e2) - _term(claims, exposure))
            if gain > 1e-6 and (best is None or gain > best[0] * (1 + 1e-9)):
                best = gain, c, values[:k]
    if best:
        gain, c, kept = best
        out[node] += (c, kept[-1] if c in RATING_NUMERIC else None, None if c in RATING_NUMERIC else sorted(kept), gain)
        out |= _grow([r for r in rows if r[c] in kept], total, 2 * node, depth)
        out |= _grow([r for r in rows if r[c] not in kept], total, 2 * node + 1, depth)
    return out


def test_segments_match_every_split_tried_in_turn(policies):
    rows = [dict(zip(COLUMNS, r)) for r in _policies() if r[0] > 0]
    want = _grow(rows, len(rows))
    got = {r["node"]: r for r in segments.risk_segments(policies).collect()}
    assert set(got) == set(want) and max(got) >= 16
    for node, (n, exposure, claims, *split) in want.items():
        r = got[node]
        assert (r["policies"], r["exposure"], r["claims"]) == (n, exposure, claims) and r["frequency"] == pytest.approx(claims / exposure)
        name, threshold, levels, gain = split or (None,) * 4
        assert (r["feature_name"], r["threshold"], r["levels"]) == (name, threshold, levels), node
        assert r["gain"] == (gain and pytest.approx(gain))


def test_equal_gains_take_the_first_feature_and_tables_may_be_empty(spark, policies):
    # Age and power rise together, so both split alike; every other column is constant.
    rows = [(1.0, float(i), float(i), 40.0, 50.0, 1.0, "A", "B1", "Diesel", "R1", float(i > 2)) for i in range(1, 5)]
    top, *rest = segments.risk_segments(spark.createDataFrame(rows, COLUMNS)).orderBy("node").collect()
    assert (top["feature_name"], top["threshold"], top["gain"]) == ("veh_power", 2.0, pytest.approx(4 * math.log(2)))
    assert [(r["node"], r["frequency"], r["feature_name"]) for r in rest] == [(2, 0.0, None), (3, 1.0, None)]
    assert segments.risk_segments(policies.where("exposure > 9")).count() == 0


def test_bands_follow_the_share_of_smaller_values(policies):
    rows = [r for r in _policies() if r[0] > 0]
    starts = interactions.band_starts(policies.where("exposure > 0"), ["veh_power", "bonus_malus", "density"])
    for c, found in starts.items():
        values = [r[COLUMNS.index(c)] for r in rows]
        band = {v: 10 * sum(x < v for x in values) // len(values) for v in set(values)}
        assert found == sorted(min(v for v in band if band[v] == b) for b in set(band.values()) - {0})
    assert starts["veh_power"] == []


def test_interactions_keep_every_groups_claims(policies):
    got = {(r["feature_a"], r["feature_b"]): r for r in interactions.interactions(policies).collect()}
    assert list(got) == list(combinations(RATING_FACTORS, 2))
    acting = got["area", "veh_gas"]
    assert acting["parameters"] == 3 and acting["p_value"] < 1e-6 and got["veh_gas", "region_code"]["p_value"] > 1e-4
    assert got["veh_power", "area"]["parameters"] == 0 and got["veh_power", "area"]["p_value"] is None  # constant power

    # The same pair with Newton steps on one multiplier per group.
    design = rating_design(policies)
    rows = design.rows.select(preset.CLAIM_COUNT, fit_frequency(design).expected(design).alias("mu"), "area", "veh_gas", EXPOSURE).collect()
    design.rows.unpersist()
    x = np.array([[r["area"] == a for a in "ABCD"] + [r["veh_gas"] == "Diesel"] for r in rows], float)
    y, mu, beta = np.array([r[preset.CLAIM_COUNT] for r in rows]), np.array([r["mu"] for r in rows]), np.zeros(5)
    for _ in range(30):
        fitted = mu * np.exp(x @ beta)
        beta += np.linalg.solve(x.T @ (x * fitted[:, None]), x.T @ (y - fitted))
    cells = {}
    for r, f in zip(rows, fitted):
        a, b = cells.get((r["area"], r["veh_gas"]), (0, 0))
        cells[r["area"], r["veh_gas"]] = a + r[preset.CLAIM_COUNT], b + f
    decrease = 2 * sum(a * math.log(a / f) for a, f in cells.values() if a)
    assert acting["deviance_decrease"] == pytest.approx(decrease, rel=1e-6) and acting["p_value"] == pytest.approx(chi_square_tail(decrease, 3))


def test_groups_without_claims_add_no_parameters():
    a, b = np.array([0, 0, 1, 1, 2]), np.array([0, 1, 0, 1, 0])
    claims, expected = np.array([3.0, 1, 2, 4, 0]), np.array([1.0, 2, 3, 4, 5])
    fitted = interactions.fit_margins(a, b, claims, expected)
    assert np.allclose(np.bincount(a, fitted), [4, 6, 0]) and np.allclose(np.bincount(b, fitted), [5, 5])
    assert fitted[0] * fitted[3] / (fitted[1] * fitted[2]) == pytest.approx(1 * 4 / (2 * 3))  # the expected odds stay


def test_without_claims_nothing_interacts(spark):
    rows = [r[:-1] + (0.0,) for r in _policies(30)]
    got = interactions.interactions(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == 36 and {(r["parameters"], r["deviance_decrease"], r["p_value"]) for r in got} == {(0, 0.0, None)}
