"""The unpenalised frequency fit against NumPy's Newton steps on made-up policies."""

from __future__ import annotations

import numpy as np
import pytest

from claimlens.operators import tariff

COLUMNS = ["exposure", "veh_power", "veh_age", "driv_age", "bonus_malus", "density", "area", "veh_brand", "veh_gas", "region_code", "claim_nb"]


def _policies(n=600):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        area, brand, region = "ABC"[rng.integers(3)], f"B{rng.integers(1, 5)}", f"R{rng.integers(1, 4)}"
        exposure, age, malus = round(float(rng.uniform(0.1, 1)), 2), float(rng.integers(0, 20)), float(rng.integers(50, 120))
        rate = 0.5 * np.exp(0.02 * (malus - 80)) * (1.5 if area == "B" else 1)
        claims = 0.0 if brand == "B4" else float(rng.poisson(rate * exposure))  # B4 never claims
        rows.append((exposure, 6.0, age, float(rng.integers(18, 90)), malus, float(rng.lognormal(5, 1)), area, brand, "Diesel", region, claims))
    rows.append((0.0, 9.0, 1.0, 40.0, 50.0, 1.0, "Z", "B1", "Regular", "R1", 3.0))  # not insured: left out
    return rows


def _brute_force(rows, without=None):
    """Coefficients by feature name and the deviance, from dense Newton steps."""
    rows = [dict(zip(COLUMNS, r)) for r in rows if r[0] > 0 and r[7] != "B4"]
    y, years = np.array([r["claim_nb"] for r in rows]), np.array([r["exposure"] for r in rows])
    names, x = ["intercept"], [np.ones(len(rows))]
    for c in ("veh_age", "driv_age", "bonus_malus", "density"):
        v = np.array([r[c] for r in rows])
        if c != without:
            names.append(c)
            x.append((v - v.mean()) / v.std(ddof=1))
    for c in ("area", "veh_brand", "region_code"):
        levels = sorted({r[c] for r in rows})
        insured = {lv: round(sum(r["exposure"] for r in rows if r[c] == lv), 6) for lv in levels}
        base = min(levels, key=lambda lv: (-insured[lv], lv))
        for lv in levels:
            if lv != base and c != without:
                names.append(f"{c}_{lv}")
                x.append(np.array([float(r[c] == lv) for r in rows]))
    x, beta = np.array(x).T, np.zeros(len(x))
    beta[0] = np.log(y.sum() / years.sum())
    for _ in range(50):
        mu = years * np.exp(x @ beta)
        beta += np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (y - mu))
    mu = years * np.exp(x @ beta)
    return dict(zip(names, beta)), 2 * np.sum(np.where(y > 0, y * np.log(np.maximum(y, 1) / mu), 0) - (y - mu))


@pytest.fixture(scope="module")
def policies(spark):
    return spark.createDataFrame(_policies(), COLUMNS)


def test_relativities_match_newton_steps(policies):
    got = {r["feature_name"]: r for r in tariff.relativities(policies).collect()}
    beta, _ = _brute_force(_policies())
    assert set(beta) < set(got)
    for name, r in got.items():
        dead = name in ("veh_brand_B4", "veh_gas_Regular", "area_Z")
        assert r["relativity"] == pytest.approx(0 if dead else np.exp(beta.get(name, 0.0)), rel=1e-6), name
        assert r["expected_claims"] == pytest.approx(r["claims"], rel=1e-6)
    assert "area_Z" not in got and got["veh_power"]["relativity"] == 1.0
    assert got["intercept"]["claims"] == sum(r[-1] for r in _policies() if r[0] > 0)


def test_significance_matches_separate_fits(policies):
    got = {r["feature_name"]: r for r in tariff.significance(policies).collect()}
    assert set(got) == set(tariff.RATING_FACTORS)
    _, whole = _brute_force(_policies())
    for name, parameters in {"veh_age": 1, "bonus_malus": 1, "area": 2, "veh_brand": 2, "region_code": 2}.items():
        _, part = _brute_force(_policies(), without=name)
        r = got[name]
        assert r["parameters"] == parameters and r["deviance_increase"] == pytest.approx(part - whole, abs=1e-6)
        assert r["deviance_increase"] >= 0 and r["p_value"] == tariff.chi_square_tail(r["deviance_increase"], parameters)
    for name in ("veh_power", "veh_gas"):  # constant on the insured rows
        assert got[name]["parameters"] == 0 and got[name]["p_value"] is None and got[name]["deviance_increase"] == 0


def test_chi_square_tails_are_those_of_the_tables():
    for x, dof in ((3.841, 1), (5.991, 2), (7.815, 3), (18.307, 10), (32.671, 21)):
        assert tariff.chi_square_tail(x, dof) == pytest.approx(0.05, abs=5e-5)
    assert tariff.chi_square_tail(0, 3) == tariff.chi_square_tail(-1e-9, 2) == 1.0
    assert 0 < tariff.chi_square_tail(900, 1) < 1e-190


def test_policies_without_a_claim_have_no_tariff(spark):
    rows = [r[:-1] + (0.0,) for r in _policies(20)]
    got = {r["feature_name"]: r for r in tariff.relativities(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got["intercept"]["relativity"] == 0.0 and got["area_A"]["relativity"] == 0.0 and got["veh_age"]["relativity"] == 1.0
    assert {r["p_value"] for r in tariff.significance(spark.createDataFrame(rows, COLUMNS)).collect()} == {None}
