"""Gini index of Poisson runs against a direct trapezoid Lorenz curve."""

from __future__ import annotations

import math

from claimlens.operators import logs

SCHEMA = "run_id bigint, model string, policy_id bigint, split string, label double, prediction double"


def _lorenz_gini(pairs, by):
    """1 - 2 x area under the Lorenz curve, rows tied on ``by`` taken as one step."""
    pairs = sorted(pairs, key=by)
    n, total = len(pairs), sum(lab for lab, _ in pairs)
    area, x, y, i = 0.0, 0.0, 0.0, 0
    while i < n:
        j = i
        while j < n and by(pairs[j]) == by(pairs[i]):
            j += 1
        dx = (j - i) / n
        dy = sum(lab for lab, _ in pairs[i:j]) / total
        area += dx * (y + y + dy) / 2
        x, y, i = x + dx, y + dy, j
    return 1 - 2 * area


def test_gini_matches_trapezoid_curve(spark):
    # Made-up score rows: tied predictions, an exact repeat, other models and
    # splits that must be ignored, a NULL prediction and a run without claims.
    rows = []
    for pid in range(60):
        rows.append((1, "poisson", pid, "test", float(pid % 4 == 0) * (1 + pid % 3) or 0.001, round((pid % 7) * 0.1, 1)))
    rows.append(rows[5])
    rows += [(1, "poisson", 900, "fit", 5.0, 0.0), (1, "linear_l1", 901, "test", 9.0, 0.0), (1, "poisson", 902, "test", 3.0, None)]
    rows += [(2, "poisson", pid, "test", 0.001, pid * 0.01) for pid in range(10)]
    got = {r["run_id"]: r for r in logs.gini_by_run(spark.createDataFrame(rows, SCHEMA)).collect()}

    pairs = sorted({(r[2], r[4], r[5]) for r in rows if r[0] == 1 and r[1] == "poisson" and r[3] == "test" and r[5] is not None})
    pairs = [(0.0 if lab == 0.001 else lab, pred) for _, lab, pred in pairs]  # no claim is logged as 0.001
    model = _lorenz_gini(pairs, by=lambda p: p[1])
    best = _lorenz_gini(pairs, by=lambda p: p[0])
    assert got[1]["claims"] == int(got[1]["claims"]) and got[2]["claims"] == 0
    assert got[1]["n"] == 60 and got[1]["claims"] == sum(lab for lab, _ in pairs)
    assert math.isclose(got[1]["gini"], model, abs_tol=1e-12)
    assert math.isclose(got[1]["perfect_gini"], best, abs_tol=1e-12)
    assert math.isclose(got[1]["normalized_gini"], model / best, abs_tol=1e-12)
    assert got[2]["n"] == 10 and got[2]["gini"] is None and got[2]["normalized_gini"] is None
