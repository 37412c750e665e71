"""Policy-table profiles checked against brute force on the smallest tables."""

from __future__ import annotations

import math
import os

import pandas as pd

from claimlens import preset
from claimlens.operators import profile


def test_band_frequency_matches_brute_force(spark, small_dir):
    path = os.path.join(small_dir, "policy_years.parquet")
    rows = profile.numeric_band_frequency(spark.read.parquet(path)).collect()
    pdf = pd.read_parquet(path)
    for c in preset.NUMERIC_FEATURES:
        mine = sorted((r for r in rows if r["feature_name"] == c), key=lambda r: r["band"])
        assert sum(r["policies"] for r in mine) == len(pdf)
        for r in mine:
            x = pdf[c]
            inside = pd.Series(True, index=pdf.index)
            if r["lower"] is not None:
                inside &= x >= r["lower"]
            if r["upper"] is not None:
                inside &= x < r["upper"]
            part = pdf[inside]
            assert r["policies"] == len(part), (c, r["band"])
            assert math.isclose(r["claims"], part[preset.CLAIM_COUNT].sum(), abs_tol=1e-9)
            assert math.isclose(r["exposure"], part["exposure"].sum(), rel_tol=1e-12)
        uppers = [r["upper"] for r in mine[:-1]]
        assert uppers == sorted(uppers)
