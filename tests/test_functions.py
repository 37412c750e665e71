"""Number parsing and target derivation on small hand-built rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from claimlens.functions import log_target, nonzero_flag, zero_floor
from claimlens.functions.numbers import is_malformed_number, parse_number, parse_whole


def test_number_text(spark):
    rows = [
        ("12", 12.0, 12, False),
        (" 7 ", 7.0, 7, False),
        ("-1", -1.0, -1, False),
        ("+2.5", 2.5, None, False),
        ("1.0", 1.0, 1, False),
        ("5.0002e+09", 5.0002e9, 5000200000, False),
        ("1E3", 1000.0, 1000, False),
        ("123456789012345678", 1.2345678901234568e17, 123456789012345678, False),
        ("", None, None, True),
        (" ", None, None, True),
        ("x", None, None, True),
        ("NA", None, None, True),
        ("n/a", None, None, True),
        ("?", None, None, True),
        (".5", None, None, True),
        ("1.", None, None, True),
        ("1e", None, None, True),
        (None, None, None, False),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    got = df.select(
        "t", parse_number("t").alias("d"), parse_whole("t").alias("w"), is_malformed_number("t").alias("bad")
    ).collect()
    for (text, d, w, bad), r in zip(rows, got):
        assert r["t"] == text
        assert r["d"] == d, text
        assert r["w"] == w, text
        assert r["bad"] == bad, text


def test_targets(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,), (None,)], "c double")
    got = df.select(
        zero_floor("c").alias("f"), log_target(zero_floor("c")).alias("l"), nonzero_flag("c", 0.0).alias("h")
    ).collect()
    assert [r["f"] for r in got] == [0.001, 1.0, 3.0, None]
    assert math.isclose(got[0]["l"], math.log(0.001))
    assert got[1]["l"] == 0.0 and math.isclose(got[2]["l"], math.log(3.0)) and got[3]["l"] is None
    assert [r["h"] for r in got] == [0, 1, 1, 0]


def test_parse_stays_in_codegen(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("t"))
    plan = df.select(parse_number("t"), parse_whole("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
