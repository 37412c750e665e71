"""Reading extract files whose columns come in different orders."""

from __future__ import annotations

from collections import Counter

import pytest

from claimlens.operators import feed, logs
from claimlens.sources import FEED_COLUMNS, MissingColumnError, csv_scan


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("IDpol,ClaimNb,Region\n1,0,R9\n2,,R1\n")
    (tmp_path / "b.csv").write_text("Region,extra,IDpol,ClaimNb\r\nR4,?,3,1\r\n")
    got = {tuple(r) for r in csv_scan(spark, str(tmp_path), ["IDpol", "ClaimNb", "Region"]).collect()}
    assert got == {("a.csv", "1", "0", "R9"), ("a.csv", "2", None, "R1"), ("b.csv", "3", "1", "R4")}


def test_csv_files_of_any_size_and_with_a_blank_first_line_are_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("IDpol,ClaimNb\n" + "1,0\n" * 500)
    (tmp_path / "b.csv").write_text("\nClaimNb,IDpol\n1,2\n")
    (tmp_path / "c.csv").write_text("")
    for split_bytes in ("128m", "200b"):  # whole files, and files that many tasks share
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            rows = csv_scan(spark, str(tmp_path), ["IDpol", "ClaimNb"]).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert Counter(tuple(r) for r in rows) == {("a.csv", "1", "0"): 500, ("b.csv", "2", "1"): 1}


def test_csv_text_comes_back_character_for_character(spark, tmp_path):
    # Made-up texts that a CSV reader could take for markup or trim.
    texts = ['say "hi", you', '"', 'C:\\', 'a\\"b', " padded ", " ", "\u00a0x", "Diésel", "#1", "1,2", "'", "NaN", "null", "IDpol"]
    quoted = ['"' + t.replace('"', '""') + '"' if '"' in t or "," in t else t for t in texts]
    (tmp_path / "a.csv").write_text("IDpol,Region\n" + "".join(f"{i},{t}\n" for i, t in enumerate(quoted)))
    (tmp_path / "b.csv").write_text('"Region","IDpol"\n' + "".join(f"{t},{i}\n" for i, t in enumerate(quoted)) + '"",9\n')
    got = csv_scan(spark, str(tmp_path), ["IDpol", "Region"]).collect()
    expected = [(name, str(i), t) for name in ("a.csv", "b.csv") for i, t in enumerate(texts)] + [("b.csv", "9", None)]
    assert Counter(tuple(r) for r in got) == Counter(expected)


def test_a_missing_csv_column_fails_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("IDpol,ClaimNb\n1,0\n")
    (tmp_path / "b.csv").write_text("IDpol,Claims\n1,0\n")
    with pytest.raises(MissingColumnError, match="b.csv has no column ClaimNb"):
        csv_scan(spark, str(tmp_path), ["IDpol", "ClaimNb"])


def test_an_extract_may_be_a_folder_of_files(spark, tmp_path):
    for part in "ab":
        (tmp_path / "file_name=007").mkdir(exist_ok=True)
        (tmp_path / "file_name=007" / f"{part}.csv").write_text(f"IDpol\n{part}\n")
    assert {tuple(r) for r in csv_scan(spark, str(tmp_path), ["IDpol"]).collect()} == {("007", "a"), ("007", "b")}


def test_distinct_estimates_are_exact_when_small_and_close_when_large(spark):
    rows = spark.range(40_000).selectExpr(*[f"cast(id % {100 if c != 'IDpol' else 40_000} as string) AS {c}" for c in FEED_COLUMNS])
    got = {r["column_name"]: r["approx_distinct"] for r in feed.approx_distinct_raw_values(rows).collect()}
    assert abs(got.pop("IDpol") - 40_000) < 2_000
    assert set(got.values()) == {100.0}

    log = spark.range(20_000).selectExpr("id % 2 AS run_id", "'poisson' AS model", "if(id % 2 = 0, id % 180, id) AS policy_id")
    runs = {r["run_id"]: r["approx_policies"] for r in logs.approx_distinct_policies(log).collect()}
    assert runs[0] == 90.0 and abs(runs[1] - 10_000) < 500
