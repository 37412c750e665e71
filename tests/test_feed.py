"""Extract typing, quarantine, text variants and the policy master on made-up lines."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from claimlens.operators import feed
from claimlens.plans.feed_jobs import merge_into_master
from claimlens.sources import FEED_SCHEMA


def _line(idpol, claim="0", exposure="0.5", area="A", gas="Diesel", region="R1", file="f1", no=1):
    return (idpol, claim, exposure, area, "6", "2", "40", "50", "B1", gas, "100", region, file, no)


# Made-up extract lines: one line written twice, a policy restated across
# files, a late file and a few malformed or oddly spelled fields.
LINES = [
    _line("1", claim="0", file="f1", no=1),
    _line("1", claim="0", file="f1", no=1),
    _line("2", claim="1", gas="diesel", file="f1", no=2),
    _line("3", claim="x", gas="Diésel", file="f1", no=3),
    _line("1", claim="2", gas="Diesel ", file="f2", no=1),
    _line("2.0", claim="1.0", exposure="n/a", gas="Regular", file="f2", no=2),
    _line("1", claim="1", gas=" DIESEL", file="late", no=1),
    _line("2", claim="3", gas=None, file="late", no=2),
]

FILES = [
    ("f1", datetime(2024, 1, 2), datetime(2024, 1, 1)),
    ("f2", datetime(2024, 3, 2), datetime(2024, 3, 1)),
    ("late", datetime(2024, 6, 1), datetime(2024, 2, 1)),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, FEED_SCHEMA)


@pytest.fixture
def files(spark):
    return spark.createDataFrame(FILES, "file_name string, sent_at timestamp, as_of timestamp")


def test_ingest_collapses_copies_and_flags(lines):
    typed = {(r["file_name"], r["line_no"]): r for r in feed.ingest(lines).collect()}
    assert len(typed) == 7
    assert typed[("f2", 2)]["policy_id"] == 2 and typed[("f2", 2)]["exposure"] is None
    assert not typed[("f2", 2)]["is_valid"] and not typed[("f1", 3)]["is_valid"]
    assert typed[("f1", 1)]["is_valid"] and typed[("f1", 1)]["claim_nb"] == 0.0


def test_quarantine_names_first_bad_field(lines):
    q = {(r["file_name"], r["line_no"]): r for r in feed.quarantine(lines).collect()}
    assert set(q) == {("f1", 3), ("f2", 2), ("late", 2)}
    assert (q[("f1", 3)]["bad_field"], q[("f1", 3)]["bad_value"]) == ("ClaimNb", "x")
    assert (q[("f2", 2)]["bad_field"], q[("f2", 2)]["bad_value"]) == ("Exposure", "n/a")
    assert q[("late", 2)]["bad_field"] == "VehGas" and q[("late", 2)]["bad_value"] is None


def test_strict_cast_fails_naming_column(spark, lines):
    with pytest.raises(feed.MalformedNumberError, match="ClaimNb"):
        feed.strict_cast(lines)
    clean = lines.filter("ClaimNb != 'x' AND Exposure != 'n/a'")
    rows = feed.strict_cast(clean).collect()
    assert len(rows) == 5
    assert {r["IDpol"] for r in rows} == {1.0, 2.0}


def test_text_variants(lines):
    rows = feed.categorical_text_variants(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["column_name"], r["normal_form"]) == ("VehGas", "diesel")
    assert r["variants"] == sorted([" DIESEL", "Diesel", "Diesel ", "Diésel", "diesel"])
    assert r["lines"] == 5


def test_master_keeps_newest_snapshot_in_any_order(spark, lines, files, scratch):
    typed = feed.ingest(lines)
    whole = {r["policy_id"]: r for r in merge_into_master(spark, os.path.join(scratch, "m_all"), typed, files).collect()}
    assert whole[1]["file_name"] == "f2" and whole[1]["claim_nb"] == 2.0
    assert whole[2]["file_name"] == "f2"
    assert whole[1]["versions"] == 3 and whole[2]["versions"] == 3

    root = os.path.join(scratch, "m_parts")
    merge_into_master(spark, root, typed.filter("file_name = 'late'"), files)
    merge_into_master(spark, root, typed.filter("file_name = 'f2'"), files)
    merge_into_master(spark, root, typed.filter("file_name = 'f1'"), files)
    again = merge_into_master(spark, root, typed, files)
    parts = {r["policy_id"]: r for r in again.collect()}
    assert {k: (v["file_name"], v["line_no"], v["versions"]) for k, v in parts.items()} == {
        k: (v["file_name"], v["line_no"], v["versions"]) for k, v in whole.items()
    }


def test_master_as_of_ignores_undelivered_files(spark, lines, files):
    typed = feed.ingest(lines)
    m = {r["policy_id"]: r for r in feed.master_as_of(typed, files, datetime(2024, 4, 1)).collect()}
    assert m[1]["file_name"] == "f2"
    m = {r["policy_id"]: r for r in feed.master_as_of(typed, files, datetime(2024, 2, 15)).collect()}
    assert m[1]["file_name"] == "f1"


def test_prior_as_of_matches_brute_force(spark):
    # Made-up file list with repeated send times, so ties inside a bucket occur.
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        sent = base.replace(day=1 + (i * 7) % 28, hour=(i * 5) % 24)
        as_of = base.replace(month=1 + (i * 11) % 12, day=1 + (i * 3) % 28)
        rows.append((f"f{i}", sent, as_of))
    files = spark.createDataFrame(rows, "file_name string, sent_at timestamp, as_of timestamp")
    for buckets in (1, 4, 64):
        got = {r["file_name"]: r["prior_as_of"] for r in feed.with_prior_as_of(files, buckets).collect()}
        for name, sent, _ in rows:
            earlier = [a for _, s, a in rows if s < sent]
            assert got[name] == (max(earlier) if earlier else None), (buckets, name)


def test_history_numbers_hot_policy_like_a_window(spark):
    # Made-up feed: policy 7 is restated on most lines of forty files, several
    # files share an as_of, and a few other policies appear once or twice.
    files = [(f"f{i:02d}", datetime(2024, 1, 1 + i % 28, i % 24), datetime(2023, 1 + i % 12, 1)) for i in range(40)]
    lines = []
    for i, (name, _, _) in enumerate(files):
        for no in range(1, 6):
            lines.append(_line("7", claim=str(no % 3), file=name, no=no))
        lines.append(_line(str(100 + i % 3), file=name, no=6))
    feed_lines = spark.createDataFrame(lines, FEED_SCHEMA)
    file_df = spark.createDataFrame(files, "file_name string, sent_at timestamp, as_of timestamp")
    typed = feed.ingest(feed_lines)

    whole = feed.merge_history(None, typed, file_df)
    got = {(r["policy_id"], r["version_no"]): r for r in whole.collect()}

    sent = {n: s for n, s, _ in files}
    as_of = {n: a for n, _, a in files}
    expected = {}
    for pid in {int(r[0]) for r in lines}:
        mine = sorted({(as_of[r[12]], sent[r[12]], r[13], r[12]) for r in lines if int(r[0]) == pid})
        for k, (a, _, no, name) in enumerate(mine, start=1):
            nxt = mine[k][0] if k < len(mine) else None
            expected[(pid, k)] = (name, no, a, nxt, k == len(mine))
    assert {k: (r["file_name"], r["line_no"], r["valid_from"], r["valid_to"], r["is_current"]) for k, r in got.items()} == expected

    # Merging the files in reverse halves gives the same history.
    late = typed.filter("file_name >= 'f20'")
    early = typed.filter("file_name < 'f20'")
    step = feed.merge_history(None, late, file_df)
    merged = feed.merge_history(step, early, file_df)
    again = {(r["policy_id"], r["version_no"]): (r["file_name"], r["line_no"], r["valid_to"]) for r in merged.collect()}
    assert again == {k: (v[0], v[1], v[3]) for k, v in expected.items()}


def test_ultimate_claims_of_a_small_triangle(spark):
    # policy, claims, as_of month of 2024; the second restatement of policy 1 takes a claim back.
    sent = [(1, 1, 1), (1, 3, 2), (1, 2, 3), (2, 0, 1), (2, 2, 3), (3, 2, 2), (3, 3, 3), (4, 1, 3), (5, None, 1), (5, -1, 1), (5, 1, 2)]
    rows = [(p, None if c is None else float(c), datetime(2024, m, 5), datetime(2024, m, 6), i, "f") for i, (p, c, m) in enumerate(sent)]
    schema = "policy_id long, claim_nb double, as_of timestamp, sent_at timestamp, line_no int, file_name string"
    for ordered in (rows, rows[::-1]):
        got = {r["origin_month"].month: r for r in feed.ultimate_claims(spark.createDataFrame(ordered, schema)).collect()}
        # January holds 1, 3, 4 claims; February (policies 3 and 5) 3, 4; March 1.
        grown = [(3 + 4) / (1 + 3), 4 / 3]
        assert [(got[m]["age"], got[m]["policies"], got[m]["reported_claims"]) for m in (1, 2, 3)] == [(2, 2, 4.0), (1, 2, 4.0), (0, 1, 1.0)]
        assert [got[m]["factor"] for m in (1, 2, 3)] == pytest.approx([1.0, grown[1], grown[0] * grown[1]])
        assert got[3]["ultimate_claims"] == pytest.approx(grown[0] * grown[1])


def test_reconciliation_names_what_differs(spark):
    columns = ", ".join(f"{c} {'long' if c == 'policy_id' else 'string' if c in ('area', 'veh_brand', 'veh_gas', 'region_code') else 'double'}" for c in feed.TYPED_COLUMNS)
    row = [1, 0.0, 0.5, "A", 6.0, 2.0, 40.0, 50.0, "B1", "Diesel", 100.0, "R1"]
    other = [2, None, 0.5, None, 6.0, 2.0, 40.0, 50.0, "B1", "diesel", 100.0, "R1"]
    table = spark.createDataFrame([row, [2, 0.0, *other[2:9], "Diesel", *other[10:]], [4, *row[1:]]], columns)
    master = spark.createDataFrame([[*row, "f", 7], [*other, "f", 8], [3, *row[1:], "f", 9]], columns + ", file_name string, line_no long")
    assert sorted(tuple(r) for r in feed.reconcile(master, table).collect()) == [
        (2, "claim_nb", "different", None, 0.0, None, None, "f", 8),
        (2, "veh_gas", "different", None, None, "diesel", "Diesel", "f", 8),
        (3, "policy_id", "not_in_table", None, None, None, None, "f", 9),
        (4, "policy_id", "not_in_master", None, None, None, None, None, None),
    ]
    assert feed.reconcile(master.limit(1), table.where("policy_id = 1")).count() == 0


def test_spellings_become_known_levels(spark):
    levels = spark.createDataFrame([("Diesel",), ("DIESEL",), ("Regular",)], "gas string")
    texts = ["Diesel", "DIESEL", " diesel", "Diésel ", "regular", "Gas", "", None]
    book = spark.createDataFrame(list(enumerate(texts)), "id int, gas string")
    got = {r["id"]: r["gas"] for r in feed.known_levels(book, levels, ["gas"]).collect()}
    assert [got[i] for i in range(len(texts))] == ["Diesel", "DIESEL", "DIESEL", "DIESEL", "Regular", None, None, None]


def test_looking_up_levels_does_not_gather_the_commonest_in_one_task(spark):
    book = spark.createDataFrame([("Diesel",)] * 9 + [("regular",)], "gas string")
    levels = spark.createDataFrame([("Diesel",), ("Regular",)], "gas string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = feed.known_levels(book, levels, ["gas"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
