"""Physical plans: scans read only needed columns, filters reach the scan, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io
import os
import re

from claimlens.plans import feed_jobs, log_jobs, policy_jobs


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_log_report_prunes_and_pushes(spark, small_dir):
    plan = _plan(log_jobs.rmse_by_split(spark, small_dir))
    (schema,) = set(_read_schemas(plan))
    assert "policy_id" not in schema
    assert {"run_id", "model", "split", "label", "prediction"} <= set(re.findall(r"(\w+):", schema))
    pushed = re.findall(r"PushedFilters: (.*)", plan)
    assert any("IsNotNull(prediction)" in p for p in pushed)
    assert any("In(model" in p for p in pushed)


def test_class_counts_reads_one_column(spark, small_dir):
    plan = _plan(policy_jobs.class_counts(spark, small_dir))
    assert set(_read_schemas(plan)) == {"struct<claim_nb:double>"}


def test_profiles_and_feed_jobs_stay_on_the_jvm(spark, small_dir):
    for df in (
        policy_jobs.claim_counts_by_level(spark, small_dir),
        policy_jobs.numeric_feature_profile(spark, small_dir),
        feed_jobs.quarantine_bad_lines(spark, small_dir),
        feed_jobs.feed_file_audit(spark, small_dir),
        log_jobs.prediction_decile_lift(spark, small_dir),
    ):
        df.collect()  # the final adaptive plan shows the code-generated stages
        plan = _plan(df)
        assert "Python" not in plan
        # Operators inside whole-stage code generation are starred.
        assert re.search(r"\* (HashAggregate|Project|Filter)", plan)


def test_text_normaliser_runs_after_spellings_are_counted(spark, small_dir):
    plan = _plan(feed_jobs.categorical_text_variants(spark, small_dir), "simple")
    lines = plan.splitlines()
    python_at = [i for i, line in enumerate(lines) if "ArrowEvalPython" in line]
    assert len(python_at) == 1
    # Below the Python node (later lines) the spellings are already aggregated.
    assert any("HashAggregate" in line for line in lines[python_at[0] + 1 :])


def test_policy_table_scan_is_not_repeated_for_one_profile(spark, small_dir):
    plan = _plan(policy_jobs.numeric_feature_profile(spark, small_dir), "simple")
    assert plan.count("FileScan parquet") == 1
    assert os.path.basename(small_dir) in plan
