"""Each report that SQL can state exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from claimlens.plans import feed_jobs, log_jobs, policy_jobs
from claimlens.streaming import feed_streams, score_streams

CASES = {
    "rmse_by_split": (log_jobs.rmse_by_split, log_jobs.RMSE_BY_SPLIT_SQL),
    "poisson_deviance_by_split": (log_jobs.poisson_deviance_by_split, log_jobs.POISSON_DEVIANCE_BY_SPLIT_SQL),
    "accuracy_by_split": (log_jobs.accuracy_by_split, log_jobs.ACCURACY_BY_SPLIT_SQL),
    "confusion_counts": (log_jobs.confusion_counts, log_jobs.CONFUSION_COUNTS_SQL),
    "rmse_by_segment": (log_jobs.rmse_by_segment, log_jobs.RMSE_BY_SEGMENT_SQL),
    "actual_vs_expected_by_level": (log_jobs.actual_vs_expected_by_level, log_jobs.ACTUAL_VS_EXPECTED_BY_LEVEL_SQL),
    "prediction_decile_lift": (log_jobs.prediction_decile_lift, log_jobs.PREDICTION_DECILE_LIFT_SQL),
    "gini_by_run": (log_jobs.gini_by_run, log_jobs.GINI_BY_RUN_SQL),
    "model_ranking_by_target": (log_jobs.model_ranking_by_target, log_jobs.MODEL_RANKING_BY_TARGET_SQL),
    "best_param": (log_jobs.best_param, log_jobs.BEST_PARAM_SQL),
    "best_param_stability": (log_jobs.best_param_stability, log_jobs.BEST_PARAM_STABILITY_SQL),
    "validation_curve": (log_jobs.validation_curve, log_jobs.VALIDATION_CURVE_SQL),
    "tuning_completeness": (log_jobs.tuning_completeness, log_jobs.TUNING_COMPLETENESS_SQL),
    "tuning_metric_trend": (log_jobs.tuning_metric_trend, log_jobs.TUNING_METRIC_TREND_SQL),
    "class_counts": (policy_jobs.class_counts, policy_jobs.CLASS_COUNTS_SQL),
    "prepare_targets": (policy_jobs.prepare_targets, policy_jobs.PREPARE_TARGETS_SQL),
    "preview_policies": (policy_jobs.preview_policies, policy_jobs.PREVIEW_POLICIES_SQL),
    "string_index_levels": (policy_jobs.string_index_levels, policy_jobs.STRING_INDEX_LEVELS_SQL),
    "one_hot_encode": (policy_jobs.one_hot_encode, policy_jobs.ONE_HOT_ENCODE_SQL),
    "feature_width_check": (policy_jobs.feature_width_check, policy_jobs.FEATURE_WIDTH_CHECK_SQL),
    "feature_correlation": (policy_jobs.feature_correlation, policy_jobs.FEATURE_CORRELATION_SQL),
    "stratified_test_split": (policy_jobs.stratified_test_split, policy_jobs.STRATIFIED_TEST_SPLIT_SQL),
    "validation_split": (policy_jobs.validation_split, policy_jobs.VALIDATION_SPLIT_SQL),
    "split_balance": (policy_jobs.split_balance, policy_jobs.SPLIT_BALANCE_SQL),
    "scaler_statistics": (policy_jobs.scaler_statistics, policy_jobs.SCALER_STATISTICS_SQL),
    "scale_numeric_features": (policy_jobs.scale_numeric_features, policy_jobs.SCALE_NUMERIC_FEATURES_SQL),
    "assemble_feature_vector": (policy_jobs.assemble_feature_vector, policy_jobs.ASSEMBLE_FEATURE_VECTOR_SQL),
    "claim_count_distribution": (policy_jobs.claim_count_distribution, policy_jobs.CLAIM_COUNT_DISTRIBUTION_SQL),
    "claim_counts_by_level": (policy_jobs.claim_counts_by_level, policy_jobs.CLAIM_COUNTS_BY_LEVEL_SQL),
    "numeric_feature_profile": (policy_jobs.numeric_feature_profile, policy_jobs.NUMERIC_FEATURE_PROFILE_SQL),
    "quarantine_bad_lines": (feed_jobs.quarantine_bad_lines, feed_jobs.QUARANTINE_BAD_LINES_SQL),
    "column_quality_profile": (feed_jobs.column_quality_profile, feed_jobs.COLUMN_QUALITY_PROFILE_SQL),
    "duplicate_policy_report": (feed_jobs.duplicate_policy_report, feed_jobs.DUPLICATE_POLICY_REPORT_SQL),
    "feed_file_audit": (feed_jobs.feed_file_audit, feed_jobs.FEED_FILE_AUDIT_SQL),
    "categorical_text_variants": (feed_jobs.categorical_text_variants, feed_jobs.CATEGORICAL_TEXT_VARIANTS_SQL),
    "export_tuning_summary": (log_jobs.export_tuning_summary, log_jobs.BEST_PARAM_SQL),
    "score_drift_by_month": (log_jobs.score_drift_by_month, log_jobs.SCORE_DRIFT_BY_MONTH_SQL),
    "feature_drift_report": (feed_jobs.feature_drift_report, feed_jobs.FEATURE_DRIFT_REPORT_SQL),
    "ultimate_claims_projection": (feed_jobs.ultimate_claims_projection, feed_jobs.ULTIMATE_CLAIMS_PROJECTION_SQL),
    "master_reconciliation": (feed_jobs.master_reconciliation, feed_jobs.MASTER_RECONCILIATION_SQL),
    "claims_known_at_scoring": (feed_jobs.claims_known_at_scoring, feed_jobs.CLAIMS_KNOWN_AT_SCORING_SQL),
    "ingest_policy_feed": (feed_jobs.ingest_policy_feed, feed_jobs.INGEST_POLICY_FEED_SQL),
    "upsert_policy_master": (feed_jobs.upsert_policy_master, feed_jobs.UPSERT_POLICY_MASTER_SQL),
    "policy_master_as_of": (feed_jobs.policy_master_as_of, feed_jobs.POLICY_MASTER_AS_OF_SQL),
    "policy_history_scd": (feed_jobs.policy_history_scd, feed_jobs.POLICY_HISTORY_SCD_SQL),
    "late_extract_report": (feed_jobs.late_extract_report, feed_jobs.LATE_EXTRACT_REPORT_SQL),
    "unseen_level_check": (feed_jobs.unseen_level_check, feed_jobs.UNSEEN_LEVEL_CHECK_SQL),
    "ingest_policy_feed_stream": (feed_streams.ingest_policy_feed_stream, feed_jobs.INGEST_POLICY_FEED_SQL),
    "class_counts_stream": (feed_streams.class_counts_stream, feed_streams.CLASS_COUNTS_STREAM_SQL),
    "feed_quality_stream": (feed_streams.feed_quality_stream, feed_streams.FEED_QUALITY_STREAM_SQL),
    "feed_lines_by_day_stream": (feed_streams.feed_lines_by_day_stream, feed_streams.FEED_LINES_BY_DAY_STREAM_SQL),
    "upsert_policy_master_stream": (feed_streams.upsert_policy_master_stream, feed_jobs.UPSERT_POLICY_MASTER_SQL),
    "rmse_by_split_stream": (score_streams.rmse_by_split_stream, log_jobs.RMSE_BY_SPLIT_SQL),
}

TABLES = ("policy_years", "policy_feed", "feed_files", "book_feed", "book_files", "tuning_log", "score_log")


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _order(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_order)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = _rows(df.collect())
    res = duck.execute(sql)
    want = _rows(res.fetchall())
    assert [d[0] for d in res.description] == df.columns
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)
