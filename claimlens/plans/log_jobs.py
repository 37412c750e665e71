"""Jobs over the tuning and scoring run logs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import drift, logs
from claimlens.operators.tuning import choose_best
from claimlens.runtime import job_dir
from claimlens.sources import read_table, write_and_read_back, write_results

# Reference SQL (tables as views under their names) stating what each report
# returns; the tests compare the Spark jobs with it.

RMSE_BY_SPLIT_SQL = """
SELECT run_id, model, split, count(*) AS n,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse
FROM score_log
WHERE model IN ('poisson', 'linear_l1', 'linear_l2') AND prediction IS NOT NULL
GROUP BY run_id, model, split
"""

POISSON_DEVIANCE_BY_SPLIT_SQL = """
WITH r AS (
  SELECT run_id, split, count(*) AS n,
         sum(2.0 * (CASE WHEN label > 0 THEN label * ln(label / prediction) ELSE 0.0 END
                    - (label - prediction))) AS deviance,
         sum(CASE WHEN label > 0 THEN label * ln(label) ELSE 0.0 END) AS sum_ylny,
         sum(label) AS sum_y
  FROM (SELECT run_id, split, prediction, CASE WHEN label = 0.001 THEN 0.0 ELSE label END AS label
        FROM score_log WHERE model = 'poisson' AND prediction > 0)
  WHERE label >= 0
  GROUP BY run_id, split),
d AS (
  SELECT *, 2.0 * (sum_ylny - CASE WHEN sum_y / n > 0 THEN sum_y * ln(sum_y / n) ELSE 0.0 END) AS null_dev
  FROM r)
SELECT run_id, split, n, deviance / n AS mean_deviance, null_dev / n AS null_mean_deviance,
       CASE WHEN null_dev > 0 THEN 1.0 - deviance / null_dev END AS deviance_explained
FROM d
"""

ACCURACY_BY_SPLIT_SQL = """
SELECT run_id, model, split, count(*) AS n,
       avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM score_log
WHERE model IN ('logistic_l1', 'logistic_l2') AND prediction IS NOT NULL
GROUP BY run_id, model, split
"""

CONFUSION_COUNTS_SQL = """
SELECT run_id, model, split,
       count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
       count(*) FILTER (WHERE label <> 1.0 AND prediction = 1.0) AS fp,
       count(*) FILTER (WHERE label <> 1.0 AND prediction <> 1.0) AS tn,
       count(*) FILTER (WHERE label = 1.0 AND prediction <> 1.0) AS fn,
       (count(*) FILTER (WHERE prediction = 1.0))::DOUBLE / count(*) AS predicted_positive_rate
FROM score_log
WHERE model IN ('logistic_l1', 'logistic_l2') AND prediction IS NOT NULL
GROUP BY run_id, model, split
"""

RMSE_BY_SEGMENT_SQL = """
SELECT s.model, s.split, p.region_code, count(*) AS n,
       sqrt(avg((s.label - s.prediction) * (s.label - s.prediction))) AS rmse,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY s.model, s.split) AS share_of_model_rows
FROM score_log s JOIN policy_years p USING (policy_id)
WHERE s.model IN ('poisson', 'linear_l1', 'linear_l2') AND s.prediction IS NOT NULL
GROUP BY s.model, s.split, p.region_code
"""

ACTUAL_VS_EXPECTED_BY_LEVEL_SQL = "\nUNION ALL\n".join(
    f"""
SELECT s.split, '{c}' AS column_name, p.{c} AS level, count(*) AS n,
       sum(p.claim_nb) AS actual, sum(s.prediction) AS expected,
       CASE WHEN sum(s.prediction) <> 0 THEN sum(p.claim_nb) / sum(s.prediction) END AS ae_ratio
FROM score_log s JOIN policy_years p USING (policy_id)
WHERE s.model = 'poisson' AND s.prediction IS NOT NULL
GROUP BY s.split, p.{c}"""
    for c in ("area", "veh_brand", "veh_gas", "region_code")
)

PREDICTION_DECILE_LIFT_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM score_log
  WHERE model = 'poisson' AND split = 'test' AND prediction IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY prediction, policy_id, label) AS r,
         count(*) OVER (PARTITION BY run_id) AS run_rows
  FROM rows)
SELECT run_id, (floor(10 * (r - 1) / run_rows) + 1)::INT AS decile, count(*) AS n,
       avg(prediction) AS mean_prediction, avg(label) AS mean_label,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction
FROM ranked
GROUP BY run_id, decile
"""

GINI_BY_RUN_SQL = """
WITH rows AS (
  SELECT DISTINCT run_id, policy_id, CASE WHEN label = 0.001 THEN 0.0 ELSE label END AS label, prediction FROM score_log
  WHERE model = 'poisson' AND split = 'test' AND prediction IS NOT NULL),
by_pred AS (
  SELECT run_id, prediction AS s, count(*) AS n_g, sum(label) AS l_g FROM rows GROUP BY run_id, prediction),
by_label AS (
  SELECT run_id, label AS s, count(*) AS n_g, sum(label) AS l_g FROM rows GROUP BY run_id, label),
curve AS (
  SELECT 'model' AS kind, run_id, n_g, l_g,
         sum(n_g) OVER (PARTITION BY run_id ORDER BY s ROWS UNBOUNDED PRECEDING) AS r_g,
         sum(n_g) OVER (PARTITION BY run_id) AS run_rows
  FROM by_pred
  UNION ALL
  SELECT 'perfect', run_id, n_g, l_g,
         sum(n_g) OVER (PARTITION BY run_id ORDER BY s ROWS UNBOUNDED PRECEDING),
         sum(n_g) OVER (PARTITION BY run_id)
  FROM by_label),
area AS (
  SELECT kind, run_id, sum(n_g) AS n, sum(l_g) AS claims,
         (sum(l_g * (run_rows - r_g)) + sum(n_g * l_g) / 2) / nullif(sum(n_g) * sum(l_g), 0) AS a
  FROM curve GROUP BY kind, run_id)
SELECT m.run_id, 'poisson' AS model, m.n, m.claims, 1 - 2 * m.a AS gini, 1 - 2 * p.a AS perfect_gini,
       CASE WHEN 1 - 2 * p.a <> 0 THEN (1 - 2 * m.a) / (1 - 2 * p.a) END AS normalized_gini
FROM area m JOIN area p ON m.run_id = p.run_id AND m.kind = 'model' AND p.kind = 'perfect'
"""

MODEL_RANKING_BY_TARGET_SQL = """
WITH scored AS (
  SELECT run_id, model,
         CASE WHEN model = 'poisson' THEN 'claim_nb_floored'
              WHEN model IN ('linear_l1', 'linear_l2') THEN 'log_claim_nb'
              ELSE 'has_claim' END AS target,
         CASE WHEN model LIKE 'logistic%' THEN 'accuracy' ELSE 'rmse' END AS metric,
         CASE WHEN model LIKE 'logistic%'
              THEN avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END)::DOUBLE
              ELSE sqrt(avg((label - prediction) * (label - prediction))) END AS value
  FROM score_log
  WHERE split = 'test' AND prediction IS NOT NULL
    AND model IN ('poisson', 'linear_l1', 'linear_l2', 'logistic_l1', 'logistic_l2')
  GROUP BY run_id, model)
SELECT run_id, target, model, metric, value,
       rank() OVER (PARTITION BY run_id, target
                    ORDER BY CASE WHEN metric = 'rmse' THEN value ELSE -value END)::INT AS rank
FROM scored
"""

BEST_PARAM_SQL = """
SELECT run_id, model, grid_pos, reg_param, metric, value
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY run_id, model
           ORDER BY CASE WHEN metric = 'accuracy' THEN -value ELSE value END, grid_pos) AS r
  FROM tuning_log
  WHERE split = 'validation' AND value IS NOT NULL)
WHERE r = 1
"""

BEST_PARAM_STABILITY_SQL = """
WITH winners AS (""" + BEST_PARAM_SQL + """)
SELECT model, grid_pos, max(reg_param) AS reg_param, count(*) AS runs,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY model) AS share
FROM winners
GROUP BY model, grid_pos
"""

VALIDATION_CURVE_SQL = """
SELECT run_id, model, grid_pos, max(reg_param) AS reg_param, max(metric) AS metric,
       max(value) FILTER (WHERE split = 'fit') AS fit_value,
       max(value) FILTER (WHERE split = 'validation') AS validation_value,
       max(value) FILTER (WHERE split = 'validation') - max(value) FILTER (WHERE split = 'fit') AS gap
FROM tuning_log
GROUP BY run_id, model, grid_pos
"""

TUNING_COMPLETENESS_SQL = """
SELECT run_id, model, count(*) AS rows,
       count(DISTINCT (grid_pos, split))::INT AS present,
       (10 - count(DISTINCT (grid_pos, split)))::INT AS missing,
       count(DISTINCT (grid_pos, split)) FILTER (WHERE value IS NULL)::INT AS failed,
       count(*) - count(DISTINCT (grid_pos, split)) AS repeated,
       count(DISTINCT (grid_pos, split)) = 10
         AND count(DISTINCT (grid_pos, split)) FILTER (WHERE value IS NULL) = 0 AS complete,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM tuning_log
GROUP BY run_id, model
"""

TUNING_METRIC_TREND_SQL = """
SELECT date_trunc('month', timezone('UTC', logged_at))::DATE AS month, model, reg_param, max(metric) AS metric,
       count(DISTINCT run_id) AS runs, count(*) AS n, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT * FROM tuning_log WHERE split = 'validation' AND value IS NOT NULL)
GROUP BY 1, model, reg_param
"""


SCORE_DRIFT_BY_MONTH_SQL = """
WITH months AS (SELECT run_id, date_trunc('month', max(logged_at))::DATE AS month FROM tuning_log GROUP BY run_id),
scored AS (
  SELECT * FROM (SELECT DISTINCT * FROM score_log) JOIN months USING (run_id)
  WHERE split = 'test' AND prediction IS NOT NULL),
by_month AS (
  SELECT model, month, count(DISTINCT run_id) AS runs, count(*) AS n, avg(label) AS mean_label,
         avg(prediction) AS mean_prediction, lag(month) OVER (PARTITION BY model ORDER BY month) AS earlier
  FROM scored GROUP BY model, month),
points AS (
  SELECT b.model, b.month, s.prediction AS v, s.month = b.month AS later
  FROM by_month b JOIN scored s ON s.model = b.model AND s.month IN (b.month, b.earlier)
  WHERE b.earlier IS NOT NULL),
shares AS (
  SELECT model, month, count(*) FILTER (WHERE later) OVER upto / count(*) FILTER (WHERE later) OVER whole AS late,
         count(*) FILTER (WHERE NOT later) OVER upto / count(*) FILTER (WHERE NOT later) OVER whole AS early
  FROM points WINDOW whole AS (PARTITION BY model, month), upto AS (PARTITION BY model, month ORDER BY v)),
shifts AS (SELECT model, month, max(abs(late - early)) AS shift FROM shares GROUP BY model, month)
SELECT model, month, runs, n, mean_label, mean_prediction, mean_prediction - mean_label AS bias, shift
FROM by_month LEFT JOIN shifts USING (model, month)
"""


def _score_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_log")


def _tuning_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tuning_log")


def rmse_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of each logged regression run per model and split."""
    return logs.rmse_by_split(_score_log(spark, base_dir))


def poisson_deviance_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean Poisson deviance of each logged Poisson run per split, against the mean-only model."""
    return logs.poisson_deviance_by_split(_score_log(spark, base_dir))


def accuracy_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of each logged classifier run per model and split."""
    return logs.accuracy_by_split(_score_log(spark, base_dir))


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """True/false positives and negatives of each classifier run."""
    return logs.confusion_counts(_score_log(spark, base_dir)).select(
        "run_id", "model", "split", "tp", "fp", "tn", "fn", "predicted_positive_rate"
    )


def rmse_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression error by policy region across all logged runs."""
    return logs.rmse_by_segment(_score_log(spark, base_dir), read_table(spark, base_dir, "policy_years")).select(
        "model", "split", "region_code", "n", "rmse", "share_of_model_rows"
    )


def actual_vs_expected_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed against predicted claims per categorical level (Poisson runs)."""
    return logs.actual_vs_expected_by_level(
        _score_log(spark, base_dir), read_table(spark, base_dir, "policy_years")
    ).select("split", "column_name", "level", "n", "actual", "expected", "ae_ratio")


def prediction_decile_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean prediction against mean label in ten equal bands per Poisson run."""
    return logs.prediction_decile_lift(_score_log(spark, base_dir))


def gini_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gini index of each Poisson run's test ranking, and its share of the best possible."""
    return logs.gini_by_run(_score_log(spark, base_dir))


def residual_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of absolute errors per regression model and split."""
    return logs.residual_quantiles(_score_log(spark, base_dir))


def approx_distinct_policies_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct policies each run scored per model."""
    return logs.approx_distinct_policies(_score_log(spark, base_dir))


def model_ranking_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-score rank of models sharing a target, per run."""
    return logs.model_ranking_by_target(_score_log(spark, base_dir))


def bootstrap_test_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentile bootstrap interval of each regression run's test RMSE."""
    return logs.bootstrap_test_rmse(_score_log(spark, base_dir))


def best_param(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best validation penalty per tuning run and model."""
    return logs.best_param(_tuning_log(spark, base_dir))


def best_param_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each penalty wins across runs, per model."""
    return logs.best_param_stability(_tuning_log(spark, base_dir))


def validation_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and validation score against penalty per run and model."""
    return logs.validation_curve(_tuning_log(spark, base_dir))


def tuning_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, failed and repeated measurements per run and model."""
    return logs.tuning_completeness(_tuning_log(spark, base_dir))


def tuning_metric_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly validation scores per model and penalty."""
    return logs.tuning_metric_trend(_tuning_log(spark, base_dir)).select(
        "month", "model", "reg_param", "metric", "runs", "n", "mean_value", "min_value", "max_value"
    )


def score_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each model's test predictions shift from month to month or lose touch with the labels."""
    return drift.score_drift_by_month(_score_log(spark, base_dir), _tuning_log(spark, base_dir))


def export_tuning_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write validation curves and chosen penalties as Parquet folders; return the chosen table as stored.

    Both folders are overwritten, so a re-run leaves the same folders.
    """
    log = _tuning_log(spark, base_dir)
    out = out_dir or job_dir(spark, "tuning_summary", hashlib.md5(base_dir.rstrip("/").encode()).hexdigest()[:16])
    curves = logs.validation_curve(log).drop("gap")
    write_results(curves, f"{out}/curves")
    chosen = choose_best(log, ["run_id", "model"]).select("run_id", "model", "grid_pos", "reg_param", "metric", "value")
    return write_and_read_back(chosen, f"{out}/chosen")
