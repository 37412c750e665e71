"""Analytics over the logs that tuning and scoring runs leave behind.

``score_log`` holds one row per scored policy in a run; ``tuning_log`` one
row per (run, model, penalty, split) measurement.  Both are dirty: exact
repeats, missing measurements, NULL predictions.  Each report states how it
treats them.  Everything is a grouped aggregate; joins to the policy table
pre-aggregate the log per policy first, so a policy scored very many times
cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.functions import utc_month
from claimlens.functions.targets import DEFAULT_FLOOR as CLAIM_FLOOR
from claimlens.operators.metrics import confusion
from claimlens.operators.ranking import rank_within_groups
from claimlens.operators.resample import poisson_one
from claimlens.operators.tuning import choose_best, curve

# Each logged model's target, in the order reports list them.
TARGET_OF_MODEL = preset.MODEL_TARGET


def _scored(score_log: DataFrame, models: Sequence[str]) -> DataFrame:
    return score_log.filter(F.col("model").isin(list(models)) & F.col("prediction").isNotNull())


def rmse_by_split(score_log: DataFrame) -> DataFrame:
    """(run_id, model, split, n, rmse) of regression runs; repeats count each time."""
    rows = _scored(score_log, preset.REGRESSION_MODELS)
    err = F.col("label") - F.col("prediction")
    return rows.groupBy("run_id", "model", "split").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def accuracy_by_split(score_log: DataFrame) -> DataFrame:
    """(run_id, model, split, n, accuracy) of classifier runs."""
    rows = _scored(score_log, preset.CLASSIFIER_MODELS)
    return rows.groupBy("run_id", "model", "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")
    )


def confusion_counts(score_log: DataFrame) -> DataFrame:
    """tp, fp, tn, fn and predicted-positive rate per classifier run and split."""
    rows = score_log.filter(F.col("model").isin(preset.CLASSIFIER_MODELS))
    return confusion(rows, "label", "prediction", ["run_id", "model", "split"])


def _per_policy(rows: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Collapse log rows to one row per (policy_id, keys) before any join."""
    return rows.groupBy("policy_id", *keys).agg(*aggs)


def rmse_by_segment(score_log: DataFrame, policies: DataFrame, segment: str = "region_code") -> DataFrame:
    """Regression error per model, split and policy segment, runs pooled.

    Log rows are first reduced to (policy, model, split) sums, so the join
    with the policy table moves one row per policy, not one per scoring.
    """
    err = F.col("label") - F.col("prediction")
    per_policy = _per_policy(
        _scored(score_log, preset.REGRESSION_MODELS),
        ["model", "split"],
        [F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse")],
    )
    joined = per_policy.join(policies.select("policy_id", segment), "policy_id", "inner")
    seg = joined.groupBy("model", "split", segment).agg(
        F.sum("n").alias("n"), F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse")
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("model", "split"))
    return seg.withColumn("share_of_model_rows", share)


def actual_vs_expected_by_level(
    score_log: DataFrame, policies: DataFrame, columns: Sequence[str] = preset.CATEGORICAL_FEATURES
) -> DataFrame:
    """Observed against predicted claims per split and categorical level (Poisson runs)."""
    per_policy = _per_policy(
        _scored(score_log, ["poisson"]),
        ["split"],
        [F.count(F.lit(1)).alias("n"), F.sum("prediction").alias("expected")],
    )
    joined = per_policy.join(policies.select("policy_id", preset.CLAIM_COUNT, *columns), "policy_id", "inner")
    levels = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns])
    ).alias("p")
    stacked = joined.select("split", "n", "expected", (F.col("n") * F.col(preset.CLAIM_COUNT)).alias("actual"), levels)
    out = stacked.groupBy("split", "p.column_name", "p.level").agg(
        F.sum("n").alias("n"), F.sum("actual").alias("actual"), F.sum("expected").alias("expected")
    )
    return out.withColumn("ae_ratio", F.when(F.col("expected") != 0, F.col("actual") / F.col("expected")))


def prediction_decile_lift(score_log: DataFrame, deciles: int = 10) -> DataFrame:
    """Per Poisson run, test policies ranked by prediction into equal bands.

    Exact repeats count once.  Rank r of n goes to band floor(deciles·(r-1)/n)+1,
    so bands differ in size by at most one.  Ranks come from a distributed
    sort, so a run with very many rows is not sorted in one task.
    """
    rows = (
        score_log.filter(
            (F.col("model") == "poisson") & (F.col("split") == "test") & F.col("prediction").isNotNull()
        )
        .select("run_id", "model", "policy_id", "split", "label", "prediction")
        .distinct()
    )
    ranked = rank_within_groups(rows, ["run_id"], ["prediction", "policy_id", "label"])
    band = (F.floor(F.lit(deciles) * (F.col("rank") - 1) / F.col("group_rows")) + 1).cast("int")
    return ranked.withColumn("decile", band).groupBy("run_id", "decile").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("label").alias("mean_label"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
    )


def logged_claims(label: str) -> Column:
    """The claim count behind a logged Poisson label: no claim is logged as the floor."""
    return F.when(F.col(label) == CLAIM_FLOOR, F.lit(0.0)).otherwise(F.col(label))


def _lorenz_area(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per run, n, claims and the area under the ordered Lorenz curve.

    Rows are sorted by ``order`` (its first column is the score); rows tied
    on the score form one step of the curve, so tie order never matters.
    With tie groups g holding n_g rows and L_g claims, R_g rows at or below
    the group's score, N rows and L claims in all, the area is
    (sum L_g (N - R_g) + sum n_g L_g / 2) / (N L).  R_g is the largest rank
    in the group, so no running sum over a whole run is needed.
    """
    score = order[0]
    ranked = rank_within_groups(rows, ["run_id"], list(order), "rank", "run_rows")
    steps = ranked.groupBy("run_id", score).agg(
        F.count(F.lit(1)).alias("n_g"),
        F.sum("label").alias("l_g"),
        F.max("rank").alias("r_g"),
        F.first("run_rows").alias("run_rows"),
    )
    return steps.groupBy("run_id").agg(
        F.sum("n_g").alias("n"),
        F.sum("l_g").alias("claims"),
        F.try_divide(
            F.sum(F.col("l_g") * (F.col("run_rows") - F.col("r_g"))) + F.sum(F.col("n_g") * F.col("l_g")) / 2,
            F.sum("n_g") * F.sum("l_g"),
        ).alias("area"),
    )


def gini_by_run(score_log: DataFrame) -> DataFrame:
    """Gini index of each Poisson run's test predictions, raw and normalised.

    Policies are ordered by predicted claims, lowest first; the ordered
    Lorenz curve plots the share of policies against the share of claims
    they hold, and the Gini index is 1 - 2 x the area under it: 0 for a
    ranking no better than chance, larger when low predictions hold few
    claims.  ``perfect_gini`` orders by the claims themselves, the best any
    model could do, and ``normalized_gini`` is the ratio.  Exact repeats
    count once, as in the decile lift; runs without claims get NULL.
    """
    rows = (
        score_log.filter(
            (F.col("model") == "poisson") & (F.col("split") == "test") & F.col("prediction").isNotNull()
        )
        .select("run_id", "model", "policy_id", "split", logged_claims("label").alias("label"), "prediction")
        .distinct()
    )
    model = _lorenz_area(rows, ["prediction", "policy_id", "label"])
    perfect = _lorenz_area(rows, ["label", "policy_id", "prediction"]).select(
        "run_id", F.col("area").alias("perfect_area")
    )
    gini = F.lit(1.0) - F.lit(2.0) * F.col("area")
    best = F.lit(1.0) - F.lit(2.0) * F.col("perfect_area")
    return model.join(perfect, "run_id").select(
        "run_id",
        F.lit("poisson").alias("model"),
        "n",
        "claims",
        gini.alias("gini"),
        best.alias("perfect_gini"),
        F.when(best != 0, gini / best).alias("normalized_gini"),
    )


def residual_quantiles(
    score_log: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of abs(label - prediction) per regression model and split.

    ``percentile_approx`` merges per-partition sketches, with rank error at
    most n / ``accuracy``.
    """
    rows = _scored(score_log, preset.REGRESSION_MODELS)
    e = F.abs(F.col("label") - F.col("prediction"))
    q = rows.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(e, list(probabilities), accuracy).alias("qs"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select(
        "model", "split", "n", F.explode(F.arrays_zip(ps.alias("p"), F.col("qs").alias("value"))).alias("z")
    ).select("model", "split", "z.p", "n", "z.value")


def approx_distinct_policies(score_log: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct policies per run and model, plus exact row counts.

    One pass keeps a HyperLogLog sketch of ``2**log_size`` counters per group;
    small counts come out exact.
    """
    return score_log.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("policy_id", log_size)), F.lit(0)).cast("double").alias("approx_policies"),
    )


def model_ranking_by_target(score_log: DataFrame) -> DataFrame:
    """Per run, rank models that share a target by test score; ties share a rank."""
    rows = score_log.filter((F.col("split") == "test") & F.col("prediction").isNotNull())
    target = _lookup(F.col("model"), TARGET_OF_MODEL)
    metric = _lookup(F.col("model"), preset.MODEL_METRIC)
    err = F.col("label") - F.col("prediction")
    scored = (
        rows.withColumn("target", target)
        .withColumn("metric", metric)
        .filter(F.col("target").isNotNull())
        .groupBy("run_id", "target", "model", "metric")
        .agg(
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        )
    )
    value = F.when(F.col("metric") == "rmse", F.col("rmse")).otherwise(F.col("accuracy"))
    loss = F.when(F.col("metric") == "rmse", F.col("value")).otherwise(-F.col("value"))
    w = Window.partitionBy("run_id", "target").orderBy(loss)
    return (
        scored.withColumn("value", value)
        .withColumn("rank", F.rank().over(w).cast("int"))
        .select("run_id", "target", "model", "metric", "value", "rank")
    )


def bootstrap_test_rmse(
    score_log: DataFrame, replicates: int = 200, seed: int = preset.SEED, level: float = 0.95
) -> DataFrame:
    """Percentile bootstrap interval for each regression run's test RMSE.

    A Poisson bootstrap: every test row enters replicate b with a seeded
    Poisson(1) weight, so each replicate is a weighted aggregate and no row
    is ever copied or collected.  The per-row draws are exploded inside one
    stage and combined map-side, so only (run, model, replicate) partial sums
    cross the shuffle.  Exact repeats share their draws.
    """
    rows = _scored(score_log, preset.REGRESSION_MODELS).filter(F.col("split") == "test")
    err = F.col("label") - F.col("prediction")
    b = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b")
    draws = rows.select("run_id", "model", "policy_id", (err * err).alias("se"), "label", "prediction", b)
    u = F.pmod(
        F.xxhash64(F.lit(seed), F.col("b"), F.col("run_id"), F.col("model"), F.col("policy_id"), F.col("label"), F.col("prediction")),
        F.lit(1 << 53),
    ) / F.lit(float(1 << 53))
    weight = poisson_one(u)
    per_rep = draws.withColumn("w", weight).groupBy("run_id", "model", "b").agg(
        F.sum(F.col("w") * F.col("se")).alias("sse"), F.sum("w").alias("n")
    )
    rep_rmse = per_rep.filter(F.col("n") > 0).withColumn("rmse", F.sqrt(F.col("sse") / F.col("n")))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    ci = rep_rmse.groupBy("run_id", "model").agg(
        F.percentile("rmse", lo).alias("ci_low"), F.percentile("rmse", hi).alias("ci_high"),
        F.count(F.lit(1)).cast("int").alias("replicates"),
    )
    point = rows.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")
    )
    return point.join(ci, ["run_id", "model"], "left").withColumn("level", F.lit(level))


def _lookup(c: Column, mapping: dict) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr


# Tuning-log reports.


def best_param(tuning_log: DataFrame) -> DataFrame:
    """Per run and model, the best validation penalty; ties to the earliest grid entry."""
    return choose_best(tuning_log, ["run_id", "model"])


def best_param_stability(tuning_log: DataFrame) -> DataFrame:
    """How often each penalty wins, per model, across runs."""
    winners = best_param(tuning_log)
    wins = winners.groupBy("model", "grid_pos").agg(F.count(F.lit(1)).alias("runs"), F.max("reg_param").alias("reg_param"))
    share = F.col("runs") / F.sum("runs").over(Window.partitionBy("model"))
    return wins.withColumn("share", share).select("model", "grid_pos", "reg_param", "runs", "share")


def validation_curve(tuning_log: DataFrame) -> DataFrame:
    """Fit and validation score against penalty per run, model and grid position."""
    return curve(tuning_log, ["run_id", "model"]).select(
        "run_id", "model", "grid_pos", "reg_param", "metric", "fit_value", "validation_value", "gap"
    )


def tuning_completeness(tuning_log: DataFrame, grid_size: int = len(preset.GRID), splits: int = 2) -> DataFrame:
    """Missing, failed and repeated measurements per run and model."""
    pair = F.struct("grid_pos", "split")
    expected = grid_size * splits
    out = tuning_log.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(pair).cast("int").alias("present"),
        F.count_distinct(F.when(F.col("value").isNull(), pair)).cast("int").alias("failed"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )
    return out.select(
        "run_id", "model", "rows", "present",
        (F.lit(expected) - F.col("present")).cast("int").alias("missing"),
        "failed",
        (F.col("rows") - F.col("present")).alias("repeated"),
        ((F.lit(expected) - F.col("present") == 0) & (F.col("failed") == 0)).alias("complete"),
        "first_logged_at", "last_logged_at",
    )


def tuning_metric_trend(tuning_log: DataFrame) -> DataFrame:
    """Validation scores per UTC month, model and penalty; exact repeats count once."""
    rows = tuning_log.filter((F.col("split") == "validation") & F.col("value").isNotNull()).distinct()
    return rows.withColumn("month", utc_month("logged_at")).groupBy("month", "model", "reg_param").agg(
        F.max("metric").alias("metric"),
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def poisson_deviance_by_split(score_log: DataFrame) -> DataFrame:
    """Mean Poisson deviance of each logged Poisson run per split, and the share explained.

    Unit deviance: 2·(y·ln(y/μ) - (y - μ)), with y·ln(y/μ) = 0 when y = 0.
    Rows need a positive prediction and a non-negative label.  The null
    model predicts the group's mean label ȳ; its deviance needs only Σy·ln y,
    Σy and n (as Σy = n·ȳ), so both come from one aggregate pass.
    """
    y, mu = logged_claims("label"), F.col("prediction")
    rows = _scored(score_log, ["poisson"]).filter((mu > 0) & (y >= 0))
    ylny = F.when(y > 0, y * F.log(y)).otherwise(F.lit(0.0))
    ylog_ratio = F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0))
    agg = rows.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.lit(2.0) * (ylog_ratio - (y - mu))).alias("deviance"),
        F.sum(ylny).alias("sum_ylny"),
        F.sum(y).alias("sum_y"),
    )
    ybar = F.col("sum_y") / F.col("n")
    null_dev = F.lit(2.0) * (F.col("sum_ylny") - F.when(ybar > 0, F.col("sum_y") * F.log(ybar)).otherwise(F.lit(0.0)))
    return agg.select(
        "run_id", "split", "n",
        (F.col("deviance") / F.col("n")).alias("mean_deviance"),
        (null_dev / F.col("n")).alias("null_mean_deviance"),
        F.when(null_dev > 0, F.lit(1.0) - F.col("deviance") / null_dev).alias("deviance_explained"),
    )
