"""How far predictions and policy features have moved since an earlier month or the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.functions import utc_month
from claimlens.operators.distributions import largest_gap, share_distance


def score_drift_by_month(score_log: DataFrame, tuning_log: DataFrame) -> DataFrame:
    """Per model and month: test rows, mean label and prediction, their bias, and the shift of predictions.

    A run counts for the UTC month in which it last logged a measurement; runs without any are left
    out, and so are NULL predictions.  Exact repeats count once.  ``shift`` is the largest gap between
    the predictions of the month and of the model's previous month, however long ago.
    """
    months = tuning_log.groupBy("run_id").agg(utc_month(F.max("logged_at")).alias("month"))
    scored = score_log.where((F.col("split") == "test") & F.col("prediction").isNotNull()).distinct().join(months, "run_id")
    by_month = scored.groupBy("model", "month").agg(
        F.count_distinct("run_id").alias("runs"), F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("mean_label"), F.avg("prediction").alias("mean_prediction"),
    )
    # Each month's predictions meet those of the month before and those of the month after.
    pairs = by_month.select("model", "month", F.lead("month").over(Window.partitionBy("model").orderBy("month")).alias("next"))
    pairs = pairs.select("model", "month", F.explode(F.array(F.struct(F.col("month").alias("of"), F.lit(True).alias("later")),
                                                             F.struct(F.col("next").alias("of"), F.lit(False).alias("later")))).alias("p"))
    pairs = pairs.select("model", "month", "p.*").where("of IS NOT NULL")
    counts = scored.groupBy("model", "month", "prediction").agg(F.count(F.lit(1)).alias("rows")).join(pairs, ["model", "month"])
    later, earlier = F.when(F.col("later"), F.col("rows")).otherwise(0), F.when(F.col("later"), 0).otherwise(F.col("rows"))
    shift = largest_gap(counts, ["model", "of"], "prediction", later, earlier)
    return by_month.join(shift.select("model", F.col("of").alias("month"), F.col("gap").alias("shift")), ["model", "month"]).select(
        "model", "month", "runs", "n", "mean_label", "mean_prediction",
        (F.col("mean_prediction") - F.col("mean_label")).alias("bias"), "shift",
    )


def feature_drift(training: DataFrame, book: DataFrame) -> DataFrame:
    """Per feature: values on either side, the share missing in the book, and how far it has drifted.

    ``drift`` goes from 0 (same distribution) to 1 (nothing in common): the largest gap for numeric
    features, half the summed differences of shares for categories, whose levels compare exactly.
    """
    entries = [F.struct(F.lit(c).alias("feature_name"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("level"))
               for c in preset.NUMERIC_FEATURES]
    entries += [F.struct(F.lit(c).alias("feature_name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("level"))
                for c in preset.CATEGORICAL_FEATURES]
    old, new = (side.select(F.explode(F.array(*entries)).alias("e"), F.lit(is_new).alias("new")) for side, is_new in ((training, 0), (book, 1)))
    values = old.union(new).select("e.*", "new").groupBy("feature_name", "number", "level").agg(
        F.sum(1 - F.col("new")).alias("old"), F.sum("new").alias("new")
    )
    numbers, levels = values.where("number IS NOT NULL"), values.where("level IS NOT NULL")
    drift = largest_gap(numbers, ["feature_name"], "number", F.col("old"), F.col("new")).union(
        share_distance(levels, ["feature_name"], "level", F.col("old"), F.col("new"))
    )
    known = F.col("number").isNotNull() | F.col("level").isNotNull()
    sizes = values.groupBy("feature_name").agg(
        F.sum(F.when(known, F.col("old")).otherwise(0)).alias("training_rows"),
        F.sum(F.when(known, F.col("new")).otherwise(0)).alias("book_rows"),
        F.sum("new").alias("policies"),
    )
    missing = 1 - F.col("book_rows") / F.nullif(F.col("policies"), F.lit(0))
    return sizes.join(drift, "feature_name", "left").select(
        "feature_name", "training_rows", "book_rows", missing.alias("book_missing"), F.col("gap").alias("drift")
    )
