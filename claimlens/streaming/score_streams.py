"""Streaming evaluation of scoring logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.streaming.common import overwrite_result, read_score_stream, run_available, source_glob, stream_dir


def rmse_by_split_stream(
    spark: SparkSession, base_dir: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """RMSE per run, model and split, kept current as scored rows arrive.

    The stream keeps (n, sum of squared errors) per group in its state; RMSE
    is derived from the totals, so batch sizes and arrival order do not
    matter, and the checkpoint makes restarts neither lose nor repeat rows.
    """
    src = source or source_glob(base_dir, "score_log")
    root = stream_dir(spark, "rmse_by_split_stream", src)
    err = F.col("label") - F.col("prediction")
    sums = (
        read_score_stream(spark, src, max_files)
        .filter(F.col("model").isin(preset.REGRESSION_MODELS) & F.col("prediction").isNotNull())
        .groupBy("run_id", "model", "split")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"))
    )
    run_available(sums, root, overwrite_result(f"{root}/result"), "complete")
    from pyspark.errors import AnalysisException

    try:
        totals = spark.read.parquet(f"{root}/result")
    except AnalysisException:
        totals = spark.createDataFrame([], "run_id bigint, model string, split string, n bigint, sse double")
    return totals.select("run_id", "model", "split", "n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))
