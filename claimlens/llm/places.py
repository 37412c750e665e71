"""Where a row is stored: an identity for rows whose keys may be null or repeated."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.runtime import cut_lineage, job_dir

PLACE = "row_place"


def placed(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``row_place`` that stays the same however often they are read.

    For rows read from files it is the file and the row's number in it.  Other rows are checkpointed
    first and numbered as stored.  A column of that name is replaced.
    """
    rows = rows.drop(PLACE)
    try:
        return rows.select("*", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias(PLACE))
    except AnalysisException:
        stored = cut_lineage(rows)
        return stored.select("*", F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("row")).alias(PLACE))


def stored(rows: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``rows`` stored in a new folder of the cluster's shared one and read back, so they are made once; and the folder."""
    path = job_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path), path


def written(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` as :func:`stored`, for tables that are kept."""
    return stored(rows, job)[0]


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`stored` made in this run, once nothing reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
