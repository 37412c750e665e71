"""Table locations and raw extract schemas.

Every table lives as ``<base_dir>/<name>.parquet``.  Raw extract lines keep
all twelve CSV fields as strings; typing happens later by column name, so the
column order inside a file never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve CSV fields of a claim-frequency extract, in the documented order.
FEED_COLUMNS = [
    "IDpol", "ClaimNb", "Exposure", "Area", "VehPower", "VehAge",
    "DrivAge", "BonusMalus", "VehBrand", "VehGas", "Density", "Region",
]
# Fields that must hold numbers, in the order errors are reported.
FEED_NUMERIC_COLUMNS = [
    "IDpol", "ClaimNb", "Exposure", "VehPower", "VehAge", "DrivAge", "BonusMalus", "Density",
]
FEED_TEXT_COLUMNS = ["Area", "VehBrand", "VehGas", "Region"]

# Raw extract lines as landed: every CSV field a nullable string, plus provenance.
FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS]
    + [T.StructField("file_name", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
