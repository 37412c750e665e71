"""Reading CSV extract files whose columns come in any order.

Every file is read by its own header, so files that list their columns differently come back as one
table.  The headers are gathered on the executors, one short row a file, and joined to the lines; no
file is opened on the driver and none is read whole by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.runtime import job_dir
from claimlens.sources.sinks import write_and_read_back
from claimlens.sources.tables import FEED_COLUMNS

FILE_NAME = "file_name"
_PATH = "_extract_path"
# Quotes inside quoted text are doubled; a backslash is a character like any other.
_QUOTING = {"quote": '"', "escape": '"'}


class MissingColumnError(ValueError):
    """An extract's header lacks a column that every extract must have."""


def _strings(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _headers(lines: DataFrame) -> DataFrame:
    """The first line of each file that is not blank."""
    first = lines.where((F.col("_metadata.file_block_start") == 0) & F.col("value").rlike(r"[^\x00-\x20]"))
    return (
        first.select(F.col("_metadata.file_path").alias(_PATH), "value", F.monotonically_increasing_id().alias("_at"))
        .groupBy(_PATH)
        .agg(F.min_by("value", "_at").alias("header"))
    )


def csv_scan(spark: SparkSession, path: str, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """``file_name`` and ``columns`` of every data line under ``path``, each found by its header name.

    All fields are strings, exactly as written; empty ones are NULL.  An extract is a CSV file, or a
    folder ``file_name=<extract>`` of CSV files that each start with the header.  Further columns are
    left out and files without any line add nothing.  A header that lacks one of ``columns`` raises
    :class:`MissingColumnError` before any row is returned.
    """
    folder = [FILE_NAME] if FILE_NAME in spark.read.text(path).columns else []
    lines = spark.read.schema(_strings(["value", *folder])).text(path)
    headers = write_and_read_back(_headers(lines), job_dir(spark, "extract_headers"))
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or len(columns)
    fields = [f"_field{i}" for i in range(width)]

    names = F.from_csv("header", _strings(fields).simpleString()[len("struct<") : -1].replace(":", " "), _QUOTING)
    headers = headers.select(_PATH, names.alias("n")).select(_PATH, F.array("n.*").alias("n"))
    headers = headers.select(_PATH, *[F.array_position("n", c).alias(f"_at_{i}") for i, c in enumerate(columns)])
    lacking = headers.agg(*[F.min(F.when(F.col(f"_at_{i}") == 0, F.col(_PATH))) for i in range(len(columns))]).first()
    for name, file in zip(columns, lacking, strict=True):
        if file is not None:
            raise MissingColumnError(f"the header of {file} has no column {name}")

    rows = spark.read.options(header=True, enforceSchema=True, **_QUOTING).schema(_strings([*fields, *folder])).csv(path)
    rows = rows.select(
        F.col("_metadata.file_path").alias(_PATH),
        F.col(FILE_NAME if folder else "_metadata.file_name").alias(FILE_NAME),
        F.array(*fields).alias("_fields"),
    )
    found = [F.nullif(F.element_at("_fields", F.col(f"_at_{i}").cast("int")), F.lit("")).alias(c) for i, c in enumerate(columns)]
    return rows.join(headers, _PATH).select(FILE_NAME, *found)
