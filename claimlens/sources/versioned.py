"""Tables that are replaced by writing a new version, never in place.

A merge reads version N, writes version N+1 into its own folder and writes a
``_committed`` marker last.  Readers take the newest committed version, so a
merge that dies half-way leaves version N in force, and re-running it
rewrites version N+1 from the same inputs.
"""

from __future__ import annotations

import re

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the newest committed version under ``root``; 0 when there is none."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return 0
    best = 0
    for status in fs.listStatus(path):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_committed")):
            best = max(best, int(m.group(1)))
    return best


def version_dir(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version}"


def read_version(spark: SparkSession, root: str, version: int, table: str) -> DataFrame:
    return spark.read.parquet(f"{version_dir(root, version)}/{table}")


def commit_version(
    spark: SparkSession, root: str, version: int, tables: dict[str, DataFrame | Callable[[], DataFrame]]
) -> None:
    """Write every table of ``version`` (overwriting a failed attempt), then its marker.

    A table given as a function is made after those before it are stored, so it can read them back.
    """
    base = version_dir(root, version)
    for name, df in tables.items():
        (df() if callable(df) else df).write.mode("overwrite").parquet(f"{base}/{name}")
    fs, _, jvm = _fs(spark, base)
    fs.create(jvm.org.apache.hadoop.fs.Path(base, "_committed"), True).close()
