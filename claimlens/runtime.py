"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh private folder, so nothing ever lands on one executor's disk of
a real cluster.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local-mode session gets a new temporary folder; any
    other master must name one.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="claimlens-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's tables under the shared folder.

    The same ``job`` and ``run`` always give the same folder, so a re-run
    overwrites its earlier output; without ``run`` a fresh folder is made.
    """
    return f"{shared_dir(spark)}/claimlens/{job}/{run or uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared folder and return the stored copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame) -> DataFrame:
    """Persist a deterministic intermediate that several actions reuse.

    Lost blocks are recomputed from lineage, which is safe because every
    intermediate kept this way is a pure function of its inputs.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# Rows that one task is given at most, so that what a task holds in memory does not grow with the table.
ROWS_PER_PARTITION = 500_000


def partitions_for(df: DataFrame, at_least: int) -> int:
    """How many partitions ``df`` needs to hold at most ``ROWS_PER_PARTITION`` rows in each."""
    return max(at_least, math.ceil(df.count() / ROWS_PER_PARTITION))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` over every core, and over more partitions when it has many rows.

    A table read from one small file arrives as a single partition, and a
    table cached from it keeps that, so every pass of an iterative fit would
    run as one task.  A large table can arrive in few large partitions, and
    an aggregate or sort over one of them would take memory in proportion to
    the table.  Inputs already split finely enough are returned unchanged,
    without a shuffle.  A following aggregate on the same keys reuses this
    partitioning instead of shuffling again.
    """
    wanted = partitions_for(df, df.sparkSession.sparkContext.defaultParallelism)
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted, *keys)


# A shuffle into this many partitions writes each row out at once; one into more first gathers all rows of a task in
# memory to sort them (``spark.shuffle.sort.bypassMergeThreshold``).
UNSORTED_PARTITIONS = 200


def _partitions_to_aggregate(spark: SparkSession, wanted: int) -> int:
    return max(min(wanted, max(UNSORTED_PARTITIONS, wanted // 4)), spark.sparkContext.defaultParallelism)


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """:func:`spread` for an input that is aggregated on ``keys`` next.

    The aggregate's own shuffle has as many partitions as the session sets,
    however many rows there are.  A table too large for that number is
    partitioned on ``keys`` here, even if it arrives finely split, and the
    aggregate then needs no shuffle of its own.  Partitions hold up to four
    times ``ROWS_PER_PARTITION`` where that avoids a sorting shuffle.
    """
    spark = df.sparkSession
    wanted = _partitions_to_aggregate(spark, partitions_for(df, 1))
    if wanted <= int(spark.conf.get("spark.sql.shuffle.partitions")) and df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted, *keys)


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Partition ``df``, which has up to ``rows`` rows, on ``keys`` if the session's number of partitions is too small for it.

    For a derived table, which would have to be computed to be counted.
    """
    wanted = _partitions_to_aggregate(df.sparkSession, math.ceil(rows / ROWS_PER_PARTITION))
    return df if wanted <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df.repartition(wanted, *keys)
