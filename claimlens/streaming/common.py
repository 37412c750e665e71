"""Shared pieces of the streaming jobs.

Streams read arriving Parquet files with an explicit schema.  Each job keeps
its checkpoint (offsets and state) in a folder under the shared work folder
that depends only on its source, so stopping and re-running a job resumes
where it stopped: no file is read twice and no state is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.runtime import job_dir
from claimlens.sources import FEED_SCHEMA

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("policy_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def source_glob(base_dir: str, table: str) -> str:
    """Files of ``table`` as they land: ``<base_dir>/<table>*.parquet``."""
    return f"{base_dir.rstrip('/')}/{table}*.parquet"


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """The job's stable folder for checkpoint and output, keyed by its source."""
    return job_dir(spark, job, hashlib.md5(source.encode()).hexdigest()[:16])


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract lines as a stream, all fields strings, columns by name."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_score_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCORE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state in RocksDB, unless the session names a provider.

    Deduplication state holds every line key ever seen; RocksDB keeps it on
    local disk with checkpointed snapshots instead of on the JVM heap.  Its
    files aren't preallocated, which would take megabytes for each of many
    small partitions.  A stream copies the session's settings when it starts,
    so the session gets its own back afterwards.
    """
    wanted = {STATE_STORE_KEY: ROCKSDB_STATE_STORE, "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}
    unset = [k for k in wanted if k not in spark.conf.getAll]
    for key in unset:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def run_available(
    stream: DataFrame,
    root: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process everything available now, batch by batch, then stop.

    Progress and state live in ``<root>/checkpoint``; ``on_batch`` must be
    idempotent per batch id, as a batch is replayed if a run stops before
    recording it.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
    )
    with disk_backed_state(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()


def overwrite_result(path: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that replaces the result table with the batch (complete mode)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return handle


def write_updates(path: str) -> Callable[[DataFrame, int], None]:
    """A batch handler for update mode: the batch's changed rows go to their own folder.

    A replayed batch rewrites the same folder, so replays change nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return handle


def latest_updates(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest version of every key across all update folders under ``path``."""
    from pyspark.errors import AnalysisException

    try:
        updates = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    return (
        updates.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
        .select(*keys, "v.*")
    )
