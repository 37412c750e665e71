"""Exact ranks within groups without putting a whole group into one task.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task, so a group holding a third of the table becomes a third of the job on
one core.  :func:`rank_within_groups` instead range-partitions the rows on
(group, order...), which spreads a large group over many partitions, sorts
each partition, and turns partition-local positions into group ranks with a
small table of per-(group, partition) counts.  That table has at most
partitions x groups-per-partition rows; its size is checked before it is
broadcast.  The placed rows are checkpointed to the shared folder, so the
counts and the ranks always see the same partitioning, even after a lost
executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.runtime import cut_lineage, keep, partitions_for


BROADCAST_ROW_LIMIT = 2_000_000


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
    size_col: str = "group_rows",
    partitions: int | None = None,
) -> DataFrame:
    """Append the 1-based row number of each row within its group, by ``order``,
    and the group's row count.

    The order must be total (no two rows of a group tie on it), as for
    ``row_number``; the result is then independent of partitioning.
    """
    spark = df.sparkSession
    df = keep(df)  # counted, sampled and placed
    n_parts = partitions or partitions_for(df, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    # The range bounds are sampled from the input, whose row order after a
    # shuffle varies between evaluations, so the placed rows are stored once
    # and both the counts and the ranks read that copy.  The sort order is
    # total, so positions inside a partition are fixed.
    placed = cut_lineage(
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    df.unpersist()
    pieces = placed.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).withColumn(
        size_col, F.sum("_n").over(Window.partitionBy(*group))
    )
    offsets = offsets.select(*group, "_pid", "_before", "_first", size_col)
    if pieces.count() <= BROADCAST_ROW_LIMIT:
        offsets = F.broadcast(offsets)
    ranked = placed.join(offsets, [*group, "_pid"], "inner")
    return ranked.withColumn(rank_col, F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).drop(
        "_pid", "_mid", "_before", "_first"
    )
