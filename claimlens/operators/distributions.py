"""Comparing distributions by their order: the largest gap between two, and the area under a ROC curve.

Both need a running count over the sorted values of a group, and one group may hold most rows.  So
values are counted first and spread by range, which cuts a large group into pieces that lie one after
another.  Each piece is summed up by itself, and only these summaries, a few numbers each, are put in
order.  Counts are multiplied out as whole numbers, so equal distributions give exactly 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.runtime import cut_lineage

_WHOLE = "decimal(38,0)"


def _counted(rows: DataFrame, group: Sequence[str], value: str, left: Column, right: Column) -> DataFrame:
    """Rows counted on either side for each value, with the group's totals."""
    counts = rows.groupBy(*group, value).agg(F.sum(left.cast("long")).alias("_l"), F.sum(right.cast("long")).alias("_r"))
    of = {g: f"_of_{i}" for i, g in enumerate(group)}
    totals = counts.groupBy(*[F.col(g).alias(of[g]) for g in group]).agg(
        F.sum("_l").cast("long").alias("_nl"), F.sum("_r").cast("long").alias("_nr")
    )
    return counts.join(totals, [F.col(g).eqNullSafe(F.col(of[g])) for g in group]).drop(*of.values())


def _in_pieces(counts: DataFrame, group: Sequence[str], value: str, summed: Column) -> DataFrame:
    """Append ``_piece``, which rises with the value, and ``_upto``, the running sum within the piece."""
    placed = counts.repartitionByRange(*group, value).withColumn("_piece", F.spark_partition_id())
    w = Window.partitionBy(*group, "_piece").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("_upto", F.sum(summed).over(w))


def _before(group: Sequence[str], total: str) -> Column:
    """The sum of ``total`` over the group's earlier pieces."""
    w = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(w), F.lit(0)).cast(_WHOLE)


def largest_gap(rows: DataFrame, group: Sequence[str], value: str, left: Column, right: Column) -> DataFrame:
    """(group, gap): how far the shares of values up to some point are apart between two sides, at most.

    ``left`` and ``right`` say how often a row counts on either side.  The gap lies between 0 (equal
    proportions) and 1 (nothing in common, and apart), and is NULL where a side is empty.
    """
    counts = _counted(rows, group, value, left, right)
    lead = F.col("_l").cast(_WHOLE) * F.col("_nr") - F.col("_r").cast(_WHOLE) * F.col("_nl")
    pieces = (
        _in_pieces(counts.withColumn("_lead", lead.cast(_WHOLE)), group, value, F.col("_lead"))
        .groupBy(*group, "_piece")
        .agg(F.sum("_lead").alias("_sum"), F.max("_upto").alias("_high"), F.min("_upto").alias("_low"),
             F.first("_nl").alias("_nl"), F.first("_nr").alias("_nr"))
        .withColumn("_before", _before(group, "_sum"))
    )
    most = F.max(F.greatest(F.abs(F.col("_before") + F.col("_high")), F.abs(F.col("_before") + F.col("_low"))))
    all_pairs = F.first(F.col("_nl").cast(_WHOLE) * F.col("_nr"))
    return pieces.groupBy(*group).agg((most.cast("double") / F.nullif(all_pairs.cast("double"), F.lit(0.0))).alias("gap"))


def area_under_curve(rows: DataFrame, group: Sequence[str], value: str, positive: Column) -> DataFrame:
    """(group, auc): the share of pairs of a positive and another row where the positive has the higher value.

    Equal values count half.  NULL where a group has no such pair.
    """
    counts = _counted(rows, group, value, positive, ~positive)
    twice_below = F.col("_l").cast(_WHOLE) * (2 * F.col("_upto") - F.col("_r"))
    pieces = (
        _in_pieces(counts, group, value, F.col("_r"))
        .groupBy(*group, "_piece")
        .agg(F.sum(twice_below.cast(_WHOLE)).alias("_won"), F.sum("_l").alias("_pos"), F.sum("_r").alias("_neg"),
             F.first("_nl").alias("_nl"), F.first("_nr").alias("_nr"))
        .withColumn("_before", _before(group, "_neg"))
    )
    won = F.sum((F.col("_won") + 2 * F.col("_pos") * F.col("_before")).cast(_WHOLE))
    all_pairs = F.first(F.col("_nl").cast(_WHOLE) * F.col("_nr"))
    return pieces.groupBy(*group).agg((won.cast("double") / F.nullif(2 * all_pairs.cast("double"), F.lit(0.0))).alias("auc"))


def share_distance(rows: DataFrame, group: Sequence[str], value: str, left: Column, right: Column) -> DataFrame:
    """(group, distance): half the summed differences of each value's shares; 0 to 1, NULL where a side is empty."""
    apart = F.abs(F.col("_l").cast(_WHOLE) * F.col("_nr") - F.col("_r").cast(_WHOLE) * F.col("_nl"))
    all_pairs = F.first(F.col("_nl").cast(_WHOLE) * F.col("_nr"))
    return _counted(rows, group, value, left, right).groupBy(*group).agg(
        (F.sum(apart.cast(_WHOLE)).cast("double") / F.nullif(2 * all_pairs.cast("double"), F.lit(0.0))).alias("distance")
    )


def running_sums(rows: DataFrame, group: Sequence[str], order: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Append ``<name>_upto`` and ``<name>_all`` for each of ``sums``: the running sum by ``order``, and the group's sum.

    ``order`` must tell all rows of a group apart.  The placed rows are stored once, since two
    evaluations may cut the ranges at different points.
    """
    placed = cut_lineage(rows.repartitionByRange(*group, *order).withColumn("_piece", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy(*group, "_piece").agg(*[F.sum(s).alias(s) for s in sums]).select(
        *group, "_piece",
        *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"_before_{s}") for s in sums],
        *[F.sum(s).over(Window.partitionBy(*group)).alias(f"{s}_all") for s in sums],
    )
    within = Window.partitionBy(*group, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({f"{s}_upto": F.sum(s).over(within) for s in sums}).join(pieces, [*group, "_piece"])
    return summed.withColumns({f"{s}_upto": F.col(f"_before_{s}") + F.col(f"{s}_upto") for s in sums}).drop(
        "_piece", *[f"_before_{s}" for s in sums]
    )
