"""Penalty tuning: sweep, choose, lay out curves.

A sweep fits every (model, penalty) pair on fit rows and scores all of them
on fit and validation rows in a single pass: the models' predictions are a
matrix product over batches of rows or, for very wide models, column
expressions in one grouped aggregate.  Choosing
a penalty is a grouped ``min_by`` over a small table, never a driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.metrics import accuracy_expr, rmse_expr
from claimlens.operators.models import FittedModel, shares_passes
from claimlens.operators.solvers import measure

SWEEP_SCHEMA = "model string, grid_pos int, reg_param double, split string, metric string, value double"


def evaluate(
    df: DataFrame,
    models: Sequence[tuple[int, FittedModel]],
    split_col: str = "split",
    splits: Sequence[str] = ("fit", "validation"),
) -> DataFrame:
    """(model, grid_pos, reg_param, split, metric, value) for every model and split.

    ``models`` pairs each fitted model with its grid position.  All models are
    scored in one scan of ``df``.
    """
    rows = df.filter(F.col(split_col).isin(list(splits)))
    encoder = models[0][1].encoder
    if shares_passes(encoder) and all(m.encoder == encoder for _, m in models):
        return _evaluate_together(rows, models, split_col, splits)
    aggs = []
    for i, (_, m) in enumerate(models):
        pred = m.prediction()
        label = F.col(m.spec.target)
        aggs.append((rmse_expr(label, pred) if m.spec.metric == "rmse" else accuracy_expr(label, pred)).alias(f"v{i}"))
    wide = rows.groupBy(split_col).agg(*aggs)
    entries = [
        F.struct(
            F.lit(m.name).alias("model"),
            F.lit(pos).cast("int").alias("grid_pos"),
            F.lit(float(m.reg_param)).alias("reg_param"),
            F.col(split_col).alias("split"),
            F.lit(m.spec.metric).alias("metric"),
            F.col(f"v{i}").alias("value"),
        )
        for i, (pos, m) in enumerate(models)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _evaluate_together(rows: DataFrame, models: Sequence[tuple[int, FittedModel]], split_col: str, splits: Sequence[str]) -> DataFrame:
    encoder = models[0][1].encoder
    part = F.array_position(F.array(*[F.lit(s) for s in splits]), F.col(split_col)).cast("int")
    targets = sorted({m.spec.target for _, m in models})
    # Rows that lack a feature can't be scored, so they are not measured.
    design = rows.dropna(subset=[*encoder.categorical]).where(encoder.has_numbers())
    design = design.select(encoder.packed(strict=False).alias("features"), part.alias("part"), *targets)
    return evaluate_packed(design, models, dict(enumerate(splits, 1)))


def evaluate_packed(design: DataFrame, models: Sequence[tuple[int, FittedModel]], splits: dict[int, str]) -> DataFrame:
    """:func:`evaluate` on packed rows or blocks of them, whose ``part`` is the number of a split.

    All models must share one encoder.
    """
    encoder = models[0][1].encoder
    found = measure(design, encoder, [(m.spec, [m.intercept, *m.coefficients]) for _, m in models])
    entries = [
        (m.name, pos, float(m.reg_param), splits[p], m.spec.metric, value)
        for p, values in sorted(found.items())
        for (pos, m), value in zip(models, values, strict=True)
    ]
    return design.sparkSession.createDataFrame(entries, SWEEP_SCHEMA)


def loss_of(metric: Column, value: Column) -> Column:
    """Lower is better: the value for rmse, its negation for accuracy."""
    return F.when(metric == "accuracy", -value).otherwise(value)


def choose_best(results: DataFrame, keys: Sequence[str], split: str = "validation") -> DataFrame:
    """Per ``keys``, the ``split`` row with the best non-NULL value.

    Lowest rmse or highest accuracy wins; equal values go to the smallest
    grid position.  Returns keys plus grid_pos, reg_param, metric and value.
    """
    rows = results.filter((F.col("split") == split) & F.col("value").isNotNull())
    best = F.min_by(
        F.struct("grid_pos", "reg_param", "metric", "value"),
        F.struct(loss_of(F.col("metric"), F.col("value")), F.col("grid_pos")),
    )
    return rows.groupBy(*keys).agg(best.alias("b")).select(*keys, "b.*")


def curve(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per keys and grid position: fit and validation value side by side."""
    out = results.groupBy(*keys, "grid_pos").agg(
        F.max("reg_param").alias("reg_param"),
        F.max("metric").alias("metric"),
        F.max(F.when(F.col("split") == "fit", F.col("value"))).alias("fit_value"),
        F.max(F.when(F.col("split") == "validation", F.col("value"))).alias("validation_value"),
    )
    return out.withColumn("gap", F.col("validation_value") - F.col("fit_value"))
