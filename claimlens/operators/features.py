"""Feature encoding: vocabularies, one-hot blocks, scaling and the model vector.

The model input is six standardised numerics followed by one one-hot block
per categorical column, in that order.  Learned state is small and explicit:

* a :class:`Vocabulary` (levels by falling count, ties by level text) from one
  grouped pass over all four categorical columns at once;
* :class:`ScalerStats` (mean and sample deviation per numeric feature) from
  one conditional-aggregate pass that serves every training stage at once.

:class:`FeatureEncoder` turns that state into the MLlib ``features`` vector
(sparse one-hot blocks through ``StringIndexerModel`` and ``OneHotEncoder``)
and into plain column expressions, so fitted models can be scored without
leaving whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens import preset


def stacked_levels(df: DataFrame, cols: Sequence[str], key: str | None = None) -> DataFrame:
    """One row per input row and column: (key?, column_name, level)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])
    ).alias("p")
    base = [key] if key else []
    return df.select(*base, pairs).select(*base, "p.column_name", "p.level")


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column_name, level) for several columns in one pass."""
    return stacked_levels(df, cols).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


def index_levels(counts: DataFrame) -> DataFrame:
    """Number levels per column: 0 for the most frequent, ties by level text.

    The window runs over the small table of distinct levels, not over rows.
    """
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("level"))
    return (
        counts.withColumn("level_index", (F.row_number().over(w) - 1).cast("int"))
        .withColumn("levels", F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int"))
        .withColumn("onehot_pos", F.when(F.col("level_index") < F.col("levels") - 1, F.col("level_index")))
    )


@dataclass(frozen=True)
class Vocabulary:
    """Ordered levels of each categorical column."""

    levels: dict[str, tuple[str, ...]]

    def width(self, col: str) -> int:
        return len(self.levels[col]) - 1

    def names(self, col: str) -> list[str]:
        """Feature names of a column's one-hot block (the last level has none)."""
        return [f"{col}_{lv}" for lv in self.levels[col][:-1]]


def fit_vocabulary(df: DataFrame, cols: Sequence[str], allow_single_level: bool = False) -> Vocabulary:
    """Learn the vocabulary of ``cols`` from every row of ``df``.

    Raises when a column holds NULL, or has a single level (its one-hot block
    would be empty).  Only the distinct levels reach the driver, which the
    model vector's layout needs; ``one_hot_long_format`` does without.
    """
    table = index_levels(level_counts(df, cols))
    rows = table.select("column_name", "level", "level_index").collect()
    levels: dict[str, list] = {c: [] for c in cols}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["level_index"])):
        levels[r["column_name"]].append(r["level"])
    for c in cols:
        if any(lv is None for lv in levels[c]):
            raise ValueError(f"categorical column {c} holds NULL")
        if len(levels[c]) < 2 and not allow_single_level:
            raise ValueError(f"categorical column {c} has {len(levels[c])} level(s); one-hot needs two or more")
    return Vocabulary({c: tuple(levels[c]) for c in cols})


def check_no_null_levels(df: DataFrame, cols: Sequence[str]) -> None:
    """Fail, naming the column, when any of ``cols`` holds NULL."""
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    for c in cols:
        if nulls[c]:
            raise ValueError(f"categorical column {c} holds NULL on {nulls[c]} row(s)")


@dataclass(frozen=True)
class ScalerStats:
    """Mean and sample deviation of each numeric feature on training rows."""

    features: tuple[str, ...]
    rows: tuple[int, ...]
    means: tuple[float, ...]
    stds: tuple[float | None, ...]

    def scaled(self, j: int, col: Column | None = None) -> Column:
        """(x - mean) / s, and 0 when s is 0."""
        x = F.col(self.features[j]) if col is None else col
        s = self.stds[j]
        if not s:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(self.means[j])) / F.lit(s)


def scaler_statistics(
    df: DataFrame, features: Sequence[str], split_col: str, stages: dict[str, Sequence[str]]
) -> DataFrame:
    """(stage, position, feature_name, rows, mean, std) in one pass over ``df``.

    ``stages`` maps a stage name to the splits whose rows train it, so fit-row
    and train-row statistics come from the same scan.  Held-out rows never
    contribute.
    """
    aggs = []
    for s, splits in stages.items():
        member = F.col(split_col).isin(list(splits))
        for j, f in enumerate(features):
            x = F.when(member, F.col(f))
            aggs += [
                F.count(x).alias(f"n_{s}_{j}"),
                F.avg(x).alias(f"m_{s}_{j}"),
                F.stddev_samp(x).alias(f"s_{s}_{j}"),
            ]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(s).alias("stage"),
            F.lit(j).alias("position"),
            F.lit(f).alias("feature_name"),
            F.col(f"n_{s}_{j}").alias("rows"),
            F.col(f"m_{s}_{j}").alias("mean"),
            F.col(f"s_{s}_{j}").alias("std"),
        )
        for s in stages
        for j, f in enumerate(features)
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def fit_scalers(
    df: DataFrame, features: Sequence[str], split_col: str, stages: dict[str, Sequence[str]]
) -> dict[str, ScalerStats]:
    """Scaler state per stage, from :func:`scaler_statistics` (a few rows)."""
    rows = scaler_statistics(df, features, split_col, stages).collect()
    out = {}
    for s in stages:
        mine = sorted((r for r in rows if r["stage"] == s), key=lambda r: r["position"])
        out[s] = ScalerStats(
            tuple(features),
            tuple(r["rows"] for r in mine),
            tuple(r["mean"] for r in mine),
            tuple(r["std"] for r in mine),
        )
    return out


@dataclass(frozen=True)
class FeatureEncoder:
    """Numeric scaling plus one-hot blocks, in model order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    vocab: Vocabulary
    scaler: ScalerStats

    @property
    def names(self) -> list[str]:
        """Feature name of every vector position."""
        out = list(self.numeric)
        for c in self.categorical:
            out += self.vocab.names(c)
        return out

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(self.vocab.width(c) for c in self.categorical)

    def value_columns(self) -> list[Column]:
        """One double expression per vector position (dense form)."""
        cols = [self.scaler.scaled(j) for j in range(len(self.numeric))]
        for c in self.categorical:
            cols += [(F.col(c) == F.lit(lv)).cast("double") for lv in self.vocab.levels[c][:-1]]
        return cols

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Append the model vector; one-hot blocks stay sparse.

        Unseen or NULL categorical values raise, as training should never
        see them.
        """
        z = [f"_z_{c}" for c in self.numeric]
        idx = [f"_i_{c}" for c in self.categorical]
        oh = [f"_o_{c}" for c in self.categorical]
        scaled = df.withColumns({z[j]: self.scaler.scaled(j) for j in range(len(self.numeric))})
        indexed = scaled
        for c, out_col in zip(self.categorical, idx):
            indexer = StringIndexerModel.from_labels(
                list(self.vocab.levels[c]), inputCol=c, outputCol=out_col, handleInvalid="error"
            )
            indexed = indexer.transform(indexed)
        encoder = OneHotEncoder(inputCols=idx, outputCols=oh, dropLast=True, handleInvalid="error").fit(indexed)
        assembled = VectorAssembler(inputCols=z + oh, outputCol=out, handleInvalid="error").transform(
            encoder.transform(indexed)
        )
        return assembled.drop(*z, *idx, *oh)

    def packed(self, strict: bool = True) -> Column:
        """The model's input in short: the numerics, not yet scaled, then each category's level number.

        Missing numbers and unseen or NULL categorical values raise, as training should never see them.
        Otherwise an unseen level counts like the last one, which has no indicator, as in :meth:`linear_predictor`.
        """
        values = []
        for c in self.numeric:
            x = F.col(c).cast("double")
            if strict:
                x = F.when(x.isNotNull() & ~F.isnan(x), x).otherwise(F.raise_error(F.lit(f"numeric column {c} holds no number")))
            values.append(x)
        for c in self.categorical:
            at = F.array_position(F.array(*[F.lit(lv) for lv in self.vocab.levels[c]]), F.col(c))
            unseen = F.raise_error(F.lit(f"categorical column {c} holds an unseen level")) if strict else F.lit(float(self.vocab.width(c)))
            values.append(F.when(at > 0, (at - 1).cast("double")).otherwise(unseen))
        return F.array(*values)

    def has_numbers(self) -> Column:
        """Whether no numeric feature is NULL."""
        return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in self.numeric], F.lit(True))

    def linear_predictor(self, intercept: float, coefficients: Sequence[float]) -> Column:
        """η = b + x·β as a column expression over the raw feature columns."""
        if len(coefficients) != self.width:
            raise ValueError(f"expected {self.width} coefficients, got {len(coefficients)}")
        eta = F.lit(float(intercept))
        for j in range(len(self.numeric)):
            if coefficients[j] != 0.0:
                eta = eta + F.lit(float(coefficients[j])) * self.scaler.scaled(j)
        pos = len(self.numeric)
        for c in self.categorical:
            levels = self.vocab.levels[c]
            contrib = None
            for lv, beta in zip(levels[:-1], coefficients[pos : pos + len(levels) - 1]):
                if beta != 0.0:
                    cond = F.col(c) == F.lit(lv)
                    contrib = F.when(cond, F.lit(float(beta))) if contrib is None else contrib.when(cond, F.lit(float(beta)))
            pos += len(levels) - 1
            if contrib is not None:
                eta = eta + contrib.otherwise(F.when(F.col(c).isNotNull(), F.lit(0.0)))
            else:
                eta = eta + F.when(F.col(c).isNotNull(), F.lit(0.0))
        return eta

    def unusable_reason(self) -> Column:
        """'missing:<col>' or 'unseen:<col>' for the first unusable feature, else NULL."""
        reason = None

        def add(cond: Column, text: str) -> None:
            nonlocal reason
            reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))

        for c in self.numeric:
            add(F.col(c).isNull(), f"missing:{c}")
        for c in self.categorical:
            add(F.col(c).isNull(), f"missing:{c}")
            add(~F.col(c).isin(list(self.vocab.levels[c])), f"unseen:{c}")
        return reason.otherwise(F.lit(None).cast(T.StringType()))


def fit_encoders(
    df: DataFrame,
    split_col: str = "split",
    numeric: Sequence[str] = preset.NUMERIC_FEATURES,
    categorical: Sequence[str] = preset.CATEGORICAL_FEATURES,
    stages: dict[str, Sequence[str]] | None = None,
) -> dict[str, FeatureEncoder]:
    """Encoders per training stage: one shared vocabulary over all rows, and
    scaler statistics learned on each stage's training rows only.

    The default stages are ``tuning`` (fit rows) and ``final`` (fit plus
    validation rows).
    """
    stages = stages or {"tuning": ["fit"], "final": ["fit", "validation"]}
    vocab = fit_vocabulary(df, categorical)
    scalers = fit_scalers(df, numeric, split_col, stages)
    return {s: FeatureEncoder(tuple(numeric), tuple(categorical), vocab, scalers[s]) for s in stages}


def feature_long_format(df: DataFrame, encoder: FeatureEncoder, key: str = preset.KEY) -> DataFrame:
    """One row per row of ``df`` and vector position: (key, position, feature_name, value)."""
    entries = [
        F.struct(F.lit(p).alias("position"), F.lit(n).alias("feature_name"), v.alias("value"))
        for p, (n, v) in enumerate(zip(encoder.names, encoder.value_columns()))
    ]
    return df.select(key, F.explode(F.array(*entries)).alias("e")).select(key, "e.*")


def one_hot_long_format(df: DataFrame, index: DataFrame, cols: Sequence[str], key: str = preset.KEY) -> DataFrame:
    """One row per row of ``df`` and categorical column with its one-hot position.

    ``index`` is the :func:`index_levels` table, however large.
    """
    lookup = index.select(
        "column_name", "level", "level_index", (F.col("levels") - 1).alias("width"), F.col("onehot_pos").alias("hot_pos")
    )
    return stacked_levels(df, cols, key).join(lookup, ["column_name", "level"], "left")


def width_report(vocab_levels: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Width of each feature block, its first position and the total width.

    ``vocab_levels`` holds (column_name, levels) for the categorical columns.
    """
    spark = vocab_levels.sparkSession
    order = {c: i + 1 for i, c in enumerate(categorical)}
    blocks = spark.createDataFrame(
        [("numeric", 0, len(numeric))], "block string, block_order int, fixed_width int"
    ).select("block", "block_order", F.lit(None).cast("int").alias("levels"), F.col("fixed_width").alias("width"))
    cats = vocab_levels.select(
        F.col("column_name").alias("block"),
        _order_of(F.col("column_name"), order).alias("block_order"),
        F.col("levels").cast("int").alias("levels"),
        (F.col("levels") - 1).cast("int").alias("width"),
    )
    allb = blocks.unionByName(cats)
    w = Window.orderBy("block_order").rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy(F.lit(1))
    return (
        allb.withColumn("first_position", F.coalesce(F.sum("width").over(w), F.lit(0)).cast("int"))
        .withColumn("total_width", F.sum("width").over(wall).cast("int"))
        .withColumn("within_limit", F.col("total_width") <= F.lit(preset.SOLVER_FEATURE_LIMIT))
        .drop("block_order")
    )


def _order_of(c: Column, order: dict[str, int]) -> Column:
    expr = None
    for name, i in order.items():
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr
