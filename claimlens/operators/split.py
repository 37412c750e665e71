"""Exact, repeatable stratified splits without collecting rows.

A stage holds out ``ceil(fraction * N)`` rows, shared between classes by
quota: ``floor(n_c * T / N)`` each, leftovers one at a time by largest
remainder, ties to the smaller class value.  Within a class, rows are ranked
by the lowercase hex md5 of ``'<seed>:<stage>:<key>'`` and then by key; the
first quota rows are held out.

Ranking every row of a class with one window would put the largest class
(95 % of rows here) into one task.  Instead each stage:

1. counts rows per class (a handful of rows reach the driver);
2. counts rows per (class, hash-prefix bucket), a partial + final aggregate
   whose size is classes x buckets, not rows;
3. finds, per class, the bucket where the quota is crossed, using a running
   sum over that small table; and
4. ranks only the rows of that boundary bucket, a few thousand per class
   however large the table, and takes the last one held out of each class.

A row is then held out if its hash is not after that last one's (different
keys have different hashes), which is a comparison within the row.  Policy rows are neither shuffled nor joined, and
the result does not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.functions import nonzero_flag


@dataclass(frozen=True)
class SplitStage:
    """Hold out ``fraction`` of the rows still unassigned, naming them ``name``."""

    name: str
    fraction: Fraction

    @staticmethod
    def of(name: str, fraction: str | float | Fraction) -> SplitStage:
        return SplitStage(name, Fraction(str(fraction)) if not isinstance(fraction, Fraction) else fraction)


def quotas(class_sizes: dict, fraction: Fraction) -> dict:
    """Rows held out per class, in exact integer arithmetic.

    ``T = ceil(fraction * N)``; class ``c`` gets ``floor(n_c * T / N)``, and the
    remaining rows go one each to the largest remainders, ties to the smaller
    class value.
    """
    n = sum(class_sizes.values())
    if n == 0:
        return {c: 0 for c in class_sizes}
    total = -((-fraction.numerator * n) // fraction.denominator)
    base = {c: (m * total) // n for c, m in class_sizes.items()}
    rest = {c: (m * total) % n for c, m in class_sizes.items()}
    left = total - sum(base.values())
    for c in sorted(class_sizes, key=lambda c: (-rest[c], c))[:left]:
        base[c] += 1
    return base


def rank_hash(key: str, seed: int, stage: str) -> Column:
    """Lowercase hex md5 of ``'<seed>:<stage>:<key>'`` (key in decimal)."""
    return F.md5(F.concat(F.lit(f"{seed}:{stage}:"), F.col(key).cast("string")))


def _bucket_digits(rows: int) -> int:
    """Hash-prefix length giving boundary buckets of at most ~50k rows."""
    if rows <= 50_000:
        return 1
    return max(1, min(6, math.ceil(math.log(rows / 50_000, 16))))


def _lookup(cls: Column, mapping: dict, default) -> Column:
    """A literal per-class value: CASE cls WHEN c THEN v ... END."""
    expr = None
    for c, v in mapping.items():
        expr = (F.when(cls == F.lit(c), F.lit(v)) if expr is None else expr.when(cls == F.lit(c), F.lit(v)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def _class_sizes(df: DataFrame, cls: str) -> dict:
    sizes = {r[0]: r[1] for r in df.groupBy(cls).count().collect()}
    if None in sizes:
        raise ValueError("stratified split: the class label is NULL on some rows")
    return sizes


def stratified_split(
    df: DataFrame,
    label: Column | str,
    key: str,
    stages: Sequence[SplitStage],
    rest: str,
    seed: int = preset.SEED,
    split_col: str = "split",
) -> DataFrame:
    """Append ``split_col``: the name of the stage holding each row out, else ``rest``.

    Stages apply in order, each to the rows earlier stages left.  ``key`` must
    be unique and non-NULL; ``label`` gives the classes to stratify on.
    """
    cls = "_split_class"
    cur = df.withColumn(cls, F.col(label) if isinstance(label, str) else label)
    # What each later stage looks at: narrow rows, as other columns would only be read along.
    pool = cur.select(cls, key)
    assign: list[tuple[str, Column]] = []

    sizes: dict = {}
    for i, stage in enumerate(stages):
        # Each stage holds out exactly its quotas, so later pools are known
        # without counting them again.
        sizes = _class_sizes(pool, cls) if i == 0 else {c: sizes[c] - quota[c] for c in sizes}
        quota = quotas(sizes, stage.fraction)
        last = _last_held_out(pool, cls, key, rank_hash(key, seed, stage.name), quota, _bucket_digits(max(sizes.values(), default=0)))
        held_out = _ranks_up_to(last, cls, rank_hash(key, seed, stage.name))
        assign.append((stage.name, held_out))
        pool = pool.filter(~held_out)

    split = F.lit(rest)
    for name, held_out in reversed(assign):
        split = F.when(held_out, F.lit(name)).otherwise(split)
    return cur.withColumn(split_col, split).drop(cls)


def _last_held_out(pool: DataFrame, cls: str, key: str, rank: Column, quota: dict, digits: int) -> dict:
    """Per class with a quota, the hash of the row whose rank equals it."""
    bucket = F.substring("_hash", 1, digits)  # hex digits sort as text
    hashed = pool.where(F.col(key).isNotNull()).select(cls, key, rank.alias("_hash"))
    w = Window.partitionBy(cls).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossed = (
        hashed.groupBy(cls, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("upto", F.sum("n").over(w))
        .withColumn("q", _lookup(F.col(cls), quota, 0))
        .filter((F.col("upto") - F.col("n") < F.col("q")) & (F.col("upto") >= F.col("q")))
        .select(cls, "_bucket", (F.col("q") - F.col("upto") + F.col("n")).alias("place"))
        .collect()
    )
    if not crossed:
        return {}
    wr = Window.partitionBy(cls).orderBy("_hash", key)
    rows = (
        hashed.filter(bucket == _lookup(F.col(cls), {r[0]: r[1] for r in crossed}, ""))
        .withColumn("_place", F.row_number().over(wr))
        .filter(F.col("_place") == _lookup(F.col(cls), {r[0]: r[2] for r in crossed}, 0))
        .collect()
    )
    return {r[cls]: r["_hash"] for r in rows}


def _ranks_up_to(last: dict, cls: str, rank: Column) -> Column:
    """Whether a row's hash is no later than the ``last`` one of its class; false for rows without a key."""
    return F.coalesce(rank <= _lookup(F.col(cls), last, ""), F.lit(False))


def claim_class(count: str = preset.CLAIM_COUNT) -> Column:
    """has_claim: 1 when the count is above 0, else 0 (NULL gives 0)."""
    return nonzero_flag(F.col(count), 0.0)


def holdout_split(df: DataFrame, key: str = preset.KEY, seed: int = preset.SEED) -> DataFrame:
    """70/30 train/test split stratified on has-a-claim."""
    return stratified_split(
        df, claim_class(), key, [SplitStage.of("test", preset.TEST_FRACTION)], rest="train", seed=seed
    )


def validation_split(df: DataFrame, key: str = preset.KEY, seed: int = preset.SEED) -> DataFrame:
    """63/7/30 fit/validation/test split stratified on has-a-claim.

    The test stage takes 30 % of all rows; the validation stage then takes
    10 % of the remaining train rows.
    """
    return stratified_split(
        df,
        claim_class(),
        key,
        [SplitStage.of("test", preset.TEST_FRACTION), SplitStage.of("validation", preset.VALIDATION_FRACTION)],
        rest="fit",
        seed=seed,
    )


def split_assignments(policies: DataFrame, split_fn=validation_split) -> DataFrame:
    """policy_id, has_claim and split for every policy."""
    return split_fn(policies.select(preset.KEY, preset.CLAIM_COUNT)).select(
        preset.KEY, claim_class().alias(preset.HAS_CLAIM), "split"
    )


def split_balance(assigned: DataFrame, label: str = preset.HAS_CLAIM, split: str = "split") -> DataFrame:
    """Rows per split and class, with each class's share of its split."""
    counts = assigned.groupBy(split, label).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy(split)))


def approx_stratified_sample(df: DataFrame, key: str, fraction: float = 0.3, seed: int = preset.SEED) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With one fraction for every class this is a per-class Bernoulli sample.

    The draw is a seeded hash of the key, so it is repeatable whatever the
    partitioning, costs one narrow pass, and needs no class counts.  Class
    sizes are only approximately ``fraction`` of each class.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.lit("sample"), F.col(key)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.filter(u < F.lit(fraction))
