"""Typing a policy table and deriving its modelling targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens import preset
from claimlens.functions import log_target, nonzero_flag, parse_number, zero_floor


def cast_numeric(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Cast string columns to double in one projection.

    Lenient mode turns malformed text into NULL.  Strict mode fails on the
    first column (in ``cols`` order) holding malformed text, naming it.
    """
    if strict:
        from claimlens.operators.feed import assert_numeric

        assert_numeric(df, cols)
    return df.withColumns({c: parse_number(c) for c in cols})


def with_targets(df: DataFrame, count: str = preset.CLAIM_COUNT) -> DataFrame:
    """Append the floored count, its log and the has-a-claim flag."""
    floored = zero_floor(count)
    return df.withColumns(
        {
            preset.FLOORED: floored,
            preset.LOG_COUNT: log_target(floored),
            preset.HAS_CLAIM: nonzero_flag(floored),
        }
    )


def prepare_targets(policies: DataFrame) -> DataFrame:
    """Per policy: the claim count and the three targets derived from it."""
    return with_targets(policies.select(preset.KEY, preset.CLAIM_COUNT))


def class_counts(policies: DataFrame, label: str = preset.HAS_CLAIM) -> DataFrame:
    """Rows per class of ``label`` over the whole table (partial + final aggregate)."""
    if label not in policies.columns:
        policies = with_targets(policies.select(preset.CLAIM_COUNT))
    return policies.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int = 20, order_by: str = preset.KEY) -> DataFrame:
    """The first ``n`` rows by ``order_by``: a top-k, not a full sort."""
    return df.orderBy(order_by).limit(n)


def preview_policies(policies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` policies with the smallest key, every column plus the targets."""
    return with_targets(preview(policies, n))


def task_view(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """The shared features with exactly one target."""
    return df.select(*features, target)
