"""The three modelling targets derived from a claim count.

A count of exactly 0 is floored to ``eps`` (0.001 by default) so that the log
target exists for every policy: no claim gives ln(0.001) = -6.907755.  The
floor only touches exact zeros; negatives and NULL pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FLOOR = 0.001


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_floor(c: Column | str, eps: float = DEFAULT_FLOOR) -> Column:
    """``eps`` where the value is exactly 0, else the value (NULL stays NULL)."""
    c = _col(c)
    return F.when(c == 0, F.lit(eps)).otherwise(c)


def nonzero_flag(c: Column | str, threshold: float = DEFAULT_FLOOR) -> Column:
    """1 when strictly above ``threshold``, else 0; NULL gives 0."""
    c = _col(c)
    return F.when(c > threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def log_target(c: Column | str) -> Column:
    """Natural log, NULL when the input is NULL or not above 0."""
    c = _col(c)
    return F.when(c > 0, F.log(c))
