"""Parsing numbers out of raw extract text.

Extract fields arrive as strings.  A field is a number when, after trimming
spaces, it is an optional sign, digits, an optional fraction and an optional
exponent (``12``, ``-1``, ``0.57``, ``1e+05``, ``5.0002e+09``).  Anything else
(``n/a``, ``x``, ``?``, a blank) is malformed and parses to NULL, so bad text
never raises under ANSI mode and never silently becomes a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number syntax: sign, digits, optional fraction, optional exponent.
# ``\z`` anchors at the very end, so a trailing line break is not accepted.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Plain integers are cast straight to bigint so long ids keep every digit.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a number; NULL for NULL input."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def is_malformed_number(c: Column | str) -> Column:
    """True for non-NULL text that is not a number; NULL is never malformed."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(False)).otherwise(~is_number_text(c))


def parse_number(c: Column | str) -> Column:
    """The text as a double, or NULL when NULL or malformed."""
    c = _col(c)
    return F.when(is_number_text(c), F.trim(c).try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """The text as a bigint when it is a whole number, else NULL.

    ``'1e+05'`` gives 100000 and ``'7.0'`` gives 7; ``'7.5'`` gives NULL.
    Plain integer text is cast directly so no digit is lost through a double.
    """
    c = _col(c)
    t = F.trim(c)
    d = parse_number(c)
    via_double = F.when((d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18)), d.cast("bigint"))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint")).otherwise(via_double)
