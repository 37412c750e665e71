"""Column-level building blocks: number parsing, targets, dates and text."""

from claimlens.functions.numbers import is_malformed_number, parse_number, parse_whole
from claimlens.functions.targets import log_target, nonzero_flag, zero_floor

__all__ = [
    "is_malformed_number",
    "log_target",
    "nonzero_flag",
    "parse_number",
    "parse_whole",
    "zero_floor",
]
