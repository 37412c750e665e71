"""Reading policy tables and raw extracts, and writing results."""

from claimlens.sources.extracts import MissingColumnError, csv_scan
from claimlens.sources.tables import (
    FEED_COLUMNS,
    FEED_NUMERIC_COLUMNS,
    FEED_SCHEMA,
    FEED_TEXT_COLUMNS,
    read_table,
)

__all__ = [
    "FEED_COLUMNS",
    "FEED_NUMERIC_COLUMNS",
    "FEED_SCHEMA",
    "FEED_TEXT_COLUMNS",
    "MissingColumnError",
    "csv_scan",
    "read_table",
]
