"""Helpers for timezone-naive timestamps. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Substrings of a column name that identify it as a date or timestamp column.
TIME_NAME_HINTS = ("date", "timestamp", "_at")

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_FRACTIONAL_SECONDS_PATTERN = r"(?:\.\d+)?"


def is_time_column(name: str) -> bool:
    return any(hint in name.lower() for hint in TIME_NAME_HINTS)


def parse_time_sql(column: str, allow_fraction: bool = False) -> str:
    """Build a SQL expression that strictly parses ``TIME_FORMAT`` timestamps, yielding null for invalid values."""
    pattern = _TIMESTAMP_PATTERN + _FRACTIONAL_SECONDS_PATTERN * allow_fraction
    return rf"CASE WHEN {column} RLIKE r'{pattern}\z' THEN try_cast({column} AS TIMESTAMP_NTZ) END"


def seconds_between(start: str, end: str) -> Column:
    """Return elapsed seconds. Avoids ``timestampdiff``, which shifts timestamps in a daylight-saving gap."""
    return F.expr(f"CAST({end} - {start} AS BIGINT)")


def days_between(start: str, end: str) -> Column:
    """Return elapsed 24-hour days, rounded down: 13 hours gives 0 and -12 hours gives -1."""
    return F.expr(
        f"CAST(floor(CAST({end} - {start} AS BIGINT) / {SECONDS_PER_DAY}) AS INT)"
    )


def period_start(timestamp: str, period: str) -> Column:
    """Truncate a timestamp to the first day of its ``"month"`` or ``"quarter"``."""
    return F.expr(f"trunc(CAST({timestamp} AS DATE), '{period}')")
