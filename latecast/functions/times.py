"""Date arithmetic on timezone-naive timestamps. Results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# DIV truncates toward zero. Adding this offset first makes any duration positive, which gives floor division.
_SHIFT_DAYS = 50_000_000


def elapsed_days(start_col: str, end_col: str) -> Column:
    """Return the 24-hour days between two timestamps, rounded down: 38 hours gives 1, minus one hour gives -1."""
    return F.expr(
        f"int(({end_col} - {start_col} + INTERVAL {_SHIFT_DAYS} DAYS) DIV INTERVAL 1 DAY) - {_SHIFT_DAYS}"
    )


def weekday(timestamp_col: str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.expr(f"weekday(date({timestamp_col}))")


def is_weekend(timestamp_col: str) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days and nulls."""
    return F.expr(f"IF(weekday(date({timestamp_col})) >= 5, 1, 0)")


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the month as a date."""
    return F.expr(f"trunc(date({timestamp_col}), 'month')")
