"""Column expressions for bucketing by calendar month or fixed time interval."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month. Use as a cheap grouping key and format after aggregation."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(date_col, "yyyy-MM")


def interval_start(timestamp_col: Column | str, minutes: int) -> Column:
    """Floor a timestamp to its UTC-aligned interval, regardless of the session time zone."""
    micros = F.unix_micros(timestamp_col)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(minutes * MICROS_PER_MINUTE))
    )
