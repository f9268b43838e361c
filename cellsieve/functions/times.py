"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({ts_col}) / 86400)))")


def utc_week_start(ts_col: str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return F.trunc(utc_date(ts_col), "week")


def format_utc_timestamp(ts_col: str) -> Column:
    """Format a timestamp in UTC, e.g. 20250131_235959."""
    utc_expr = f"timestampadd(SECOND, unix_seconds({ts_col}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return F.date_format(F.expr(utc_expr), TIMESTAMP_FORMAT)
