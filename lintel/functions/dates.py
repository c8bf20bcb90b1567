"""Date expressions for ``TIMESTAMP_NTZ`` columns. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its ``week`` (Monday), ``month`` or ``quarter``."""
    return F.trunc(F.to_date(timestamp), period)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(F.to_date(timestamp)).cast("long") * 24 + F.hour(timestamp)


def format_iso_date(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return F.to_date(timestamp).cast("string")


def start_of_day(day: date) -> Column:
    """Return the start of the given day as a ``TIMESTAMP_NTZ``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")
