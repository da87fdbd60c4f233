"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unix epoch (1970-01-01) was a Thursday.
_EPOCH_DAYS_AFTER_MONDAY = 3


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def utc_week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week in UTC."""
    epoch_day = F.floor(
        F.unix_seconds(timestamp) / timedelta(days=1).total_seconds()
    ).cast("int")
    return F.date_from_unix_date(
        epoch_day - F.pmod(epoch_day + _EPOCH_DAYS_AFTER_MONDAY, F.lit(7))
    )
