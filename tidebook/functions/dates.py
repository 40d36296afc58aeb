"""UTC date functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday of the UTC week that contains the timestamp."""
    day = utc_date(timestamp_col)
    return F.date_sub(day, F.weekday(day))
