"""Date bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.numbers import ColumnOrName

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def month_start(date: ColumnOrName) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(date, "month")
