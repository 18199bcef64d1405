"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365.25


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_month_index(date: Column | str) -> Column:
    """Convert a date to a month index, where consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index from :func:`to_month_index`."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def years_since_2020(date: Column | str) -> Column:
    """Return the time since 2020-01-01, the register's start date, in 365.25-day years."""
    return F.datediff(date, F.expr("DATE '2020-01-01'")) / DAYS_PER_YEAR
