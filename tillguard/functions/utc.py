"""UTC calendar fields, computed from Unix time so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000


def hour(timestamp: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), DAY) / HOUR).cast("int")


def date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def week(timestamp: Column | str) -> Column:
    """Return the start date of the week (Monday)."""
    return F.trunc(date(timestamp), "week")


def month(timestamp: Column | str) -> Column:
    """Return the start date of the month."""
    return F.trunc(date(timestamp), "month")


def truncate(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval_seconds`` since the epoch."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, interval_seconds))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
