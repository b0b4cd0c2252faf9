"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1e6)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours, as a double; negative when ``end`` is earlier."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(3.6e9)
