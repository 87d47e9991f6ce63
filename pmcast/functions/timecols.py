"""Time arithmetic on instants, independent of the session time zone.

Spark's ``hour``/``to_date`` follow ``spark.sql.session.timeZone``.  The
feature rules are stated in UTC, so these helpers work on microseconds since
the epoch instead, which gives the same answer in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: Column | str, step_s: int) -> Column:
    """Start of the ``step_s``-wide bucket holding ``ts``, aligned to the Unix epoch."""
    us = F.unix_micros(_col(ts))
    step = step_s * MICROS_PER_SECOND
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def shift_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """``ts`` moved by a whole number of seconds (negative moves back)."""
    sec = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + sec.cast("long") * MICROS_PER_SECOND)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch as a double, keeping microseconds."""
    return F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_SECOND))


def _utc_day_number(ts: Column | str) -> Column:
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(_utc_day_number(ts).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of ``ts`` in UTC."""
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Day of week of ``ts`` in UTC, Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(_utc_day_number(ts) + F.lit(3), F.lit(7)).cast("int")


def calendar_columns(ts: Column | str) -> list[Column]:
    """``hour``, ``dow``, ``is_weekend`` and ``month`` of ``ts`` in UTC."""
    dow = utc_weekday(ts)
    return [
        utc_hour(ts).alias("hour"),
        dow.alias("dow"),
        (dow >= 5).cast("int").alias("is_weekend"),
        F.month(utc_date(ts)).cast("int").alias("month"),
    ]


def utc_week_start(ts: Column | str) -> Column:
    """Monday (UTC) of the week holding ``ts``."""
    return F.date_sub(utc_date(ts), utc_weekday(ts))
