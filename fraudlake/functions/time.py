"""Calendar parts of timestamps, always in UTC.

They are computed from epoch microseconds, so the result does not depend on
the session time zone and every expression stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day of ``ts`` in UTC, 0 to 23."""
    return F.pmod(F.floor(micros(ts) / (3600 * MICROS_PER_SECOND)), F.lit(24)).cast("int")


def utc_day_of_week(ts) -> Column:
    """Weekday of ``ts`` in UTC, Sunday 1 to Saturday 7 (1970-01-01 was a Thursday)."""
    days = F.floor(micros(ts) / MICROS_PER_DAY)
    return (F.pmod(days + 4, F.lit(7)) + 1).cast("int")


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts) -> Column:
    return F.month(utc_date(ts))


def utc_day(ts) -> Column:
    return F.dayofmonth(utc_date(ts))


def date_start(d) -> Column:
    """Midnight UTC at the start of date ``d`` as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * MICROS_PER_DAY)


def trunc_hour(ts) -> Column:
    unit = 3600 * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(micros(ts) / unit) * unit)


def trunc_day(ts) -> Column:
    return date_start(utc_date(ts))


def trunc_month(ts) -> Column:
    return date_start(F.trunc(utc_date(ts), "month"))


def week_start(d) -> Column:
    """Monday on or before date ``d``."""
    days = F.unix_date(_col(d))
    return F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))


def calendar_parts(df, ts: str = "ts"):
    """Add year, month, day, hour and day_of_week (Sunday 1) of ``ts`` in UTC."""
    d = utc_date(ts)
    return df.withColumns({
        "year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d),
        "hour": utc_hour(ts), "day_of_week": utc_day_of_week(ts),
    })
