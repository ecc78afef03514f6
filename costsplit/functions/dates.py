"""Day arithmetic that does not depend on the session time zone.

Billing days are UTC calendar days. Casting a timestamp to a date in Spark
uses the session time zone, so a cluster configured for another zone would
shift statements across midnight. ``utc_date`` derives the day from the
instant itself, and ``utc_midnight`` gives the matching instant literal so
that range filters on raw timestamps still reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value: dt.date | str | None) -> dt.date | None:
    """Accept a ``date``, a ``datetime`` or an ISO string and return a ``date``."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(day: dt.date | str) -> dt.datetime:
    """The instant at which ``day`` begins in UTC, as an aware datetime."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def day_after(day: dt.date | str) -> dt.date:
    return as_date(day) + dt.timedelta(days=1)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, exact and independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date column."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")
