"""Wall-clock time helpers.

Pickup and dropoff are ``TIMESTAMP_NTZ``: every part below is taken from the
stored wall-clock value and does not depend on the session time zone. Ranges are
half-open literal bounds so Parquet can push both of them down.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import columns as C


def ntz(value: str | _dt.date | _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (wall clock, no zone)."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def instant(text: str) -> Column:
    """A ``TIMESTAMP`` (instant) literal from ISO text with an explicit zone, e.g. ``2024-01-21T00:00:00Z``."""
    return F.lit(text).cast("timestamp")


def month_bounds(year: int, month: int) -> tuple[_dt.date, _dt.date]:
    """First day of the month and first day of the next one."""
    start = _dt.date(year, month, 1)
    end = _dt.date(year + 1, 1, 1) if month == 12 else _dt.date(year, month + 1, 1)
    return start, end


def in_range(col: Column | str, start, end) -> Column:
    """``start <= col < end``; NULL stays NULL, so a filter drops it."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(start)) & (c < ntz(end))


def in_month(year: int, month: int, ts: str = C.PICKUP) -> Column:
    """Pickup falls in the given calendar month (wall clock)."""
    start, end = month_bounds(year, month)
    return in_range(ts, start, end)


def on_day(day: _dt.date | str, ts: str = C.PICKUP) -> Column:
    """Pickup falls on the given calendar day (wall clock)."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return in_range(ts, d, d + _dt.timedelta(days=1))


def pickup_date(ts: str = C.PICKUP) -> Column:
    return F.to_date(F.col(ts))


def pickup_year(ts: str = C.PICKUP) -> Column:
    return F.year(F.col(ts))


def pickup_month(ts: str = C.PICKUP) -> Column:
    return F.month(F.col(ts))


def pickup_hour(ts: str = C.PICKUP) -> Column:
    return F.hour(F.col(ts))


def hour_start(ts: str = C.PICKUP) -> Column:
    """The wall-clock hour a timestamp falls in, as ``TIMESTAMP_NTZ``."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def iso_weekday(ts: str = C.PICKUP) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(F.col(ts)) + F.lit(1)).cast("int")


def duration_micros(start: str = C.PICKUP, end: str = C.DROPOFF) -> Column:
    """Exact trip duration in microseconds."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
