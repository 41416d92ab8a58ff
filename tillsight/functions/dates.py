"""Business days and date ranges.

Sale times are stored as shop wall time (Manila, UTC+8) without a zone, so the
business day is simply the date part. Instants (``ts`` columns) are converted to
wall time with arithmetic on epoch seconds, which does not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_UTC_OFFSET_SECONDS = 8 * 3600


def business_day(wall_time: Column) -> Column:
    return F.to_date(wall_time)


def shop_wall_time(instant: Column) -> Column:
    """An instant as Manila wall time (TIMESTAMP_NTZ), truncated to the second."""
    seconds = F.unix_seconds(instant) + F.lit(SHOP_UTC_OFFSET_SECONDS)
    return F.timestamp_add("SECOND", seconds, ntz_literal(_dt.datetime(1970, 1, 1)))


def ntz_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the Python and session time zones."""
    return F.expr(f"TIMESTAMP_NTZ'{value.strftime('%Y-%m-%d %H:%M:%S')}'")


def date_literal(value: _dt.date) -> Column:
    return F.expr(f"DATE'{value.isoformat()}'")


def as_date(value) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_bounds(start, end) -> tuple[_dt.date, _dt.date] | None:
    """Inclusive whole-day bounds, applied only when both ends are given."""
    if start is None or end is None:
        return None
    return as_date(start), as_date(end)


def wall_time_in_days(wall_time: Column, start, end) -> Column | None:
    """Predicate for ``start <= day(wall_time) <= end`` on the raw column, so the
    bounds reach the Parquet reader as pushed filters. None when unbounded."""
    bounds = day_bounds(start, end)
    if bounds is None:
        return None
    lo, hi = bounds
    lo_ts = _dt.datetime.combine(lo, _dt.time())
    hi_ts = _dt.datetime.combine(hi + _dt.timedelta(days=1), _dt.time())
    return (wall_time >= ntz_literal(lo_ts)) & (wall_time < ntz_literal(hi_ts))


def on_day(wall_time: Column, day) -> Column:
    d = as_date(day)
    return wall_time_in_days(wall_time, d, d)


def date_in_days(date_col: Column, start, end) -> Column | None:
    bounds = day_bounds(start, end)
    if bounds is None:
        return None
    lo, hi = bounds
    return date_col.between(date_literal(lo), date_literal(hi))


SHOP_TIME_ZONE = "Asia/Manila"


def shop_instant(wall_time: Column) -> Column:
    """A shop wall time (TIMESTAMP_NTZ) as the instant it denotes (TIMESTAMP),
    built from its fields in the shop's zone, so the session zone plays no part."""
    seconds = F.second(wall_time) + F.lit(0)
    return F.make_timestamp(F.year(wall_time), F.month(wall_time), F.dayofmonth(wall_time),
                            F.hour(wall_time), F.minute(wall_time), seconds,
                            F.lit(SHOP_TIME_ZONE))
