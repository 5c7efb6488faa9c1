"""Time bucketing, durations, formatting and parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATE_PATTERN = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(text: str) -> Column:
    """A timestamp constant read in the session time zone (UTC for these jobs).

    Built from text so Catalyst folds it and the comparison reaches the Parquet scan.
    """
    return F.to_timestamp(F.lit(text))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both cut to the minute first.

    00:00:50 to 00:01:10 gives 1 and the reverse gives -1; NULL if either end is NULL.
    """
    s = F.unix_seconds(F.date_trunc("minute", _col(start)))
    e = F.unix_seconds(F.date_trunc("minute", _col(end)))
    return ((e - s) / F.lit(60)).cast("bigint")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Difference of whole epoch seconds divided by 3600, as double."""
    return (F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))) / F.lit(3600.0)


def hour_start(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


def month_start(ts: Column | str) -> Column:
    """First instant of the timestamp's month, as a timestamp."""
    return F.date_trunc("month", _col(ts))


def month_start_date(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def calendar_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def in_period(ts: Column | str, start: str, end: str) -> Column:
    """Half-open range ``start <= ts < end`` on timestamp text; pushed to the scan."""
    c = _col(ts)
    return (c >= ts_literal(start)) & (c < ts_literal(end))


def on_dates(ts: Column | str, first: str, last: str | None = None) -> Column:
    """Whole calendar days ``first`` to ``last`` inclusive (one day if ``last`` is omitted).

    Written as a half-open timestamp range so Parquet row-group statistics prune it.
    """
    last_day = dt.date.fromisoformat(last or first)
    end = (last_day + dt.timedelta(days=1)).isoformat()
    return in_period(ts, f"{first} 00:00:00", f"{end} 00:00:00")


def in_month(ts: Column | str, month: str) -> Column:
    """Pickups in calendar month ``YYYY-MM``."""
    year, mon = (int(p) for p in month.split("-"))
    nxt = dt.date(year + mon // 12, mon % 12 + 1, 1)
    return in_period(ts, f"{year:04d}-{mon:02d}-01 00:00:00", f"{nxt.isoformat()} 00:00:00")


def format_time(ts: Column | str, pattern: str = SECOND_PATTERN) -> Column:
    return F.date_format(_col(ts), pattern)


def parse_time(text: Column | str, pattern: str = SECOND_PATTERN) -> Column:
    """Text to timestamp; NULL when the text does not match the pattern."""
    return F.try_to_timestamp(_col(text), F.lit(pattern))


def from_epoch_millis(millis: Column | str) -> Column:
    return F.timestamp_millis(_col(millis))
