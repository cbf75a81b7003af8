"""Calendar expressions over wall-clock (``TIMESTAMP_NTZ``) trip times.

Trip times carry no zone, so every expression here is zone-free: the same
record lands on the same day whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_month(ts: str | Column) -> Column:
    """Month of the timestamp, 1 to 12."""
    return F.month(_col(ts))


def calendar_year(ts: str | Column) -> Column:
    """Calendar year of the timestamp."""
    return F.year(_col(ts))


def iso_year(ts: str | Column) -> Column:
    """ISO 8601 week-numbering year (``%G``): 2021-01-03 belongs to 2020."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts))


def iso_week(ts: str | Column) -> Column:
    """ISO 8601 week number, 1 to 53; weeks start on Monday."""
    return F.weekofyear(_col(ts))


def week_start(ts: str | Column) -> Column:
    """The Monday that starts the timestamp's ISO week, as ``yyyy-MM-dd``."""
    return F.date_format(F.date_trunc("week", _col(ts)), "yyyy-MM-dd")


def day_key(ts: str | Column) -> Column:
    """Drop-off day as text, ``yyyy-MM-dd``; text order is date order."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def in_file_month(
    ts: str | Column, year_col: str = "src_year", month_col: str = "src_month"
) -> Column:
    """True when the timestamp lies in the calendar month of the record's own file.

    Null timestamps give null, which a filter treats as false.
    """
    t = _col(ts)
    return (F.year(t) == F.col(year_col)) & (F.month(t) == F.col(month_col))


def iso_year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``[start, end)`` wall-clock range of an ISO week-numbering year.

    A plain range predicate on the raw column keeps the filter a simple
    comparison that Spark can push to the scan, instead of a function call
    evaluated on every row.
    """
    start = dt.date.fromisocalendar(year, 1, 1)
    end = dt.date.fromisocalendar(year + 1, 1, 1)
    return (
        dt.datetime.combine(start, dt.time()),
        dt.datetime.combine(end, dt.time()),
    )


def calendar_year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``[start, end)`` wall-clock range of a calendar year."""
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def wall_clock_instant(ts: str | Column) -> Column:
    """A zoned ``TIMESTAMP`` whose UTC reading equals the wall-clock time (whole seconds).

    Event-time watermarks need a zoned timestamp. Building it from the
    date and time fields, instead of a cast, keeps it independent of the
    session time zone, so day windows start at wall-clock midnight.
    """
    t = _col(ts)
    secs = (F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600
            + F.minute(t) * 60 + F.second(t))
    return F.timestamp_seconds(secs)


def instant_day_key(ts: str | Column) -> Column:
    """``yyyy-MM-dd`` of an instant made by :func:`wall_clock_instant`."""
    days = F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")
