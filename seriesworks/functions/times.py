"""Time expressions: hour numbers, time-of-day cells, date and time combination."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesworks.functions.text import trim_ws


def ntz(moment: dt.datetime) -> Column:
    """A time without zone as a literal; passing the datetime itself would shift it by the driver's own time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts: Column | str) -> Column:
    """The hour a timestamp falls in, labelled by its start, kept without time zone."""
    return F.date_trunc("hour", col_of(ts)).cast("timestamp_ntz")


def hour_number(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 of a timestamp without time zone (for hour-based range frames)."""
    return F.timestamp_diff("HOUR", ntz(dt.datetime(1970, 1, 1)), col_of(ts))


def add_hours(ts: Column | str, hours: int | Column) -> Column:
    qty = F.lit(hours) if isinstance(hours, int) else hours
    return F.timestamp_add("HOUR", qty, col_of(ts))


def add_seconds(ts: Column | str, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, col_of(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def time_of_day_seconds(cell: Column | str) -> Column:
    """Seconds after midnight of a time-of-day cell.

    A cell is ``HH:MM:SS`` (or ``HH:MM``), a bare number of hours (``7`` is 07:00:00), or null (00:00:00).
    """
    c = trim_ws(col_of(cell))
    hms = F.split(c, ":")
    clock = (hms.getItem(0).cast("int") * 3600 + hms.getItem(1).cast("int") * 60
             + F.coalesce(hms.getItem(2).cast("int"), F.lit(0)))
    return (F.when(col_of(cell).isNull(), F.lit(0))
            .when(c.rlike(r"^\d+(\.0+)?$"), c.cast("double").cast("int") * 3600)
            .when(c.rlike(r"^\d{1,2}:\d{2}(:\d{2})?$"), clock)
            .otherwise(F.lit(None).cast("int")))


def combine_date_time(date: Column | str, cell: Column | str) -> Column:
    """Timestamp of a date cell plus a time-of-day cell."""
    return add_seconds(col_of(date).cast("timestamp_ntz"), time_of_day_seconds(cell))


def parse_day_first(text: str) -> dt.datetime:
    """Midnight of a day-first date such as ``01-7-21`` or ``1/7/2021``."""
    parts = text.replace("/", "-").replace(".", "-").split("-")
    day, month, year = (int(p) for p in parts)
    if year < 100:
        year += 2000
    return dt.datetime(year, month, day)
