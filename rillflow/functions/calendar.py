"""Calendar rules used by the profit-and-loss jobs.

Two week labels coexist in the source system:

* ``year_week`` follows the SQL database's default week mode: weeks start
  on Sunday and the days before a year's first Sunday belong to the last
  week of the previous year.
* ``legacy_year_week`` is the label the change stream has always carried:
  the calendar year minus two, followed by the unpadded week of year with
  Sunday-start weeks where week 1 is the week holding 1 January (so late
  December can be week 1).  It never equals ``year_week`` and must not be
  used as a join key.

Range anchors are taken from an ``as_of`` date, never from the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_datetime_text(text: Column) -> Column:
    """Timestamp of text written exactly 'yyyy-MM-dd HH:mm:ss', else null."""
    return F.when(text.rlike(DATETIME_TEXT),
                  F.try_to_timestamp(text, F.lit(DATETIME_FORMAT)))


def year_week(day: Column) -> Column:
    """Sunday-start year-week as an int, e.g. 2024-03-17 -> 202411."""
    d = F.to_date(day)
    sunday = F.date_sub(d, F.dayofweek(d) - 1)
    return (F.year(sunday) * 100 + F.floor((F.dayofyear(sunday) - 1) / 7) + 1).cast("int")


def legacy_year_week(day: Column) -> Column:
    """Legacy text label: (year - 2) then the unpadded locale week number."""
    d = F.to_date(day)
    saturday = F.date_add(d, 7 - F.dayofweek(d))
    week = (F.floor((F.dayofyear(saturday) - 1) / 7) + 1).cast("int")
    return F.concat((F.year(d) - 2).cast("string"), week.cast("string"))


def _as_date(as_of) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of)[:10])


def this_monday(as_of) -> dt.datetime:
    d = _as_date(as_of)
    return dt.datetime.combine(d - dt.timedelta(days=d.weekday()), dt.time())


def last_week_range(as_of) -> tuple[dt.datetime, dt.datetime]:
    """[Monday of as_of's week - 7 days, that Monday)."""
    monday = this_monday(as_of)
    return monday - dt.timedelta(days=7), monday


def period_range(as_of) -> tuple[dt.datetime, dt.datetime]:
    """[first day of the previous month, Monday of as_of's week)."""
    d = _as_date(as_of)
    first_this = d.replace(day=1)
    first_prev = (first_this - dt.timedelta(days=1)).replace(day=1)
    return dt.datetime.combine(first_prev, dt.time()), this_monday(as_of)


def two_months_before(as_of) -> dt.datetime:
    d = _as_date(as_of)
    month = d.month - 2
    year = d.year
    if month < 1:
        month += 12
        year -= 1
    day = d.day
    while True:
        try:
            return dt.datetime(year, month, day)
        except ValueError:
            day -= 1


def history_scan_range(as_of) -> tuple[dt.datetime, dt.datetime]:
    """[as_of - 2 months, Monday of as_of's week], both ends included."""
    return two_months_before(as_of), this_monday(as_of)


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal Catalyst can push into a Parquet or JDBC scan."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
