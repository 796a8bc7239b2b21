"""Calendar attributes as Spark column expressions.

Weeks follow the US convention used by the calendar dimension: Sunday is weekday 1, a week starts
on Sunday and week 1 is the week holding 1 January, so a year has 53 or 54 partial weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed dates of the warehouse: the open end of a validity interval and the start given to
# versions that existed before versioning was enabled.
OPEN_END = dt.date(9999, 12, 31)
BEGINNING = dt.date(1753, 1, 1)

# Default calendar: 30 years from 2000-01-01.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_YEARS = 30

# Names used by the calendar's quarter column, first to fourth quarter.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def calendar_end(start: dt.date = CALENDAR_START, years: int = CALENDAR_YEARS) -> dt.date:
    """Last day of a calendar of ``years`` years starting at ``start``."""
    try:
        after = start.replace(year=start.year + years)
    except ValueError:  # 29 February start in a non-leap target year
        after = start.replace(year=start.year + years, day=28) + dt.timedelta(days=1)
    return after - dt.timedelta(days=1)


def day_after(d: dt.date) -> dt.date:
    return d + dt.timedelta(days=1)


def month_end(d: dt.date) -> dt.date:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def us_week(d: Column) -> Column:
    """US week number: Sunday-start weeks, week 1 holds 1 January (1 to 54)."""
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1


def day_suffix(day: Column) -> Column:
    """Ordinal suffix of a day of month: 'th' for 10 to 19, else by the last digit."""
    last = day % 10
    return (F.when(F.floor(day / 10) == 1, "th")
            .when(last == 1, "st").when(last == 2, "nd").when(last == 3, "rd")
            .otherwise("th"))


def quarter_name(quarter: Column) -> Column:
    expr = F.when(quarter == 1, QUARTER_NAMES[0])
    for i, name in enumerate(QUARTER_NAMES[1:], start=2):
        expr = expr.when(quarter == i, name)
    return expr


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(d).isin(1, 7)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_end(d: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def utc_day_start(d: dt.date) -> dt.datetime:
    """00:00 UTC at the start of ``d``, for comparisons with ``recorded_at``."""
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def known_by(recorded_at: Column, day: dt.date) -> Column:
    """Rows recorded before ``day + 1`` at 00:00 UTC, i.e. known at the end of ``day``."""
    return recorded_at < F.lit(utc_day_start(day_after(day)))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)
