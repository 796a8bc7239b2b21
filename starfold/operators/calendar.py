"""The calendar dimension: one row per day with 28 attributes.

The calendar is generated, not read, so its size is fixed by its parameters (at most 366 rows a
year) and never grows with the data; joins may broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions import dates as D
from starfold.sources.schemas import DIM_DATE


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` through ``end``, in column ``DateKey``."""
    days = (end - start).days + 1
    parts = max(1, min(64, days // 4096 + 1))
    return (spark.range(0, days, 1, numPartitions=parts)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("DateKey")))


def build_calendar(spark: SparkSession, start: dt.date = D.CALENDAR_START,
                   years: int = D.CALENDAR_YEARS) -> DataFrame:
    """Calendar of ``years`` years from ``start`` (10,958 days by default).

    Day-of-week occurrence, week of month and the period ends are computed over the generated
    days, so a calendar that starts or ends inside a period sees only its own days.
    """
    start = D.as_date(start)
    d = F.col("DateKey")
    year, month, quarter = F.year(d), F.month(d), F.quarter(d)
    base = date_spine(spark, start, D.calendar_end(start, years)).select(
        d,
        F.dayofmonth(d).alias("_day"),
        F.dayofweek(d).alias("_weekday"),
        D.us_week(d).alias("_week"),
        year.alias("_year"), month.alias("_month"), quarter.alias("_quarter"),
        D.month_start(d).alias("_first_of_month"),
        F.trunc(d, "year").alias("_first_of_year"),
    )
    by_month = Window.partitionBy("_year", "_month")
    by_quarter = Window.partitionBy("_year", "_quarter")
    by_year = Window.partitionBy("_year")
    cal = base.select(
        d,
        F.col("_day").cast("tinyint").alias("Day"),
        D.day_suffix(F.col("_day")).alias("DaySuffix"),
        F.col("_weekday").cast("tinyint").alias("Weekday"),
        F.date_format(d, "EEEE").alias("WeekDayName"),
        F.col("_weekday").isin(1, 7).alias("IsWeekend"),
        F.lit(False).alias("IsHoliday"),
        F.lit(None).cast("string").alias("HolidayText"),
        F.row_number().over(Window.partitionBy("_first_of_month", "_weekday").orderBy(d))
        .cast("tinyint").alias("DOWInMonth"),
        F.dayofyear(d).cast("smallint").alias("DayOfYear"),
        F.dense_rank().over(Window.partitionBy("_year", "_month").orderBy("_week"))
        .cast("tinyint").alias("WeekOfMonth"),
        F.col("_week").cast("tinyint").alias("WeekOfYear"),
        F.weekofyear(d).cast("tinyint").alias("ISOWeekOfYear"),
        F.col("_month").cast("tinyint").alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.col("_quarter").cast("tinyint").alias("Quarter"),
        D.quarter_name(F.col("_quarter")).alias("QuarterName"),
        F.col("_year").alias("Year"),
        F.date_format(d, "MMyyyy").alias("MMYYYY"),
        F.date_format(d, "MMMyyyy").alias("MonthYear"),
        F.col("_first_of_month").alias("FirstDayOfMonth"),
        F.max(d).over(by_month).alias("LastDayOfMonth"),
        F.min(d).over(by_quarter).alias("FirstDayOfQuarter"),
        F.max(d).over(by_quarter).alias("LastDayOfQuarter"),
        F.col("_first_of_year").alias("FirstDayOfYear"),
        F.max(d).over(by_year).alias("LastDayOfYear"),
        F.add_months(F.col("_first_of_month"), 1).alias("FirstDayOfNextMonth"),
        F.add_months(F.col("_first_of_year"), 12).alias("FirstDayOfNextYear"),
    )
    return cal.select(*DIM_DATE.fieldNames())


def whole_month_bounds(start: dt.date, years: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar, which must cover whole months.

    Monthly facts are keyed by month end; a calendar that starts or ends inside a month would
    give a month end that is not one of its days, so such calendars are refused.
    """
    start = D.as_date(start)
    end = D.calendar_end(start, years)
    if start.day != 1 or D.month_end(end) != end:
        raise ValueError(f"calendar {start}..{end} does not cover whole months")
    return start, end
