import datetime as dt

from pyspark.sql import functions as F

from starfold.operators.calendar import build_calendar

SPOT = {
    # DateKey: (DaySuffix, Weekday, DOWInMonth, DayOfYear, WeekOfMonth, WeekOfYear,
    #           ISOWeekOfYear, MMYYYY, MonthYear, LastDayOfMonth)
    "2000-01-01": ("st", 7, 1, 1, 1, 1, 52, "012000", "Jan2000", "2000-01-31"),
    "2000-01-02": ("nd", 1, 1, 2, 2, 2, 52, "012000", "Jan2000", "2000-01-31"),
    "2000-02-29": ("th", 3, 5, 60, 5, 10, 9, "022000", "Feb2000", "2000-02-29"),
    "2000-12-31": ("st", 1, 5, 366, 6, 54, 52, "122000", "Dec2000", "2000-12-31"),
    "2019-04-11": ("th", 5, 2, 101, 2, 15, 15, "042019", "Apr2019", "2019-04-30"),
    "2019-04-23": ("rd", 3, 4, 113, 4, 17, 17, "042019", "Apr2019", "2019-04-30"),
    "2029-12-31": ("st", 2, 5, 365, 6, 53, 1, "122029", "Dec2029", "2029-12-31"),
}


def test_default_calendar_size_and_weekends(spark):
    cal = build_calendar(spark)
    assert cal.count() == 10958
    assert cal.filter("IsWeekend").count() == 3132
    week54 = [r[0] for r in cal.filter(F.col("WeekOfYear") == 54).select("DateKey").collect()]
    assert sorted(week54) == [dt.date(2000, 12, 31), dt.date(2028, 12, 31)]
    assert len(cal.columns) == 28


def test_calendar_spot_checks(spark):
    cal = build_calendar(spark)
    cols = ["DaySuffix", "Weekday", "DOWInMonth", "DayOfYear", "WeekOfMonth", "WeekOfYear",
            "ISOWeekOfYear", "MMYYYY", "MonthYear", "LastDayOfMonth"]
    rows = {str(r["DateKey"]): r for r in cal.filter(
        F.col("DateKey").isin([dt.date.fromisoformat(d) for d in SPOT])).collect()}
    for day, want in SPOT.items():
        got = tuple(str(rows[day][c]) if c == "LastDayOfMonth" else rows[day][c] for c in cols)
        assert got == want, day


def test_period_bounds_and_names(spark):
    row = build_calendar(spark).filter(F.col("DateKey") == dt.date(2019, 5, 15)).first()
    assert row["WeekDayName"] == "Wednesday" and row["MonthName"] == "May"
    assert row["QuarterName"] == "Second"
    assert row["FirstDayOfQuarter"] == dt.date(2019, 4, 1)
    assert row["LastDayOfQuarter"] == dt.date(2019, 6, 30)
    assert row["LastDayOfYear"] == dt.date(2019, 12, 31)
    assert row["FirstDayOfNextMonth"] == dt.date(2019, 6, 1)
    assert row["FirstDayOfNextYear"] == dt.date(2020, 1, 1)
    assert row["IsHoliday"] is False and row["HolidayText"] is None
