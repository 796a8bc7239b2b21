"""Streams over ledger rows made up for the tests: late copies, late and early rows, and restarts."""

import datetime as dt
from decimal import Decimal as D

import pytest

from starfold.sources.schemas import SOURCE_SCHEMAS
from starfold.sources.store import Warehouse
from starfold.streaming import ledger_stream as S
from tests.small_bank import DAY

NOON = "{}T12:00"
# id, account, date, amount, location, date of record. Account 9 is unknown; locations 1 and 3 are ATMs.
FIRST = [(1, 1, "2019-01-05", "100", 2, "2019-01-05"), (2, 1, "2019-01-06", "-1500", 1, "2019-01-06"),
         (3, 2, "2019-01-07", None, 2, "2019-01-07"), (4, 9, "2019-01-08", "5", 2, "2019-01-08"),
         (5, 2, "2019-02-12", "-1", 2, "2019-02-12")]  # the last one closes January
SECOND = [(1, 1, "2019-01-05", "100", 2, "2019-01-05"),  # a copy, five weeks late
          (6, 1, "2019-01-06", "-600", 3, "2019-01-09"),  # recorded in time, but delivered after January closed
          (7, 2, "2019-01-31", "7", 2, "2019-02-11"),  # recorded too late for January
          (4, 9, "2019-01-08", "5", 2, "2019-01-08"), (8, 1, "2019-01-06", "-1", 1, "2019-01-10")]


def land(spark, folder, rows):
    rows = [(i, a, DAY(d), m and D(m), at, dt.datetime.fromisoformat(NOON.format(seen))) for i, a, d, m, at, seen in rows]
    spark.createDataFrame(rows, SOURCE_SCHEMAS["ledger_entries"]).coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def streams(spark, bank):
    """Runs all jobs on what has arrived since the last call; each call is a restart."""
    wh = Warehouse(spark, f"{bank}/wh")
    ids = spark.createDataFrame([(1,), (2,)], "id long")
    locations, types = (spark.read.parquet(f"{bank}/{t}.parquet") for t in ("locations", "location_types"))

    def run(new):
        land(spark, f"{bank}/landing", new)
        stored = S.stream_ingest(S.read_ledger_stream(spark, f"{bank}/landing"), ids, wh, f"{bank}/c/ingest")
        one_by_one = S.stored_rows(spark, wh, 1)
        return (rows(stored.select("id")), rows(S.stream_running_balance(one_by_one, wh, f"{bank}/c/balance", 2)),
                rows(S.stream_monthly_flows(one_by_one, wh, f"{bank}/c/flows")),
                rows(S.stream_atm_alerts(one_by_one, locations, types, wh, f"{bank}/c/alerts")))
    run.warehouse = wh
    return run


def test_streams_count_late_rows_and_no_copies(spark, streams):
    noon = lambda day: dt.datetime.fromisoformat(NOON.format(day))
    january, february = DAY("2019-01-01"), DAY("2019-02-01")
    ids, balances, flows, alerts = streams(FIRST)
    assert ids == [(1,), (2,), (3,), (5,)] and not alerts
    assert balances == [(1, D(-1400), 2, noon("2019-01-06")), (2, D(-1), 2, noon("2019-02-12")), (9, D(5), 1, noon("2019-01-08"))]
    closed = spark.read.parquet(streams.warehouse.path(S.CLOSED_MONTHS))
    assert {(r.account_id, r.month) for r in closed.collect()} == {(1, january), (2, january), (9, january)}

    ids, balances, flows, alerts = streams(SECOND)
    assert ids == [(i,) for i in (1, 2, 3, 5, 6, 7, 8)]
    assert balances == [(1, D(-2001), 4, noon("2019-01-10")), (2, D(6), 3, noon("2019-02-12")), (9, D(5), 1, noon("2019-01-08"))]
    assert flows == [(1, january, 1, D(100), 3, D(-2101), 0), (2, january, 0, D(0), 0, D(0), 1),
                     (2, february, 0, D(0), 1, D(-1), 0), (9, january, 1, D(5), 0, D(0), 0)]
    assert alerts == [(1, DAY("2019-01-06"), D(2101), 3, noon("2019-01-09"))]
    late = spark.read.parquet(streams.warehouse.path(S.LATE_ROWS))
    assert [r.id for r in late.collect()] == [7]
    again = S.latest_per_key(spark.read.parquet(streams.warehouse.path(S.CLOSED_MONTHS)), ["account_id", "month"])
    assert {r.account_id: r.outflow_amount for r in again.collect()} == {1: D(-2101), 2: D(0), 9: D(0)}
    assert streams([])[1:] == (balances, flows, alerts)


def test_an_alert_is_raised_once(spark):
    at = dt.datetime(2019, 1, 1)
    schema = S.WITHDRAWAL_COLUMNS + ", batch_id long"
    day = lambda *parts: spark.createDataFrame(
        [(i, 1, DAY("2019-01-01"), D(m), at + dt.timedelta(hours=i), DAY("2019-01-01"), b) for i, m, b in parts], schema)
    found = lambda df, batch: [(r.first_alert_at.hour, r.first_time) for r in S.days_over_limit(df, 100, batch).collect()]
    assert found(day((1, 100, 0)), 0) == []
    assert found(day((1, 100, 0), (2, 1, 1), (3, 5, 1)), 1) == [(2, True)]
    assert found(day((1, 100, 0), (2, 1, 1), (3, 5, 2)), 2) == [(2, False)]
