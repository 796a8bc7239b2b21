"""Refreshes over a small bank made up for the tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from starfold.plans import analytics, history, refresh, star_reports, warehouse
from starfold.sources.bank import open_sources
from starfold.sources.store import Warehouse
from tests.small_bank import DAY, LEDGER, account, write, write_ledger


def months(fact):
    return sorted((r.AccountKey, str(r.DateKey), r.CurrentBalance, r.InflowTransactionsQuantity, r.OutflowTransactionsQuantityATM)
                  for r in fact.collect())


FIRST = [(1, "2019-01-31", D("880.00"), 2, 1), (1, "2019-03-31", D("860.00"), 0, 1),
         (2, "2019-01-31", None, 0, 0), (2, "2019-02-28", D("0.00"), 0, 0)]


def test_two_refreshes_and_a_version_change(spark, bank):
    sources, wh = open_sources(spark, bank), Warehouse(spark, f"{bank}/wh")
    assert refresh.start_state(sources, wh, DAY("2019-03-31")) == DAY("2019-03-31")
    assert months(warehouse.read_fact(wh)) == FIRST
    run = refresh.refresh_fact(sources, wh, DAY("2019-04-10"))
    assert run == (DAY("2019-03-31"), 1, 0, 1, 0)
    april = (1, "2019-04-30", D("1170.00"), 1, 0)
    assert months(warehouse.read_fact(wh)) == sorted(FIRST + [april])
    now = dt.datetime(2019, 5, 1)
    refresh.daily_refresh(sources, wh, DAY("2019-04-30"), now)
    assert months(warehouse.read_fact(wh)) == sorted(FIRST + [april, (4, "2019-04-30", D("1070.00"), 1, 1)])
    dim = sorted(tuple(r) for r in wh.read(history.ACCOUNT_DIM).select(
        "AccountKey", "AccountID", "AccountNumber", "AllowedOverdraft", "ModifiedDate").collect())
    assert dim == [(1, 1, "410123456789014", D("1000.00"), now), (2, 2, "a-2", None, now), (3, 3, "A-3", D("500.00"), None),
                   (4, 1, "410123456789014", D("286000.00"), now), (5, 4, "A-4", D("50.00"), now)]


def test_catch_up_runs_days_that_the_mark_has_passed(spark, bank):
    ahead = (13, 2, "2019-04-01", "7", 2, "2019-03-30")  # scheduled: it moves the first mark to the end of April
    write_ledger(spark, bank, [*LEDGER, ahead])
    days, now = ["2019-04-10", "2019-04-30"], "2019-05-01"
    whole = months(refresh.refresh_catch_up(spark, bank, f"{bank}/a", "2019-03-31", days, now))
    for day in days:  # one by one, as after a stop between workdays
        stopped = months(refresh.refresh_catch_up(spark, bank, f"{bank}/b", "2019-03-31", [day], now))
    assert whole == stopped and (4, "2019-04-30", D("1070.00"), 1, 1) in whole
    log = [refresh.applied_workdays(Warehouse(spark, f"{bank}/{w}")) for w in "ab"]
    assert log[0] == log[1] and [(str(r[0]), str(r[2])) for r in log[0]] == [("2019-04-10", "2019-04-30"), ("2019-04-30", "2019-04-10")]
    refresh.refresh_catch_up(spark, bank, f"{bank}/b", "2019-03-31", days, "2020-01-01")
    assert refresh.applied_workdays(Warehouse(spark, f"{bank}/b")) == log[1]


def test_reports_follow_changed_sources_and_parameters(spark, bank):
    total = lambda: sum(r.fact_rows for r in star_reports.fact_control_totals(spark, bank).collect())
    before = total()
    write_ledger(spark, bank, LEDGER[:4])
    assert (before, total()) == (5, 1)
    stamps = lambda now: {r.ModifiedDate for r in history.account_extract_replay(spark, bank, now=now).collect()} - {None}
    assert [stamps("2020-01-01"), stamps("2021-01-01")] == [{dt.datetime(2020, 1, 1)}, {dt.datetime(2021, 1, 1)}]


def test_failed_check_leaves_the_stored_star(spark, bank, monkeypatch):
    wh = Warehouse(spark, f"{bank}/wh")
    warehouse.full_load(open_sources(spark, bank), wh, with_calendar=False)
    before = months(warehouse.read_fact(wh))

    def fail(*_):
        raise ValueError("made up")
    monkeypatch.setattr(warehouse, "check_star", fail)
    write(spark, bank, "accounts", [account(2, "A-2", None)])
    with pytest.raises(ValueError, match="made up"):
        warehouse.full_load(open_sources(spark, bank), wh, with_calendar=False)
    assert months(warehouse.read_fact(wh)) == before and wh.read("dimension/account").count() == 3


def test_audit_stamp_ignores_the_session_time_zone(spark, bank):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        dim = history.account_scd_apply(spark, bank, f"{bank}/wh", "2019-04-30", "2019-05-01")
        assert {r.ModifiedDate for r in dim.collect()} == {None, dt.datetime(2019, 5, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_every_account_has_a_forecast(spark, bank):
    write_ledger(spark, bank, [*LEDGER, (14, 1, "2031-01-01", "-9", 2, "2019-04-21")])  # dated far ahead
    got = {r.account_id: r for r in analytics.account_outflow_forecast(spark, bank).collect()}
    assert set(got) == {1, 2, 3} and got[1].last_outflow == 100 and str(got[1].forecast_month) == "2019-05-01"
    assert got[1].forecast_outflow == round((100 + 20.005 / 2 + 250 / 8) / (2 - 2 ** -11), 2) and got[3].forecast_outflow == 0


APRIL = ("2019-04-30", D("1070.00"), 1, 1)


def test_a_refresh_by_account_leaves_one_row_a_month(spark, bank):
    sources, wh = open_sources(spark, bank), Warehouse(spark, f"{bank}/wh")
    refresh.start_state(sources, wh, DAY("2019-03-31"))
    refresh.refresh_fact(sources, wh, DAY("2019-04-10"))
    refresh.daily_refresh(sources, wh, DAY("2019-04-30"), dt.datetime(2019, 5, 1), by_business_key=True)
    assert months(warehouse.read_fact(wh)) == sorted([*FIRST, (4, *APRIL)])


def test_touched_months_are_found_and_computed_anew(spark, bank):
    days = ("2019-03-31", "2019-04-30")
    assert [tuple(r) for r in refresh.touched_account_months(spark, bank, *days).collect()] == [(1, DAY("2019-04-30"), 2)]
    (row,) = refresh.account_month_recompute(spark, bank, *days).collect()
    assert (row.AccountID, row.CurrentBalance, row.InflowAmount, row.OutflowAmount, row.OutflowAmountATM) == (1, D("1070.00"), 300, -100, -100)
