"""Releases, stored monthly totals and workday rejects over the small bank made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starfold.operators.checks import assert_all_references, duplicate_keys
from starfold.operators.ledger import add_totals, month_totals
from starfold.operators.skew import hot_keys, join_beside_hot
from starfold.plans import history, late_keys, refresh, releases, totals, warehouse
from starfold.sources.bank import open_sources
from starfold.sources.store import Warehouse
from tests.small_bank import DAY, LEDGER, account, write, write_ledger
from tests.test_refresh import FIRST, months


def test_totals_do_not_depend_on_how_rows_arrive(spark, bank):
    run = lambda name, days: {tuple(r)[:2]: tuple(r)[2:] for r in totals.account_month_net_store(
        spark, bank, f"{bank}/{name}", "2019-01-20", days).collect()}
    whole, daily = run("a", ["2019-05-01"]), run("b", ["2019-03-31", "2019-04-10", "2019-05-01"])
    assert {k: v[:-1] for k, v in whole.items()} == {k: v[:-1] for k, v in daily.items()}
    march = (1, DAY("2019-03-01"))  # its last row was recorded in April; the copy of another one counts once
    assert daily[march] == (2, D("-10.005"), 1, 10, 1, D("-20.005"), 1, D("-20.005"), DAY("2019-04-10"))
    assert daily[2, DAY("2019-01-01")][:2] == (1, None) and (99, DAY("2019-01-01")) in daily and (1, DAY("1999-12-01")) in daily
    write_ledger(spark, bank, LEDGER[:3])  # days that are stored aren't read again
    assert run("b", ["2019-03-31", "2019-05-01"]) == daily


def test_months_before_the_touched_ones_are_added_up(spark, bank):
    sources, wh = open_sources(spark, bank), Warehouse(spark, f"{bank}/a")
    totals.store_arrivals(sources, wh, DAY("2019-03-31"))
    accounts = spark.createDataFrame([(1,)], "account_id long")
    got = {r.month: (r.entries, r.net_amount) for r in totals.totals_dated_by(sources, wh, DAY("2019-04-10"), accounts, DAY("2019-04-01")).collect()}
    assert got == {DAY("2019-03-01"): (7, D("869.995")), DAY("2019-04-01"): (1, D(300))}


def test_atm_lookup_reads_the_ledger_once(spark, bank):
    sources = open_sources(spark, bank)
    plan = month_totals(sources.ledger_entries, sources.locations, sources.location_types)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("recorded_at") <= 1 and "Union" not in plan


def test_merged_totals_stay_the_same(spark, bank):
    sources, one, many = open_sources(spark, bank), Warehouse(spark, f"{bank}/a"), Warehouse(spark, f"{bank}/b")
    for day in ("2019-01-31", "2019-02-28", "2019-03-31", "2019-04-30"):
        totals.store_arrivals(sources, one, DAY(day), most_parts=1)
        totals.store_arrivals(sources, many, DAY(day))
    assert len(one.parts(totals.TOTALS)) == 1 and len(many.parts(totals.TOTALS)) == 4
    for day in ("2019-02-15", "2019-03-31", "2019-05-10"):
        a, b = ({tuple(r) for r in add_totals(totals.totals_known_at(sources, wh, DAY(day))).collect()} for wh in (one, many))
        assert a == b and a


def test_a_stopped_run_leaves_the_last_release(spark, bank, monkeypatch):
    sources, wh = open_sources(spark, bank), Warehouse(spark, f"{bank}/wh")

    def stop(*_):
        raise RuntimeError("made up")
    monkeypatch.setattr(refresh, "seed_mark", stop)
    with pytest.raises(RuntimeError):
        refresh.start_state(sources, wh, DAY("2019-03-31"))
    assert not refresh.has_state(wh) and not wh.has("dimension/customer")
    monkeypatch.undo()
    refresh.start_state(sources, wh, DAY("2019-03-31"))
    state = lambda w: (months(warehouse.read_fact(w)), refresh.read_mark(w), w.read(history.ACCOUNT_DIM).count(), w.parts(totals.TOTALS))
    before = state(wh)
    monkeypatch.setattr(refresh, "record_workday", stop)  # after the dimension, fact, rejects and mark are stored
    with pytest.raises(RuntimeError):
        refresh.daily_refresh(sources, wh, DAY("2019-04-30"), dt.datetime(2019, 5, 1))
    assert before == state(wh) == state(Warehouse(spark, f"{bank}/wh")) and before[0] == FIRST
    monkeypatch.undo()
    refresh.daily_refresh(sources, wh, DAY("2019-04-30"), dt.datetime(2019, 5, 1))
    assert state(wh)[0] == sorted([*FIRST, (4, "2019-04-30", D("1070.00"), 1, 1)]) and state(wh)[1:3] == (DAY("2019-04-30"), 5)


def test_rows_dated_ahead_wait_for_their_day(spark, bank):
    write_ledger(spark, bank, [*LEDGER, (13, 1, "2019-04-29", "7", 2, "2019-04-09"), (14, 2, "2019-05-02", "8", 2, "2019-04-09")])
    sources, wh = open_sources(spark, bank), Warehouse(spark, f"{bank}/wh")
    accounts = spark.createDataFrame([(1,), (2,)], "account_id long")
    totals.store_arrivals(sources, wh, DAY("2019-04-10"))
    april = lambda day: {(r.account_id, r.net_amount) for r in totals.totals_dated_by(sources, wh, DAY(day), accounts).collect() if r.month >= DAY("2019-04-01")}
    assert april("2019-04-10") == {(1, 300)} and april("2019-04-30") == {(1, 207)} and april("2019-05-02") == {(1, 207), (2, 8)}


def test_rejects_of_every_workday_stay_readable(spark, bank):
    day = {"extract_date": DAY("2019-04-05")}
    write(spark, bank, "account_extracts", [account(1, "A-1", "1000", **day), account(2, "A-2", None, customer_id=77, **day)])
    write(spark, bank, "account_holder_extracts", [{"id": 77, "extract_date": DAY("2019-04-15")}])
    write_ledger(spark, bank, [*LEDGER, (13, 2, "2019-04-06", "7", 2, "2019-04-06"), (14, 2, "2019-05-02", "8", 2, "2019-05-02")])
    days = ["2019-04-10", "2019-05-10"]
    run = lambda name, days: sorted((str(r.workday), r.AccountID, str(r.DateKey), r.CurrentBalance, r.customer_missing, r.account_missing, r.recoverable)
                                    for r in releases.workday_fact_rejects(spark, bank, f"{bank}/{name}", "2019-03-31", days).collect())
    want = [("2019-04-10", 2, "2019-04-30", 7, True, False, True), ("2019-05-10", 2, "2019-05-31", 15, True, False, True)]
    assert run("a", days) == want
    run("b", days[:1])
    assert run("b", days) == want


def test_rejects_of_refreshes_are_recovered(spark, bank):
    day = {"extract_date": DAY("2019-04-05")}
    write(spark, bank, "account_extracts", [account(1, "A-1", "1000", **day), account(2, "A-2", None, customer_id=77, **day)])
    write(spark, bank, "account_holder_extracts", [{"id": 77, "extract_date": DAY("2019-04-15")}])
    april, may = (13, 2, "2019-04-06", "7", 2, "2019-04-06"), (14, 2, "2019-05-02", "8", 2, "2019-05-02")
    write_ledger(spark, bank, [*LEDGER, april, may, (15, 2, "2019-05-20", "-3", 2, "2019-05-20")])
    root, wh = f"{bank}/wh", Warehouse(spark, f"{bank}/wh")
    run = lambda: sorted((str(r.DateKey), r.CurrentBalance) for r in late_keys.fact_reject_recovery(spark, bank, root, "2019-05-31").collect())
    refresh.refresh_catch_up(spark, bank, root, "2019-03-31", ["2019-04-10", "2019-05-10"])
    before = warehouse.read_fact(wh).count()
    for _ in range(2):
        assert run() == [("2019-04-30", 7), ("2019-05-31", 15)]
        assert warehouse.read_fact(wh).count() == before + 2
    refresh.refresh_catch_up(spark, bank, root, "2019-03-31", ["2019-05-31"])  # rejects newer figures for May
    assert run() == [("2019-04-30", 7), ("2019-05-31", 12)]
    fact = warehouse.read_fact(wh)
    assert fact.count() == fact.select("AccountDetailsKey").distinct().count() == before + 2


def test_releases_keep_what_they_reported(spark, bank):
    days = ["2019-04-10", "2019-04-30"]
    run = lambda **more: {(str(r.release_date), str(r.DateKey)): (r.fact_rows, r.inflow_amount) for r in releases.warehouse_release_totals(
        spark, bank, f"{bank}/wh", "2019-03-31", days, **more).collect()}
    got = run()
    assert {k: v for k, v in got.items() if k[1] == "2019-04-30"} == {(days[0], "2019-04-30"): (1, 300), (days[1], "2019-04-30"): (2, 600)}
    assert all(got[day, "2019-01-31"] == (2, 1030) for day in ["2019-03-31", *days]) and {k[0] for k in run(keep=1)} == {days[1]}


def test_late_rows_are_found_and_repaired(spark, bank):
    late = (13, 1, "2019-02-10", "500", 2, "2019-04-09")  # dated before the mark, recorded after it
    write_ledger(spark, bank, [*LEDGER, late])
    days = ["2019-04-30"]
    wrong = refresh.incremental_full_consistency(spark, bank, f"{bank}/a", "2019-03-31", days).collect()
    assert {(r.AccountID, str(r.DateKey), r.rows_a, r.rows_b) for r in wrong} == {(1, "2019-02-28", 0, 1), (1, "2019-03-31", 1, 1)}
    fact = refresh.fact_mark_rewind_refresh(spark, bank, f"{bank}/b", "2019-03-31", days[0], "2019-01-31")
    assert (4, "2019-02-28", D("1380.00"), 1, 0) in months(fact) and (4, "2019-03-31", D("1370.00"), 1, 1) in months(fact)


def test_checks_in_one_pass(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, "a", None), (2, "b", "b"), (2, "b", "b"), (3, None, None), (None, "x", "y")], "id long, p string, q string")
    assert {tuple(r) for r in duplicate_keys(rows, ["id"]).collect()} == {(1, 2, False), (2, 2, True), (None, 1, True)}
    parent = lambda *ids: spark.createDataFrame([(i,) for i in ids], "key long")
    child = spark.createDataFrame([(1, 5), (2, None)], "a long, b long")
    assert_all_references(child, [("a", parent(1, 2), "key"), ("b", parent(5), "key")], "child")
    with pytest.raises(ValueError, match="'b', '5'"):
        assert_all_references(child, [("a", parent(1, 2, 5), "key"), ("b", parent(1, 2), "key")], "child")


def test_hot_keys_join_where_they_are(spark):
    rows = spark.createDataFrame([(i, 7 if i % 3 else i, i) for i in range(90)] + [(90, None, 5)], "id long, k long, at long")
    lookup = spark.createDataFrame([(7, 0, 50, "a"), (7, 50, 80, "b"), (3, 0, 99, "c"), (None, 0, 99, "d")], "k long, low long, high long, v string")
    hot = hot_keys(rows.groupBy("k").agg(F.count("*").alias("n")), "n", 10)
    assert [r.k for r in hot.collect()] == [7]
    got = join_beside_hot(rows, lookup, hot, ["k"], (F.col("low") <= F.col("at")) & (F.col("at") < F.col("high")))
    want = {(i, "c" if i == 3 else None if i % 3 == 0 else "a" if i < 50 else "b" if i < 80 else None) for i in range(91)}
    assert {(r.id, r.v) for r in got.collect()} == want and got.count() == 91
