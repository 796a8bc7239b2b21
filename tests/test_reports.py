"""Reports over the small bank and over ledgers made up for one question, with results worked out by hand."""

from decimal import Decimal as D
from fractions import Fraction

import pytest

from starfold.plans import analytics, charges, history, ledger_reports, regions, star_reports, warehouse
from tests.small_bank import DAY, LEDGER, account, write, write_ledger

JAN, FEB, MAR, APR = map(DAY, ("2019-01-31", "2019-02-28", "2019-03-31", "2019-04-30"))


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_full_load_reports_the_size_of_each_table(spark, bank):
    assert rows(warehouse.warehouse_full_load(spark, bank)) == [
        ("account", 3, 0), ("account_details", 5, 0), ("currency", 1, 0), ("customer", 1, 0), ("date", 10958, 0), ("employee", 1, 0)]


def test_reports_over_the_fact(spark, bank):
    assert rows(star_reports.atm_outflow_share_by_month(spark, bank)) == [(JAN, 2, 1, 0.5, 0.8), (MAR, 1, 1, 1.0, 1.0), (APR, 1, 1, 1.0, 1.0)]
    assert rows(star_reports.balance_month_change(spark, bank), "AccountKey", "DateKey", "months_gap", "change") == [
        (1, JAN, None, None), (1, MAR, 2, D("-10.00")), (1, APR, 1, D("200.00")), (2, JAN, None, None), (2, FEB, 1, None)]
    assert rows(star_reports.customer_month_balances(spark, bank).drop("CustomerKey", "CurrencyKey")) == [
        (JAN, 2, D(880), D(1030), D(-250)), (FEB, 1, D(0), D(0), D(0)), (MAR, 1, D(870), D(10), D("-20.005")), (APR, 1, D(1070), D(300), D(-100))]
    assert rows(star_reports.employee_portfolio_month(spark, bank).drop("EmployeeKey", "JobTitle")) == [
        (JAN, 2, 4, D(1280)), (FEB, 1, 0, D(0)), (MAR, 1, 2, D("30.005")), (APR, 1, 2, D(400))]
    assert rows(star_reports.region_month_flows(spark, bank))[0] == ("M", "M", JAN, 2, D(1030), 2, D(-250), 1, D(-200))


def test_overdraft_breaches_follow_the_limit_of_the_day(spark, bank):
    write_ledger(spark, bank, [*LEDGER, (20, 1, "2019-02-10", "-2000", 2, "2019-02-10"), (21, 1, "2019-04-25", "-5000", 2, "2019-04-25")])
    got = rows(star_reports.overdraft_breaches(spark, bank), "AccountID", "DateKey", "overdraft_limit", "excess")
    assert got[0] == (1, FEB, D(1000), D(120)) and [r[1] for r in got] == [FEB, MAR]  # from April 30 on, the limit is 286,000


def test_dense_snapshot_fills_quiet_months(spark, bank):
    got = rows(star_reports.account_month_dense_snapshot(spark, bank, "2019-04-30"), "AccountID", "DateKey", "CurrentBalance", "OutflowAmount", "active")
    assert got == [(1, JAN, D(880), D(-250), True), (1, FEB, D(880), D(0), False), (1, MAR, D(870), D("-20.005"), True), (1, APR, D(1070), D(-100), True),
                   (2, JAN, None, D(0), True), (2, FEB, D(0), D(0), True), (2, MAR, D(0), D(0), False), (2, APR, D(0), D(0), False)]


def test_rows_that_break_a_limit_are_named(spark, bank):
    write(spark, bank, "accounts", [account(1, "A-1", "1"), account(5, "N" * 60, "1")])
    assert rows(star_reports.dimension_conformance_check(spark, bank), "source_table", "id") == [("accounts", 5)]


def test_balances_over_time(spark, bank):
    write_ledger(spark, bank, [(1, 1, "2020-09-10", "-5", 2, "2020-09-10"), (2, 1, "2020-11-10", "10", 2, "2020-11-10"),
                               (3, 2, "2020-07-01", "3", 2, "2020-07-01")])
    autumn, year_end = DAY("2020-09-30"), DAY("2020-12-31")
    assert rows(ledger_reports.negative_balance_streaks(spark, bank)) == [(1, autumn, DAY("2020-10-31"), 2, D(-5))]
    assert set(rows(ledger_reports.quarter_end_balances(spark, bank))) == {
        (1, autumn, D(-5), True), (1, year_end, D(5), True), (2, autumn, D(3), True), (2, year_end, D(3), False)}


def test_ledger_rows_get_calendar_keys_and_samples(spark, bank):
    days = {r.id: (r.Weekday, r.IsWeekend, r.WeekOfYear, r.ISOWeekOfYear, r.LastDayOfMonth)
            for r in ledger_reports.ledger_calendar_enrich(spark, bank).collect()}
    assert len(days) == 12 and days[1] == (None,) * 5 and days[2] == (3, False, 1, 1, JAN) and days[6][:4] == (1, True, 11, 10)
    keyed = ledger_reports.surrogate_key_assign(spark, bank, after=100).orderBy("row_key").collect()
    assert [r.row_key for r in keyed] == list(range(101, 114)) and [r.id for r in keyed] == [1, 2, 3, 4, 5, 6, 6, 10, 11, 12, 7, 8, 9]
    drawn = [set(r.id for r in ledger_reports.sampled_ledger_audit(spark, bank, f).collect()) for f in (0, 0.5, 1)]
    assert drawn[0] == set() and drawn[1] < drawn[2] == set(range(1, 13))


def test_sketches_are_exact_on_few_rows(spark, bank):
    assert rows(analytics.approx_balance_quantiles(spark, bank, "2019-04-30")) == [(1, 2, D(0), D(0), D("1069.995"), D("1069.995"))]
    heavy = rows(analytics.approx_heavy_accounts(spark, bank, 0.6))
    assert (DAY("2019-01-01"), 1, 4, 6) in heavy and (DAY("2019-01-01"), 2, 1, 6) not in heavy
    assert (DAY("2019-01-01"), 3) in rows(analytics.approx_active_accounts_month(spark, bank))


def test_each_signal_can_flag_a_row(spark, bank):
    usual = [(i, 1, "2019-01-05", str(-10 - i % 7), 2, "2019-01-05") for i in range(1200)]
    odd = [(2000, 1, "2019-01-05", "-900000", 2, "2019-01-05"), (2001, 1, "2019-01-05", "-12", 1, "2019-01-05"),
           (2002, 1, "2019-01-05", "-12", 2, "2019-06-05")]
    write_ledger(spark, bank, usual + odd)
    got = analytics.ledger_amount_anomaly_score(spark, bank)
    assert got.count() == 1203 and rows(got.where("flagged"), "id") == [(2000,), (2001,), (2002,)]


def test_one_trip_stands_out_in_a_small_account(spark, bank):
    home = [(i, 1, "2019-01-05", "-10", 2, "2019-01-05") for i in range(49)]
    traveller = [(100 + i, 2, "2019-01-05", "-10", 1 + i % 3, "2019-01-05") for i in range(50)]
    write_ledger(spark, bank, [*home, (50, 1, "2019-01-05", "-10", 3, "2019-01-05"), *traveller, (200, 3, "2019-01-05", "-10", None, "2019-01-05")])
    got = analytics.ledger_amount_anomaly_score(spark, bank)
    assert got.count() == 101 and rows(got.where("flagged"), "id", "location_rarity") == [(50, 3.5)]


def test_forecasts_ignore_what_came_later(spark, bank):
    before = [(i, 1, f"2019-{i:02d}-05", str(-i), 2, f"2019-{i:02d}-05") for i in range(1, 13)]
    errors = []
    for later in ([], [(20, 1, "2020-01-20", "-7", 2, "2020-01-20"), (21, 1, "2019-12-20", "5", 2, "2020-02-01")]):
        write_ledger(spark, bank, before + later)
        errors.append(rows(analytics.outflow_forecast_backtest(spark, bank, months=1))[0])
    guess = round(sum((12 - i) * 0.5 ** i for i in range(12)) / sum(0.5 ** i for i in range(12)), 2)
    assert errors == [(DAY("2020-01-01"), 1, 1, D(0), D(12), guess), (DAY("2020-01-01"), 1, 1, D(7), D(5), pytest.approx(guess - 7))]


def test_average_balances_equal_a_walk_through_all_days(spark, bank):
    write_ledger(spark, bank, [*LEDGER, (30, 1, "2019-02-10", "-2500.015", 2, "2019-02-10"), (31, 1, "2019-03-02", "900", 2, "2019-03-02"),
                               (32, 2, "2019-04-29", "-0.01", 2, "2019-04-29"), (33, 1, "2019-05-01", "9", 2, "2019-05-01")])
    ledger = {r.id: r for r in spark.read.parquet(f"{bank}/ledger_entries.parquet").collect()}.values()
    versions = history.account_extract_replay(spark, bank).collect()
    want = []
    for who in (1, 2):
        for end in (JAN, FEB, MAR, APR):
            days = [end.replace(day=n) for n in range(1, end.day + 1)]
            balances = [sum(r.amount or 0 for r in ledger if r.account_id == who and r.transaction_date <= day) for day in days]
            limits = [sum(v.AllowedOverdraft or 0 for v in versions if v.AccountID == who and v.ValidFrom <= day < v.ValidTo) for day in days]
            mean = (Fraction(sum(balances)) / len(days) * 100)
            cents = int(abs(mean) + Fraction(1, 2)) * (1 if mean >= 0 else -1)
            want.append((who, end, D(cents) / 100, min(balances), sum(b < 0 for b in balances), sum(b < -k for b, k in zip(balances, limits))))
    got = rows(charges.account_month_average_balance(spark, bank, through="2019-04-30"))
    assert got == want and got[1][4:] == (19, 19) and got[3][5] < got[3][4]  # the limit is raised on April 30


def test_regions_add_up_and_customers_count_once(spark):
    months = spark.createDataFrame(
        [(JAN, 1, 7, "North", D(5), D(-1), D(10), True), (JAN, 1, 7, "North", D(1), D(0), None, False), (FEB, 1, 7, "South", D(2), D(0), D(12), True),
         (MAR, 1, 7, "South", D(0), D(0), D(12), False), (MAR, 2, 7, None, D(3), D(-3), D(4), True), (APR, 1, 7, "South", D(0), D(0), None, False)],
        "DateKey date, CustomerID long, CurrencyID long, Region string, InflowAmount decimal(18,6), OutflowAmount decimal(18,6), "
        "CurrentBalance decimal(18,2), active boolean")
    got = {(r.period, r.period_end, r.Region, r.all_regions): tuple(r)[5:] for r in regions.roll_up_periods(months).collect()}
    june = DAY("2019-06-30")
    assert {k[2:]: v for k, v in got.items() if k[:2] == ("quarter", MAR)} == {
        ("North", False): (D(6), D(-1), None, 1), ("South", False): (D(2), D(0), D(12), 1), (None, False): (D(3), D(-3), D(4), 1),
        (None, True): (D(11), D(-4), D(16), 2)}
    assert got["month", JAN, "North", False] == (D(6), D(-1), D(10), 1) and got["quarter", june, None, True] == (D(0), D(0), None, 0)
    assert got["year", DAY("2019-12-31"), None, True] == (D(11), D(-4), None, 2) and len(got) == 19
