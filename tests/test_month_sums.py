"""Sums of ledger rows by account and month: copies count once, and rows are shuffled before any are grouped."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starfold.operators.ledger import distinct_ledger, month_totals, monthly_flows
from starfold.plans import ingest
from starfold.plans.analytics import approx_heavy_accounts
from starfold.plans.charges import average_balances
from starfold.plans.history import account_extract_replay
from starfold.plans.reconciliation import ledger_fact_reconciliation
from starfold.plans.regions import roll_up_periods
from starfold.plans.star_reports import account_month_dense_snapshot
from starfold.sources.bank import open_sources


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def steps_before_shuffle(df):
    """The steps from each scan of the ledger up to its first shuffle."""
    lines, found = physical(df).splitlines(), []
    for i, line in enumerate(lines):
        if "FileScan" in line and "transaction_date#" in line:
            start = next(j for j in range(i, -1, -1) if "Exchange hashpartitioning" in lines[j])
            found.append("\n".join(lines[start:i]))
    assert found
    return found


def grouped_before_shuffle(df):
    return any("Aggregate" in steps for steps in steps_before_shuffle(df))


def test_months_are_added_up_where_copies_meet(spark, bank):
    flows = monthly_flows(open_sources(spark, bank).ledger_entries.withColumn("is_atm", F.lit(False)))
    assert physical(flows).count("Exchange hashpartitioning") == 1
    found = {(r["AccountID"], str(r["DateKey"])): (r["_net"], r["OutflowTransactionsQuantity"]) for r in flows.collect()}
    assert found[1, "2019-03-31"] == (Decimal("-10.005"), 1)  # the copy of row 6 counts once
    assert found[2, "2019-01-31"] == (None, 0)


def test_month_totals_shuffle_the_ledger_once(spark, bank):
    s = open_sources(spark, bank)
    totals = month_totals(s.ledger_entries, s.locations, s.location_types)
    assert not grouped_before_shuffle(totals)
    march = totals.filter((F.col("account_id") == 1) & (F.col("month") == F.lit(dt.date(2019, 3, 1)))).first()
    assert (march["entries"], march["net_amount"]) == (2, Decimal("-10.005"))


def test_reconciliation_groups_after_the_shuffle(spark, bank, scratch):
    assert not grouped_before_shuffle(ledger_fact_reconciliation(spark, bank, scratch))


def test_heavy_accounts_group_after_the_shuffle(spark, bank):
    assert not grouped_before_shuffle(approx_heavy_accounts(spark, bank))


def test_average_balances_group_after_the_shuffle(spark, bank, scratch):
    s = open_sources(spark, bank)
    assert not grouped_before_shuffle(average_balances(
        s.ledger_entries, s.accounts, account_extract_replay(spark, bank, scratch), dt.date(2019, 4, 30)))


def test_ingest_drops_copies_after_the_shuffle(spark, bank, scratch, monkeypatch):
    kept, store = [], ingest.checkpoint
    monkeypatch.setattr(ingest, "checkpoint", lambda df: kept.append(df) or store(df))
    stored = ingest.ledger_file_ingest(spark, bank, scratch)
    assert not grouped_before_shuffle(kept[0])
    assert stored.count() == stored.select("id").distinct().count() == 11
    assert not grouped_before_shuffle(distinct_ledger(open_sources(spark, bank).ledger_entries))


def test_dense_snapshot_reads_the_ledger_once(spark, bank):
    dense = account_month_dense_snapshot(spark, bank, "2019-06-30")
    assert len(steps_before_shuffle(dense)) == 1
    found = [(str(r["DateKey"])[:7], r["CurrentBalance"], r["InflowAmount"], r["active"])
             for r in dense.filter("AccountID = 1").orderBy("DateKey").collect()]
    assert [f[0] for f in found] == ["2019-01", "2019-02", "2019-03", "2019-04", "2019-05", "2019-06"]
    assert found[1] == ("2019-02", Decimal("880.00"), 0, False)
    assert found[3][2:] == (300, True) and found[5] == ("2019-06", found[3][1], 0, False)


def test_customers_are_not_repeated_for_each_period(spark):
    months = spark.sql("""select last_day(make_date(2019 + i div 12, i % 12 + 1, 1)) DateKey, c CustomerID, 1 CurrencyID, if(i < 7 + c, 'North', 'South') Region,
        1.5 InflowAmount, -1.0 OutflowAmount, 2.0 CurrentBalance, i % 5 = c active from (select explode(sequence(0, 17)) i), (select explode(array(1, 2)) c)""")
    periods = roll_up_periods(months)
    shuffles = [line for line in physical(periods).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("CustomerID" in line and "period" in line for line in shuffles)
    found = {(r["period"], str(r["period_end"]), r["Region"]): r["active_customers"] for r in periods.collect()}
    assert found["quarter", "2019-03-31", "North"] == found["quarter", "2019-03-31", None] == 2  # February and March
    assert found["month", "2019-02-28", None] == 1 and found["month", "2019-01-31", None] == 0
    assert found["year", "2019-12-31", "South"] == 1 and found["year", "2020-12-31", None] == 2
