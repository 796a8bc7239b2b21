"""Small hand-made scenarios with results worked out by hand.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from starfold.functions.dates import BEGINNING, OPEN_END
from starfold.operators.scd import apply_scd
from starfold.plans.facts import account_keys, build_fact

LEDGER = "id long, account_id long, transaction_date date, amount decimal(18,6), " \
         "location_id long, recorded_at timestamp"


def _day(s):
    return dt.date.fromisoformat(s)


def test_monthly_fact_scenario(spark):
    t = dt.datetime(2019, 1, 1)
    ledger = spark.createDataFrame([
        (1, 1, _day("1999-12-31"), D("100"), 2, t),
        (2, 1, _day("2019-01-01"), D("1000"), 2, t),
        (3, 1, _day("2019-01-15"), D("-200"), 1, t),
        (4, 1, _day("2019-01-15"), D("-50"), None, t),
        (5, 1, _day("2019-01-31"), D("30"), 1, t),
        (6, 1, _day("2019-03-10"), D("-20.005"), 3, t),
        (6, 1, _day("2019-03-10"), D("-20.005"), 3, t),  # a re-delivered copy
        (7, 2, _day("2019-01-20"), None, 2, t),
        (8, 2, _day("2019-02-05"), D("0"), 2, t),
        (9, 99, _day("2019-01-10"), D("5"), 2, t),
    ], LEDGER)
    accounts = spark.createDataFrame(
        [(i, f"A-{i}", D("0"), 10 + i, 20, 30) for i in (1, 2, 3)],
        "id long, account_number string, allowed_overdraft decimal(18,2), customer_id long, "
        "currency_id long, employee_id long")
    locations = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, 3, None)],
                                      "id long, location_type_id long, city_id long")
    types = spark.createDataFrame([(1, "ATM"), (2, "Branch"), (3, "atm ")], "id long, name string")
    cust = spark.createDataFrame([(11, 1), (12, 2), (13, 3)], "CustomerID long, CustomerKey int")
    cur = spark.createDataFrame([(20, 1)], "CurrencyID long, CurrencyKey int")
    emp = spark.createDataFrame([(30, 1)], "EmployeeID long, EmployeeKey int")
    acc = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "AccountID long, AccountKey int")
    keys = account_keys(accounts, cust, cur, emp, acc)
    fact, rejects = build_fact(ledger, locations, types, keys)
    got = sorted((r["AccountDetailsKey"], r["AccountKey"], str(r["DateKey"]), r["CurrentBalance"],
                  r["InflowTransactionsQuantity"], r["InflowAmount"],
                  r["OutflowTransactionsQuantity"], r["OutflowAmount"],
                  r["OutflowTransactionsQuantityATM"], r["OutflowAmountATM"])
                 for r in fact.collect())
    z = D("0")
    assert got == [
        (1, 1, "2019-01-31", D("880.00"), 2, D("1030"), 2, D("-250"), 1, D("-200")),
        (2, 1, "2019-03-31", D("860.00"), 0, z, 1, D("-20.005"), 1, D("-20.005")),
        (3, 2, "2019-01-31", None, 0, z, 0, z, 0, z),
        (4, 2, "2019-02-28", D("0.00"), 0, z, 0, z, 0, z),
    ]
    assert rejects.count() == 0


def test_scd_scenario(spark):
    dim = spark.createDataFrame(
        [(1, 1, "A-1", D("1000.00"), BEGINNING, OPEN_END, None),
         (2, 2, "A-2", None, BEGINNING, OPEN_END, None),
         (3, 3, "A-3", D("500.00"), BEGINNING, OPEN_END, None)],
        "AccountKey int, AccountID long, AccountNumber string, AllowedOverdraft decimal(18,2), "
        "ValidFrom date, ValidTo date, ModifiedDate timestamp_ntz")
    source = spark.createDataFrame(
        [(1, "410123456789014", D("286000.00")), (2, "a-2", D("0.00")), (4, "A-4", D("50.00"))],
        "AccountID long, AccountNumber string, AllowedOverdraft decimal(18,2)")
    workday, now = dt.date(2019, 4, 30), dt.datetime(2019, 4, 30, 23, 0)
    got = sorted(tuple(r) for r in apply_scd(dim, source, workday, now).collect())
    assert got == [
        (1, 1, "410123456789014", D("1000.00"), BEGINNING, workday, now),
        (2, 2, "a-2", None, BEGINNING, OPEN_END, now),
        (3, 3, "A-3", D("500.00"), BEGINNING, OPEN_END, None),
        (4, 1, "410123456789014", D("286000.00"), workday, OPEN_END, now),
        (5, 4, "A-4", D("50.00"), workday, OPEN_END, now),
    ]
    again = apply_scd(apply_scd(dim, source, workday, now), source, workday, now)
    assert sorted(tuple(r) for r in again.collect()) == got
