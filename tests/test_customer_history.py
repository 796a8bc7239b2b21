"""Customers who move, and an account whose owner is recorded late; the tables are made up for these tests."""

from decimal import Decimal as D

import pytest

from starfold.functions.dates import BEGINNING, OPEN_END
from starfold.plans import customers, late_keys, reconciliation, regions
from starfold.plans.warehouse import read_fact
from starfold.sources.store import Warehouse
from tests.small_bank import DAY, LEDGER, account, write, write_ledger

MARCH, APRIL = DAY("2019-03-31"), DAY("2019-04-30")


@pytest.fixture()
def moving_bank(spark, bank):
    write(spark, bank, "cities", [{"id": 1, "region": "North"}, {"id": 2, "region": "South"}, {"id": 3, "region": None}])
    write(spark, bank, "account_holders", [{"id": 1}, {"id": 2, "phone_number": None}])
    moved = {"extract_date": MARCH, "id": 1, "city_id": 2}
    write(spark, bank, "account_holder_extracts", [
        moved, moved, {"extract_date": MARCH, "id": 2, "phone_number": ""}, {"extract_date": MARCH, "id": 3},
        {"extract_date": APRIL, "id": 1, "city_id": 2, "is_active": False, "last_name": "N"},
        {"extract_date": APRIL, "id": 2, "first_name": "x" * 101, "city_id": 2}, {"extract_date": APRIL, "id": 3, "city_id": 3}])
    write(spark, bank, "accounts", [account(1, "A-1", "1000"), account(2, "A-2", None), account(3, "A-3", "500", customer_id=3)])
    write_ledger(spark, bank, LEDGER + [(20, 3, "2019-02-10", "40", 2, "2019-02-10"), (21, 3, "2019-03-10", "-15", 2, "2019-03-10")])
    return bank


def test_customer_versions(spark, moving_bank, scratch):
    now = "2019-05-01T00:00"
    dim = customers.customer_dimension_scd(spark, moving_bank, scratch + "/star", now=now)
    got = {r.CustomerKey: (r.CustomerID, r.Region, r.IsActive, r.LastName, r.ValidFrom, r.ValidTo, r.ModifiedDate is None)
           for r in dim.collect()}
    assert got == {
        1: (1, "North", True, "M", BEGINNING, MARCH, False), 2: (2, "North", True, "M", BEGINNING, OPEN_END, True),
        3: (1, "South", True, "N", MARCH, APRIL, False), 4: (3, "North", True, "M", MARCH, APRIL, False),
        5: (1, "South", False, "N", APRIL, OPEN_END, False), 6: (3, None, True, "M", APRIL, OPEN_END, False)}
    wh = Warehouse(spark, scratch + "/star")
    assert [r.CustomerID for r in wh.read(f"rejects/customer_extract/{APRIL}").collect()] == [2]
    again = customers.customer_dimension_scd(spark, moving_bank, scratch + "/star", now=now)
    assert again.inputFiles() == dim.inputFiles()  # nothing was applied twice


def test_every_amount_is_accounted_for(spark, moving_bank, scratch):
    got = {(str(r.DateKey)[:7], r.part): (r.entries, r.amount)
           for r in reconciliation.ledger_fact_reconciliation(spark, moving_bank, scratch + "/star").collect()}
    months = ["1999-12", "2019-01", "2019-02", "2019-03", "2019-04"]
    assert got == {(m, "difference"): (0, 0) for m in months} | {
        ("1999-12", "ledger"): (1, 100), ("1999-12", "outside_calendar"): (1, 100),
        ("2019-01", "ledger"): (5, 785), ("2019-01", "fact"): (4, 780), ("2019-01", "unknown_account"): (1, 5),
        ("2019-02", "ledger"): (1, 40), ("2019-02", "unresolved_key"): (1, 40),
        ("2019-03", "ledger"): (3, D("-25.005")), ("2019-03", "fact"): (2, D("-10.005")), ("2019-03", "unresolved_key"): (1, -15),
        ("2019-04", "ledger"): (2, 200), ("2019-04", "fact"): (2, 200)}


def test_rejected_months_are_recovered_once(spark, moving_bank, scratch, monkeypatch):
    root = scratch + "/star"

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "replace_partitions", stop)
        with pytest.raises(InterruptedError):
            late_keys.fact_reject_recovery(spark, moving_bank, root)
    for _ in range(2):
        got = late_keys.fact_reject_recovery(spark, moving_bank, root)
        assert sorted((r.AccountDetailsKey, r.CustomerKey, r.AccountKey, str(r.DateKey), r.CurrentBalance) for r in got.collect()) == [
            (6, 6, 3, "2019-02-28", 40), (7, 6, 3, "2019-03-31", 25)]
        wh = Warehouse(spark, root)
        assert sorted(r.AccountDetailsKey for r in read_fact(wh).collect()) == [1, 2, 3, 4, 5, 6, 7]
        assert wh.read("rejects/account_details").count() == 0


def test_month_ends_get_the_keys_in_force(spark, moving_bank, scratch):
    dense = late_keys.account_month_dense_snapshot_by_key(spark, moving_bank, scratch + "/star")
    got = {(r.AccountKey, str(r.DateKey)): r.CustomerKey for r in dense.filter("DateKey <= '2019-05-31'").collect()}
    ends = ["2019-01-31", "2019-02-28", "2019-03-31", "2019-04-30", "2019-05-31"]
    owner = dict(zip(ends, [1, 1, 3, 5, 5]))
    assert got == ({(1, d): owner[d] for d in ends[:3]} | {(4, d): owner[d] for d in ends[3:]}
                   | {(2, d): owner[d] for d in ends} | {(3, "2019-03-31"): 4, (3, "2019-04-30"): 6, (3, "2019-05-31"): 6})
    rejects = Warehouse(spark, scratch + "/star").read("rejects/account_month_dense").collect()
    assert [(r.AccountID, str(r.DateKey), r.CurrentBalance) for r in rejects] == [(3, "2019-02-28", 40)]


def test_balances_count_for_the_region_of_the_time(spark, moving_bank, scratch):
    got = regions.region_period_rollup(spark, moving_bank, scratch + "/star").filter("period = 'month' and not all_regions")
    held = {(str(r.period_end)[:7], r.Region): r.balance for r in got.filter("period_end <= '2019-04-30'").collect()}
    assert held == {("2019-01", "North"): 880, ("2019-02", "North"): 880, ("2019-03", "North"): 25, ("2019-03", "South"): D("870.00"),
                    ("2019-04", "South"): D("1070.00"), ("2019-04", None): 25}
