"""Account history over the small bank: one extract, on 2019-04-30, changes two accounts and adds one."""

from decimal import Decimal as D

from starfold.functions.dates import BEGINNING, OPEN_END
from starfold.plans import history
from tests.small_bank import DAY

CHANGE = DAY("2019-04-30")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_versioning_opens_every_account(spark, bank):
    got = history.account_versioning_enable(spark, bank).collect()
    assert {(r.AccountID, r.ValidFrom, r.ValidTo, r.ModifiedDate) for r in got} == {(i, BEGINNING, OPEN_END, None) for i in (1, 2, 3)}


def test_changes_of_an_extract_are_previewed(spark, bank):
    got = history.account_change_detection(spark, bank, workday=CHANGE)
    assert rows(got) == [(1, True, True, False), (2, True, False, False), (4, False, False, True)]
    assert rows(history.account_extract_changes(spark, bank)) == [
        (CHANGE, 1, "number_and_overdraft"), (CHANGE, 2, "number"), (CHANGE, 3, "closed"), (CHANGE, 4, "opened")]


def test_versions_are_found_by_date(spark, bank):
    assert rows(history.account_key_as_of(spark, bank, workday="2019-04-29")) == [(1, 1, D(1000)), (2, 2, None), (3, 3, D(500))]
    assert rows(history.account_key_as_of(spark, bank, workday=CHANGE)) == [(1, 4, D(286000)), (2, 2, None), (3, 3, D(500)), (4, 5, D(50))]
    assert sorted(r.AccountKey for r in history.current_account_versions(spark, bank).collect()) == [2, 3, 4, 5]
    found = {r.id: (r.AccountKey, r.AllowedOverdraft) for r in history.ledger_version_lookup(spark, bank).collect()}
    assert found == {i: (1, D(1000)) for i in range(1, 13)} | {7: (2, None), 8: (2, None), 9: (None, None)}
    assert rows(history.overdraft_change_log(spark, bank)) == [(1, CHANGE, D(1000), D(286000))]


def test_broken_history_is_reported(spark, bank):
    assert history.scd_interval_integrity(spark, bank).count() == 0
    day = lambda n: DAY(f"2019-01-{n:02}")
    made_up = spark.createDataFrame([(1, 1, day(1), OPEN_END), (2, 1, day(5), OPEN_END), (3, 2, day(9), day(2)), (4, 3, day(2), day(2)),
                                     (4, 4, day(1), day(3)), (5, 5, day(1), day(3)), (6, 5, day(3), OPEN_END)],
                                    "AccountKey int, AccountID long, ValidFrom date, ValidTo date")
    assert rows(history.interval_problems(made_up)) == [
        (1, "overlap", 2), (1, "several_open", 2), (2, "reversed", 1), (3, "duplicate_key", 1), (3, "empty", 1), (4, "duplicate_key", 1)]
