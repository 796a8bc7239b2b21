"""Ingest reruns over the small bank: nothing is lost, repeated or left over."""

import pytest

from starfold.plans import ingest
from starfold.sources.bank import SchemaMismatchError
from starfold.sources.store import Warehouse
from tests.small_bank import DAY, LEDGER, account, write, write_ledger


def ids(df):
    return sorted(r.id for r in df.collect())


def test_ledger_ingest_resumes_and_keeps_one_copy(spark, bank, monkeypatch):
    run = lambda **options: ids(ingest.ledger_file_ingest(spark, bank, f"{bank}/wh", **options))
    known = [i for i in range(1, 13) if i != 9]
    assert run(through="2019-02-28") == [1, 2, 3, 4, 5, 7, 8]
    assert run() == known
    held = spark.read.parquet(f"{bank}/wh/{ingest.LEDGER_QUARANTINE}").collect()
    assert [(r.id, r.reason) for r in held] == [(9, "unknown_account")]
    monkeypatch.setattr(ingest, "ingest_ledger", None)
    assert run() == known  # nothing has changed, so no file is ingested again
    monkeypatch.undo()
    write_ledger(spark, bank, [*LEDGER, (13, 2, "2019-04-21", "1", 2, "2019-04-21")])
    assert run() == [*known, 13]


def test_a_wrong_schema_stops_the_ledger_ingest(spark, bank):
    spark.range(3).write.mode("overwrite").parquet(f"{bank}/ledger_entries.parquet")
    with pytest.raises(SchemaMismatchError):
        ingest.ledger_file_ingest(spark, bank, f"{bank}/wh")
    assert not Warehouse(spark, f"{bank}/wh").exists("landing")


def test_extract_reruns_replace_only_their_dates(spark, bank):
    may, june = {"extract_date": DAY("2019-05-31")}, {"extract_date": DAY("2019-06-30")}
    run = lambda: sorted((r.extract_date, r.id, r.account_number) for r in ingest.account_extract_ingest(spark, bank, f"{bank}/wh").collect())
    write(spark, bank, "account_extracts", [account(1, "A", "1", **may), account(1, "A", "1", **may), account(2, "B" * 21, "1", **may),
                                            account(1, "A", "1", **june)])
    assert run() == [(DAY("2019-05-31"), 1, "A"), (DAY("2019-06-30"), 1, "A")]
    write(spark, bank, "account_extracts", [account(1, "C" * 21, "1", **may)])  # no valid row is left
    assert run() == [(DAY("2019-06-30"), 1, "A")]
    held = Warehouse(spark, f"{bank}/wh").read(ingest.EXTRACT_QUARANTINE).collect()
    assert [r.reason for r in held] == ["account_number_too_long"]


def test_snapshots_replace_those_of_their_day(spark, bank):
    run = lambda: {r.table_name: tuple(r)[1:] for r in
                   ingest.source_snapshot_ingest(spark, bank, f"{bank}/wh", "2019-05-01").collect()}
    write(spark, bank, "accounts", [account(1, "A", "1"), account(2, "B", "1"), account(2, "C", "1"), account(None, "D", "1")])
    assert run() == {"cities": (1, 1, 0), "currencies": (1, 1, 0), "location_types": (3, 3, 0), "locations": (3, 3, 0),
                     "account_holders": (1, 1, 0), "staff": (1, 1, 0), "accounts": (4, 1, 3)}
    write(spark, bank, "accounts", [account(None, "D", "1")])
    assert run()["accounts"] == (1, 0, 1)
    assert Warehouse(spark, f"{bank}/wh").read(ingest.snapshot_path("accounts", DAY("2019-05-01"))).count() == 0


def test_ledger_ingest_restarts_after_a_run_without_rows(spark, bank):
    run = lambda **options: ids(ingest.ledger_file_ingest(spark, bank, f"{bank}/wh", **options))
    assert run(through="2018-12-31") == []
    assert run() == [i for i in range(1, 13) if i != 9]
    # A stop in the first write leaves a folder without files.
    spark.createDataFrame([], "id long").write.parquet(f"{bank}/stopped/{ingest.CLEAN_LEDGER}")
    ledger = spark.read.parquet(f"{bank}/ledger_entries.parquet")
    for known in ([(5000,)], [(1,), (2,)]):  # a first batch without known accounts, then one with them
        stored = ingest.ingest_ledger(spark, ledger, spark.createDataFrame(known, "id long"), Warehouse(spark, f"{bank}/stopped"))
    assert ids(stored) == [i for i in range(1, 13) if i != 9]
