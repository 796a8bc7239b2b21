import datetime as dt

import pytest
from pyspark.sql import functions as F

from starfold.functions.compare import is_atm_name
from starfold.operators.keys import assign_surrogate_keys
from starfold.plans import ledger_reports, refresh
from starfold.sources.store import Warehouse


def test_keys_are_consecutive_and_independent_of_partitioning(spark):
    # Made-up rows with a hot value in the leading sort column and exact repeats.
    rows = [(i % 7 if i % 3 else 7, i // 5, i) for i in range(3000)] + [(7, 1, 5)] * 4
    df = spark.createDataFrame(rows, "a long, b long, c long")
    runs = []
    for parts in (1, 3, 16):
        keyed = assign_surrogate_keys(df.repartition(parts), "k", ["a", "b", "c"], after=100,
                                      partitions=parts)
        runs.append(sorted((r["a"], r["b"], r["c"], r["k"]) for r in keyed.collect()))
    assert runs[0] == runs[1] == runs[2]
    keys = [r[3] for r in runs[0]]
    assert keys == list(range(101, 101 + len(rows)))
    ordered = sorted(runs[0], key=lambda r: r[3])
    assert [r[:3] for r in ordered] == sorted(r[:3] for r in ordered)


def test_weighted_keys_give_block_offsets(spark):
    df = spark.createDataFrame([(3, 2), (1, 5), (2, 0), (4, 1)], "id long, n long")
    got = {r["id"]: r["off"] for r in
           assign_surrogate_keys(df, "off", ["id"], after=10, weight="n").collect()}
    assert got == {1: 10, 2: 15, 3: 15, 4: 17}


def test_atm_name_rule(spark):
    names = ["ATM", "atm ", "Atm", "  ATM", "ＡＴＭ", "ATM Kiosk", "Branch", None, "aTm   "]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(is_atm_name(F.col("name"))).collect()]
    assert got == [True, True, True, False, False, False, False, False, True]


def test_window_filter_halves_add_up(spark, sf001):
    def n(a, b):
        return ledger_reports.ledger_window_filter(spark, sf001, a, b).count()

    assert n("2020-01-31", "2020-03-31") == n("2020-01-31", "2020-02-29") + n("2020-02-29",
                                                                              "2020-03-31")


def test_missing_mark_is_an_error(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(refresh.MissingMarkError):
        refresh.read_mark(wh)
    refresh.write_mark(wh, dt.date(2020, 6, 30))
    assert refresh.read_mark(wh) == dt.date(2020, 6, 30)
    refresh.write_mark(wh, dt.date(2020, 3, 31))
    assert refresh.read_mark(wh) == dt.date(2020, 3, 31)
