"""The fact's high-water mark over the small bank, whose last month with activity is April 2019."""

import pytest

from starfold.plans import refresh
from starfold.sources.store import Warehouse
from tests.small_bank import DAY, write_ledger

NAME = refresh.FACT_NAME


def test_the_mark_is_the_latest_month_or_the_given_day(spark, bank, scratch):
    root = scratch + "/star"
    assert refresh.fact_watermark_seed(spark, bank, root).collect() == [(NAME, DAY("2019-04-30"))]
    assert refresh.fact_watermark_seed(spark, bank, root, seed="2019-02-10").collect() == [(NAME, DAY("2019-02-10"))]


def test_an_empty_fact_needs_a_given_day(spark, bank, scratch):
    write_ledger(spark, bank, [])
    with pytest.raises(refresh.MissingMarkError):
        refresh.fact_watermark_seed(spark, bank, scratch + "/star")


def test_a_refresh_moves_only_its_own_mark(spark, bank, scratch):
    root, other = scratch + "/star", DAY("2018-01-31")
    refresh.write_mark(Warehouse(spark, root), other, "fact.Other")
    got = refresh.fact_watermark_advance(spark, bank, root, cutoff="2019-03-31", workday="2019-04-30").collect()
    assert sorted(got) == [(NAME, DAY("2019-03-31"), DAY("2019-04-30")), ("fact.Other", other, other)]
