"""The first full load of the star schema.

Loads the customer, currency, employee and account dimensions, the calendar and then the monthly
fact, checks keys, and stores all six tables under one warehouse root, replacing earlier copies.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starfold.functions.dates import CALENDAR_START, CALENDAR_YEARS, as_date
from starfold.operators.calendar import build_calendar, whole_month_bounds
from starfold.operators.checks import assert_all_references, assert_unique_columns
from starfold.operators.ledger import measures_of_totals
from starfold.plans.dimensions import DIMENSIONS
from starfold.plans.facts import FACT_TABLE, account_keys, build_fact, fact_rows_only, key_measures
from starfold.plans.totals import TOTALS, drop_totals, store_arrivals, totals_known_at
from starfold.sources.bank import BankSources, open_sources
from starfold.sources.schemas import (
    DIM_ACCOUNT,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    FACT_ACCOUNT_DETAILS,
)
from starfold.sources.store import Warehouse, default_root

DIMENSION_KEYS = {
    "customer": ("CustomerKey", "CustomerID", DIM_CUSTOMER),
    "currency": ("CurrencyKey", "CurrencyID", DIM_CURRENCY),
    "employee": ("EmployeeKey", "EmployeeID", DIM_EMPLOYEE),
    "account": ("AccountKey", "AccountID", DIM_ACCOUNT),
}

LOAD_SUMMARY = StructType([StructField("table_name", StringType()),
                           StructField("row_count", LongType()),
                           StructField("rejected_rows", LongType())])


@dataclass
class LoadResult:
    dims: dict[str, DataFrame]
    fact: DataFrame
    summary: list[tuple[str, int, int]]


def dimension_path(name: str) -> str:
    return f"dimension/{name}"


def read_fact(wh: Warehouse) -> DataFrame:
    return wh.read_partitioned(FACT_TABLE, FACT_ACCOUNT_DETAILS)


def store_fact(wh: Warehouse, fact: DataFrame, rejects: DataFrame) -> tuple[DataFrame, int]:
    """Replace the fact table (stored by DateKey) and its rejects; return the stored fact."""
    stored_rejects = wh.publish(rejects, "rejects/account_details")
    wh.replace_table(fact_rows_only(fact), FACT_TABLE, "DateKey")
    return read_fact(wh), stored_rejects.count()


def check_star(dims: dict[str, DataFrame], fact: DataFrame, calendar: DataFrame | None) -> None:
    """Every stored key is unique and not NULL, and every fact key finds its dimension row."""
    for name, (key, business, _) in DIMENSION_KEYS.items():
        assert_unique_columns(dims[name], [key, business], f"dimension {name}")
    assert_unique_columns(fact, ["AccountDetailsKey"], "fact")
    references = [(key, dims[name], key) for name, (key, _, _) in DIMENSION_KEYS.items()]
    if calendar is not None:
        assert_unique_columns(calendar, ["DateKey"], "dimension date")
        references.append(("DateKey", calendar, "DateKey"))
    assert_all_references(fact, references, "fact")


def full_load(sources: BankSources, wh: Warehouse, cutoff: dt.date | None = None,
              calendar_start: dt.date = CALENDAR_START, calendar_years: int = CALENDAR_YEARS,
              with_calendar: bool = True) -> LoadResult:
    """Load dimensions, calendar and fact into ``wh`` as one release.

    The tables are stored first and then checked as stored. Readers see them only once all checks have
    passed; a run that fails or stops leaves ``wh`` as it was. With ``cutoff``, only ledger rows recorded by
    the end of that day (UTC) are loaded, which is the state of the warehouse after a load on that day.
    Their monthly totals are then stored as well, for the refreshes to build on.
    """
    dims, rows = {}, []
    with wh.release(cutoff):
        for name, (schema, build) in DIMENSIONS.items():
            dim, set_aside = build(sources)
            rejected = wh.publish(set_aside, f"rejects/{name}").count()
            dims[name] = wh.publish(dim.select(*schema.fieldNames()), dimension_path(name))
            rows.append((name, dims[name].count(), rejected))
        calendar = None
        if with_calendar:
            calendar = wh.publish(build_calendar(sources.spark, calendar_start, calendar_years), dimension_path("date"))
            rows.append(("date", calendar.count(), 0))
        keys = account_keys(sources.accounts, dims["customer"], dims["currency"],
                            dims["employee"], dims["account"])
        if cutoff is None:
            fact, rejects = build_fact(sources.ledger_entries, sources.locations, sources.location_types, keys,
                                       calendar_start, calendar_years)
        else:
            drop_totals(wh, wh.parts(TOTALS))
            store_arrivals(sources, wh, cutoff)
            # They were stored in one part, which has each month of an account once: nothing is left to add up.
            fact, rejects = key_measures(measures_of_totals(
                totals_known_at(sources, wh, cutoff), *whole_month_bounds(calendar_start, calendar_years)), keys)
        fact, rejected = store_fact(wh, fact, rejects)
        check_star(dims, fact, calendar)
        rows.append(("account_details", fact.count(), rejected))
    return LoadResult(dims, fact, rows)


def warehouse_full_load(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                        calendar_start=CALENDAR_START,
                        calendar_years: int = CALENDAR_YEARS) -> DataFrame:
    """Entry point of the first load: store the six star tables and report their sizes.

    Returns one row per stored table with its row count and the source rows (fact rows for the
    fact) set aside by limits or unresolved keys.
    """
    wh = Warehouse(spark, warehouse or default_root(spark, "warehouse_full_load", source_dir))
    result = full_load(open_sources(spark, source_dir), wh, None, as_date(calendar_start),
                       calendar_years)
    return spark.createDataFrame(result.summary, LOAD_SUMMARY)


def account_month_fact_load(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Build and store the dimensions and the monthly account fact; return the stored fact."""
    wh = Warehouse(spark, warehouse or default_root(spark, "account_month_fact_load", source_dir))
    return full_load(open_sources(spark, source_dir), wh, with_calendar=False).fact
