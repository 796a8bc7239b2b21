"""The monthly account snapshot fact (``fact.AccountDetails``).

One row per account and calendar month with at least one ledger row: the closing balance at the
month end and the count and sum of inflows, outflows and ATM outflows in the month. Rows are keyed
by four dimension surrogate keys and the month end ``DateKey``, and numbered by
``AccountDetailsKey`` in (AccountID, DateKey) order.

Plan, in shuffles: drop copies and aggregate per account-month; window per account for the balance; resolve the four keys once per *account* (not per fact row) and join
them on ``AccountID``, which is how the data is already partitioned after the window. The key
numbering needs a global order, but only of the per-account row counts: each account gets the
offset of its block of keys and its rows add their month rank, so the fact itself is never
globally sorted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions.dates import CALENDAR_START, CALENDAR_YEARS
from starfold.operators.calendar import whole_month_bounds
from starfold.operators.keys import assign_surrogate_keys, in_force, lookup_keys
from starfold.operators.ledger import account_month_measures
from starfold.sources.schemas import FACT_ACCOUNT_DETAILS, FACT_KEYS, MEASURES
from starfold.sources.store import checkpoint

FACT_TABLE = "fact/account_details"

MEASURE_COLUMNS = ["AccountID", "DateKey"] + MEASURES


def account_keys(accounts: DataFrame, customer: DataFrame, currency: DataFrame,
                 employee: DataFrame, account: DataFrame, as_of: dt.date | None = None,
                 keep: list[str] | None = None):
    """Per source account: ``AccountID`` and its four surrogate keys (NULL when unresolved).

    With ``as_of``, only dimension versions in force on that day are used. ``keep`` names columns of
    ``accounts`` to keep.
    """
    dims = [customer, currency, employee, account]
    if as_of is not None:
        dims = [in_force(d, as_of) for d in dims]
    cust, cur, emp, acc = dims
    base = accounts.select(F.col("id").alias("AccountID"), "customer_id", "currency_id",
                           "employee_id", *(keep or []))
    keyed = lookup_keys(base, [
        (cust, "CustomerID", "CustomerKey", "customer_id"),
        (cur, "CurrencyID", "CurrencyKey", "currency_id"),
        (emp, "EmployeeID", "EmployeeKey", "employee_id"),
        (acc, "AccountID", "AccountKey", "AccountID"),
    ])
    return keyed.select("AccountID", "CustomerKey", "CurrencyKey", "EmployeeKey", "AccountKey",
                        *(keep or []))


def number_fact_rows(ranked: DataFrame, after: int) -> DataFrame:
    """Add ``AccountDetailsKey`` = after + rank of (AccountID, DateKey) among ``ranked``.

    ``ranked`` carries ``_rank``, the row's month rank within its account, and should be
    materialised: its per-account sizes are read once to place each account's block of keys.
    """
    sizes = ranked.groupBy("AccountID").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = assign_surrogate_keys(sizes, "_offset", ["AccountID"], after=after, weight="_rows")
    numbered = ranked.join(offsets.select("AccountID", "_offset"), "AccountID")
    return numbered.withColumn("AccountDetailsKey",
                               (F.col("_offset") + F.col("_rank")).cast("bigint"))


def build_fact(ledger: DataFrame, locations: DataFrame, location_types: DataFrame,
               keys: DataFrame,
               calendar_start: dt.date = CALENDAR_START, calendar_years: int = CALENDAR_YEARS,
               through: dt.date | None = None, pairs: DataFrame | None = None,
               key_after: int = 0) -> tuple[DataFrame, DataFrame]:
    """(fact rows, rejected rows) for the ledger rows given.

    ``ledger`` is the raw ledger (copies allowed). ``keys`` is ``account_keys(...)`` over the
    source accounts; ledger rows of accounts missing from it are ignored. With ``through``, rows dated later are ignored; with
    ``pairs`` (AccountID, DateKey), only those account-months are built.
    """
    first_day, last_day = whole_month_bounds(calendar_start, calendar_years)
    measures = account_month_measures(ledger, locations, location_types, first_day, last_day,
                                      through)
    if pairs is not None:
        measures = measures.join(pairs.select("AccountID", "DateKey"), ["AccountID", "DateKey"],
                                 "left_semi")
    return key_measures(measures, keys, key_after)


def key_measures(measures: DataFrame, keys: DataFrame, key_after: int = 0) -> tuple[DataFrame, DataFrame]:
    """(fact rows, rejected rows): the measures of account-months with their keys, numbered."""
    # Inner join: ledger rows of accounts missing from ``accounts`` are ignored.
    rows = measures.join(keys, "AccountID", "inner")
    resolved = (F.col("CustomerKey").isNotNull() & F.col("CurrencyKey").isNotNull()
                & F.col("EmployeeKey").isNotNull() & F.col("AccountKey").isNotNull())
    # Keys resolve per account, so an account's rows are all kept or all rejected and the month
    # rank over all of its rows is its rank among kept rows.
    by_account = Window.partitionBy("AccountID").orderBy("DateKey")
    ranked = checkpoint(rows.withColumn("_rank", F.row_number().over(by_account))
                        .withColumn("_resolved", resolved))
    rejects = ranked.filter(~F.col("_resolved")).select(
        "AccountID", "DateKey", "CustomerKey", "CurrencyKey", "EmployeeKey", "AccountKey",
        *MEASURES)
    fact = number_fact_rows(ranked.filter(F.col("_resolved")), key_after)
    return fact.select(*FACT_ACCOUNT_DETAILS.fieldNames(), "AccountID"), rejects


def fact_rows_only(fact: DataFrame) -> DataFrame:
    """The stored fact columns, without helper columns."""
    return fact.select(*FACT_ACCOUNT_DETAILS.fieldNames())


__all__ = ["FACT_TABLE", "FACT_KEYS", "account_keys", "build_fact", "fact_rows_only",
           "number_fact_rows", "MEASURE_COLUMNS"]
