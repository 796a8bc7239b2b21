"""Surrogate keys from the dimensions' histories: recovering rejected fact rows, keying month ends.

Loads reject account-months whose customer or account has no dimension row yet. Later extracts
may supply that row; these jobs look keys up in the versions in force on a day or a month end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from starfold.functions.dates import as_date
from starfold.operators.keys import in_force, max_key
from starfold.operators.scd import account_snapshot
from starfold.plans.customers import customer_dimension_scd
from starfold.plans.dimensions import build_currency_dimension, build_employee_dimension
from starfold.plans.facts import FACT_TABLE, account_keys, fact_rows_only, number_fact_rows
from starfold.plans.history import ACCOUNT_DIM, ACCOUNT_VERSIONED, account_extract_replay
from starfold.plans.refresh import REJECT_SCHEMA, WORKDAY_REJECTS
from starfold.plans.star_reports import account_month_dense_snapshot
from starfold.plans.warehouse import dimension_path, full_load, read_fact
from starfold.sources.bank import open_sources
from starfold.sources.schemas import FACT_ACCOUNT_DETAILS, MEASURES
from starfold.sources.store import Warehouse, checkpoint, default_root

REJECTS = "rejects/account_details"
RECOVERED = "recovered/account_details"
KEYS = ["CustomerKey", "CurrencyKey", "EmployeeKey", "AccountKey"]
MONTH = ["AccountID", "DateKey"]
RECOVERED_SCHEMA = StructType([StructField("AccountID", LongType()), StructField("rejected_on", DateType()), *FACT_ACCOUNT_DETAILS])


def _histories(spark: SparkSession, source_dir: str, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Versioned customer and account dimensions, kept beside the tables of ``wh``."""
    root = wh.path("history")
    return customer_dimension_scd(spark, source_dir, root), account_extract_replay(spark, source_dir, root)


def latest_rejects(wh: Warehouse) -> DataFrame:
    """The last row that was rejected for each account-month, by the first load or by a refresh.

    ``rejected_on`` is the refresh's workday, NULL for the first load.
    """
    rows = wh.read(REJECTS).select(*MONTH, F.lit(None).cast("date").alias("rejected_on"), *MEASURES)
    for day in wh.parts(WORKDAY_REJECTS):  # plans only: the days' rows are read and grouped together
        rows = rows.unionByName(wh.read_parts(WORKDAY_REJECTS, REJECT_SCHEMA, [day]).select(
            *MONTH, F.lit(as_date(day)).alias("rejected_on"), *MEASURES))
    return rows.groupBy(*MONTH).agg(F.max(F.struct("rejected_on", *MEASURES)).alias("last")).select(*MONTH, "last.*")


def recover_rejects(wh: Warehouse, keys: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the rejected account-months whose account has all ``keys`` to the stored fact.

    ``accounts`` is the account dimension, which tells whose rows the fact holds. A month that the fact holds
    from elsewhere is left as it is. A month recovered before is replaced if a later refresh has rejected
    newer figures for it. Fact, rejects and the record of what was recovered change as one release, so a run
    that stops changes nothing. Returns the recovered rows that the fact holds.
    """
    with wh.release():
        fact, rejects = read_fact(wh), wh.read(REJECTS)
        earlier = (wh.read(RECOVERED, RECOVERED_SCHEMA) if wh.has(RECOVERED)
                   else wh.spark.createDataFrame([], RECOVERED_SCHEMA))
        earlier = checkpoint(earlier.join(fact, "AccountDetailsKey", "left_semi"))
        missing = checkpoint(latest_rejects(wh).join(keys.dropna(subset=KEYS), "AccountID"))
        owned = accounts.select("AccountKey", "AccountID").join(missing, "AccountID", "left_semi").distinct()
        loaded = fact.join(earlier, "AccountDetailsKey", "left_anti").select("AccountKey", "DateKey").join(owned, "AccountKey")
        done = earlier.select(*MONTH, F.col("rejected_on").alias("_done"), F.lit(True).alias("_held"))
        pending = (missing.join(loaded, MONTH, "left_anti").join(done, MONTH, "left")
                   .filter("_held is null or not rejected_on <=> _done").drop("_done", "_held"))
        ranked = checkpoint(pending.withColumn("_rank", F.row_number().over(
            Window.partitionBy("AccountID").orderBy("DateKey"))))
        found = checkpoint(number_fact_rows(ranked, max_key(fact, "AccountDetailsKey")).select(*RECOVERED_SCHEMA.fieldNames()))
        # The months are those of the calendar at most, so broadcasting them is safe.
        months = F.broadcast(found.select("DateKey").distinct())
        replaced = earlier.join(found, MONTH, "left_semi")
        rewritten = checkpoint(fact.join(months, "DateKey", "left_semi").join(replaced, "AccountDetailsKey", "left_anti")
                               .unionByName(fact_rows_only(found)))
        wh.replace_partitions(rewritten, FACT_TABLE, "DateKey")
        recovered = wh.publish(earlier.join(found, MONTH, "left_anti").unionByName(found), RECOVERED)
        wh.publish(rejects.join(recovered, MONTH, "left_anti"), REJECTS)
    return fact_rows_only(recovered)


def fact_reject_recovery(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                         workday="2020-12-31") -> DataFrame:
    """Load the account-months that were rejected and whose keys resolve on ``workday``.

    Without a stored fact, the first load runs before. On a warehouse that daily runs have refreshed, their
    rejects are recovered too; the accounts' ids and versions are then those of the refreshes. Running the
    job again adds nothing.
    """
    day: dt.date = as_date(workday)
    wh = Warehouse(spark, warehouse or default_root(spark, "fact_reject_recovery", source_dir, workday=day))
    sources = open_sources(spark, source_dir)
    if not wh.has(FACT_TABLE):
        full_load(sources, wh, with_calendar=False)
    if wh.parts(WORKDAY_REJECTS):
        customers = customer_dimension_scd(spark, source_dir, wh.path("history"))
        accounts = wh.read(ACCOUNT_DIM, ACCOUNT_VERSIONED)
        rows = account_snapshot(sources.accounts, sources.account_extracts, day)
    else:
        customers, accounts = _histories(spark, source_dir, wh)
        rows = sources.accounts
    return recover_rejects(wh, account_keys(
        rows, in_force(customers, day), wh.read(dimension_path("currency")),
        wh.read(dimension_path("employee")), in_force(accounts, day)), accounts)


def account_month_dense_snapshot_by_key(spark: SparkSession, source_dir: str,
                                        warehouse: str | None = None) -> DataFrame:
    """The dense monthly snapshot with the surrogate keys in force at each month end.

    The times in which an account's customer version and account version both hold are worked out once
    per account; months then find theirs in one join. Months without all four keys are stored as rejects.
    """
    wh = Warehouse(spark, warehouse or default_root(spark, "account_month_dense_snapshot_by_key", source_dir))
    sources = open_sources(spark, source_dir)
    customers, accounts = _histories(spark, source_dir, wh)
    currencies, _ = build_currency_dimension(sources.currencies)
    employees, _ = build_employee_dimension(sources.staff, sources.cities)

    def versions(dim: DataFrame, business: str, column: str, key: str) -> DataFrame:
        return dim.select(F.col(business).alias(column), key, F.struct("ValidFrom", "ValidTo").alias(f"_{key}"))

    owners = sources.accounts.select(F.col("id").alias("AccountID"), "customer_id", "currency_id", "employee_id")
    keys = (owners.join(versions(customers, "CustomerID", "customer_id", "CustomerKey"), "customer_id")
            .join(versions(accounts, "AccountID", "AccountID", "AccountKey"), "AccountID")
            .join(currencies.select(F.col("CurrencyID").alias("currency_id"), "CurrencyKey"), "currency_id")
            .join(employees.select(F.col("EmployeeID").alias("employee_id"), "EmployeeKey"), "employee_id")
            .select(F.col("AccountID").alias("_account"), *KEYS,
                    F.greatest("_CustomerKey.ValidFrom", "_AccountKey.ValidFrom").alias("_from"),
                    F.least("_CustomerKey.ValidTo", "_AccountKey.ValidTo").alias("_to"))
            .filter("_from < _to"))
    months = account_month_dense_snapshot(spark, source_dir)
    keyed = checkpoint(months.join(keys, (F.col("AccountID") == F.col("_account")) & (F.col("_from") <= F.col("DateKey"))
                                   & (F.col("DateKey") < F.col("_to")), "left").drop("_from", "_to"))
    wh.publish(keyed.filter("_account is null").select(*months.columns), "rejects/account_month_dense")
    return keyed.filter("_account is not null").select(*KEYS, "DateKey", *MEASURES, "active")
