"""What earlier releases of the warehouse reported, and what its daily runs couldn't load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from starfold.functions.dates import as_date
from starfold.operators.keys import in_force
from starfold.operators.scd import account_snapshot
from starfold.plans.customers import customer_dimension_scd
from starfold.plans.facts import FACT_TABLE, account_keys
from starfold.plans.history import ACCOUNT_DIM, ACCOUNT_VERSIONED
from starfold.plans.refresh import DEFAULT_CUTOFF, REJECT_SCHEMA, WORKDAY_REJECTS, caught_up
from starfold.plans.star_reports import control_totals
from starfold.plans.warehouse import dimension_path
from starfold.sources.schemas import FACT_ACCOUNT_DETAILS, MEASURES

KEYS = {"customer": "CustomerKey", "currency": "CurrencyKey", "employee": "EmployeeKey", "account": "AccountKey"}


def warehouse_release_totals(spark: SparkSession, source_dir: str, warehouse: str | None = None, cutoff=DEFAULT_CUTOFF,
                             workdays=None, now=None, keep: int | None = None) -> DataFrame:
    """Monthly totals of the fact in each release: the first load, then every workday caught up with.

    A release names the stored part of each month, and a month that a workday didn't change keeps its part.
    So every part is summed up once, however many releases hold it. ``keep`` limits the result to the latest
    releases. Of several releases of one day, the last counts.
    """
    _, wh = caught_up(spark, source_dir, warehouse, cutoff, workdays, now, "warehouse_release_totals")
    stored = StructType([*FACT_ACCOUNT_DETAILS, StructField("staged", LongType())])
    parts = control_totals(spark.read.schema(stored).parquet(wh.path(FACT_TABLE)), "staged", "DateKey")
    named = wh.releases().filter((F.col("table_name") == FACT_TABLE) & F.col("part").isNotNull() & F.col("release_date").isNotNull())
    last = named.groupBy("release_date").agg(F.max("release").alias("release"))
    if keep is not None:
        last = last.orderBy(F.desc("release_date")).limit(keep)
    months = named.join(last, ["release_date", "release"]).select(
        "release_date", F.col("part").cast("date").alias("DateKey"), F.regexp_extract("folder", r"staged=(\d+)", 1).cast("bigint").alias("staged"))
    return months.join(parts, ["staged", "DateKey"]).select("release_date", *[c for c in parts.columns if c != "staged"])


def workday_fact_rejects(spark: SparkSession, source_dir: str, warehouse: str | None = None, cutoff=DEFAULT_CUTOFF,
                         workdays=None, now=None) -> DataFrame:
    """The account-months that each workday's refresh couldn't load, and which of their keys were missing.

    ``recoverable`` tells whether the ids of that day's account row all resolve on the last workday, with
    the customer's history taken from the holder extracts.
    """
    sources, wh = caught_up(spark, source_dir, warehouse, cutoff, workdays, now, "workday_fact_rejects")
    days = wh.parts(WORKDAY_REJECTS)
    dims = {name: wh.read(dimension_path(name)) for name in ("currency", "employee")}
    last = as_date(days[-1])
    customers = in_force(customer_dimension_scd(spark, source_dir, wh.path("history")), last)
    accounts = in_force(wh.read(ACCOUNT_DIM, ACCOUNT_VERSIONED), last)
    found = spark.createDataFrame([], StructType([StructField("workday", DateType()), *REJECT_SCHEMA]))
    owners = spark.createDataFrame([], "workday date, id long, customer_id long, currency_id long, employee_id long")
    for day in days:  # plans only: the days' rows are read and joined together
        found = found.unionByName(wh.read_parts(WORKDAY_REJECTS, REJECT_SCHEMA, [day]).withColumn("workday", F.lit(as_date(day))))
        snapshot = account_snapshot(sources.accounts, sources.account_extracts, as_date(day))
        owners = owners.unionByName(snapshot.select(F.lit(as_date(day)).alias("workday"), "id", "customer_id", "currency_id", "employee_id"))
    rejected = found.select("workday", F.col("AccountID").alias("id")).distinct()
    known = account_keys(owners.join(rejected, ["workday", "id"], "left_semi"), customers, dims["currency"], dims["employee"], accounts,
                         keep=["workday"]).dropna(subset=list(KEYS.values()))
    return found.join(known.select("workday", "AccountID", F.lit(True).alias("_found")), ["workday", "AccountID"], "left").select(
        "workday", "AccountID", "DateKey", *MEASURES, *[F.col(key).isNull().alias(f"{name}_missing") for name, key in KEYS.items()],
        F.col("_found").isNotNull().alias("recoverable"))
