"""Customer history: the versioned customer dimension and the deposits that move with customers.

Account holders reach the warehouse as dated full extracts. A move to another city or a change of
the active flag opens a new version of the customer; other attributes are overwritten.
"""

from __future__ import annotations

import bisect
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from starfold.functions.dates import BEGINNING, as_timestamp
from starfold.operators.checks import split_by_limits
from starfold.operators.ledger import distinct_ledger
from starfold.operators.scd import apply_changes, enable_versioning
from starfold.plans.dimensions import CUSTOMER_LIMITS, build_customer_dimension, customer_candidates
from starfold.plans.history import default_now
from starfold.sources.bank import BankSources, open_sources
from starfold.sources.schemas import DIM_CUSTOMER, versioned
from starfold.sources.store import Warehouse, default_root

CUSTOMER_VERSIONED = versioned(DIM_CUSTOMER)
CUSTOMER_DIM = "dimension/customer"
REPLAY_STATE = "integration/customer_replay"
REPLAY_SCHEMA = StructType([StructField("LastExtractDate", DateType())])

#: A change in one of these opens a new version; the other attributes are overwritten.
VERSION_COLUMNS = ["CityName", "Region", "Population", "IsActive"]
OVERWRITE_COLUMNS = [c for c in DIM_CUSTOMER.fieldNames()
                     if c not in ("CustomerKey", "CustomerID", *VERSION_COLUMNS)]


def extract_dates(extracts: DataFrame) -> list[dt.date]:
    """Dates of the extracts in a table, ascending."""
    found = extracts.select("extract_date").distinct().collect()
    return sorted(r[0] for r in found if r[0] is not None)


def replay_holder_extracts(sources: BankSources, wh: Warehouse,
                           now: dt.datetime | None = None) -> DataFrame:
    """Apply every holder extract in date order to the stored customer dimension, resumably.

    Each extract's result is stored as a whole and then its date is recorded; a restart resumes
    after that date. Applying an extract twice changes nothing. Rows that break a limit are stored
    per extract under ``rejects/customer_extract``.
    """
    dates = extract_dates(sources.account_holder_extracts)
    now = now or default_now(dates[-1] if dates else dt.date.today())
    done = None
    if wh.has(REPLAY_STATE) and wh.has(CUSTOMER_DIM):
        done = wh.read(REPLAY_STATE, REPLAY_SCHEMA).first()["LastExtractDate"]
        dim = wh.read(CUSTOMER_DIM, CUSTOMER_VERSIONED)
    else:
        first, rejects = build_customer_dimension(sources.account_holders, sources.cities)
        wh.publish(rejects, "rejects/customer")
        dim = wh.publish(enable_versioning(first).select(*CUSTOMER_VERSIONED.fieldNames()), CUSTOMER_DIM)
    for day in dates:
        if done is not None and day <= done:
            continue
        snapshot = sources.account_holder_extracts.filter(F.col("extract_date") == F.lit(day))
        source, rejects = split_by_limits(
            customer_candidates(snapshot.dropDuplicates(["id"]), sources.cities), CUSTOMER_LIMITS)
        source = source.withColumn("Population", F.col("Population").cast("decimal(10,3)"))
        wh.publish(rejects, f"rejects/customer_extract/{day}")
        dim = wh.publish(apply_changes(dim, source, "CustomerKey", "CustomerID", OVERWRITE_COLUMNS,
                                       VERSION_COLUMNS, day, now), CUSTOMER_DIM)
        wh.publish(wh.spark.createDataFrame([(day,)], REPLAY_SCHEMA), REPLAY_STATE)
    return dim


def customer_dimension_scd(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                           now=None) -> DataFrame:
    """The customer dimension with its history, after every holder extract (resumable)."""
    wh = Warehouse(spark, warehouse or default_root(spark, "customer_dimension_scd", source_dir, now=now))
    return replay_holder_extracts(open_sources(spark, source_dir), wh,
                                  as_timestamp(now) if now is not None else None)


def region_moves(sources: BankSources) -> DataFrame:
    """Holders whose region differs between two consecutive snapshots, both regions known.

    The first snapshot is ``account_holders``; each extract date follows. Columns: extract_date,
    customer_id, from_region, to_region.
    """
    dates = extract_dates(sources.account_holder_extracts)
    following = sources.spark.createDataFrame(
        list(zip([BEGINNING, *dates], dates)), "_before date, extract_date date")
    regions = sources.cities.filter("region is not null").select(F.col("id").alias("city_id"), "region")
    later = sources.account_holder_extracts.select("extract_date", "id", "city_id").dropDuplicates(["extract_date", "id"])
    first = sources.account_holders.select(F.lit(BEGINNING).alias("extract_date"), "id", "city_id")
    # One row per date: the broadcast is bounded by the number of extracts.
    before = (first.unionByName(later).join(regions, "city_id")
              .select(F.col("extract_date").alias("_before"), "id", F.col("region").alias("from_region"))
              .join(F.broadcast(following), "_before"))
    after = later.join(regions, "city_id").select("extract_date", "id", F.col("region").alias("to_region"))
    return before.join(after, ["extract_date", "id"]).filter("from_region != to_region").select(
        "extract_date", F.col("id").alias("customer_id"), "from_region", "to_region")


def accounts_of(owners: DataFrame, sources: BankSources) -> DataFrame:
    """Add the accounts (account_id, currency_id) that each ``customer_id`` has at its ``extract_date``.

    They come from the latest account extract up to that date, or from ``accounts`` before the first.
    """
    held = extract_dates(sources.account_extracts)
    wanted = extract_dates(sources.account_holder_extracts)
    known = [BEGINNING, *held]
    latest = sources.spark.createDataFrame(
        [(d, known[bisect.bisect_right(known, d) - 1]) for d in wanted], "extract_date date, _held date")
    columns = ["customer_id", F.col("id").alias("account_id"), "currency_id"]
    accounts = sources.accounts.select(F.lit(BEGINNING).alias("_held"), *columns).unionByName(
        sources.account_extracts.dropDuplicates(["extract_date", "id"])
        .select(F.col("extract_date").alias("_held"), *columns))
    return (owners.join(F.broadcast(latest), "extract_date")
            .join(accounts, ["_held", "customer_id"]).drop("_held"))


def region_deposit_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balances that change region when customers move, by extract date, regions and currency.

    Only ledger rows of movers' accounts are de-duplicated, and they are summed per account and day
    before they meet the moves, so an account with many rows stays small.
    """
    sources = open_sources(spark, source_dir)
    moved = accounts_of(region_moves(sources), sources)
    ledger = sources.ledger_entries.join(moved.select("account_id").distinct(), "account_id", "left_semi")
    daily = (distinct_ledger(ledger, ["id", "account_id", "transaction_date", "amount"])
             .groupBy("account_id", "transaction_date").agg(F.sum("amount").alias("_amount")))
    balances = (moved.select("extract_date", "account_id").distinct().join(daily, "account_id")
                .filter("transaction_date <= extract_date")
                .groupBy("extract_date", "account_id").agg(F.sum("_amount").alias("_balance")))
    return (moved.join(balances, ["extract_date", "account_id"], "left")
            .groupBy("extract_date", "from_region", "to_region", "currency_id")
            .agg(F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("accounts"),
                 F.coalesce(F.sum("_balance"), F.lit(0)).cast("decimal(38,6)").alias("balance")))
