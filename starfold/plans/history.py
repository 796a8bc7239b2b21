"""Versioned account dimension: enabling history, applying extracts, and reading it back.

The account table reaches the warehouse as daily full extracts. The account number is a Type 1
attribute (overwritten in place) and the allowed overdraft a Type 2 attribute (a change closes the
current version and opens a new one). These jobs keep that history and answer point-in-time
questions from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from starfold.functions.compare import amount_differs, text_differs
from starfold.functions.dates import OPEN_END, as_date, as_timestamp, day_after
from starfold.operators.keys import in_force, open_versions
from starfold.operators.ledger import distinct_ledger
from starfold.operators.scd import (
    account_snapshot,
    apply_scd,
    change_flags,
    enable_versioning,
    new_accounts,
    scd_source,
)
from starfold.operators.skew import hot_keys, join_beside_hot
from starfold.plans.dimensions import DIMENSIONS, build_account_dimension
from starfold.sources.bank import BankSources, open_sources
from starfold.sources.schemas import DIM_ACCOUNT, versioned
from starfold.sources.store import Warehouse, default_root

ACCOUNT_VERSIONED = versioned(DIM_ACCOUNT)
ACCOUNT_DIM = "dimension/account"
REPLAY_STATE = "integration/extract_replay"
REPLAY_SCHEMA = StructType([StructField("DimensionName", StringType()),
                            StructField("LastExtractDate", DateType())])


def default_now(day: dt.date) -> dt.datetime:
    """Audit stamp used when none is given: midnight after ``day``, when its nightly run ends."""
    return as_timestamp(day_after(day))


def versioned_account_dimension(sources: BankSources) -> DataFrame:
    """Account dimension built from ``accounts`` with validity columns added."""
    dim, _ = build_account_dimension(sources.accounts)
    return enable_versioning(dim).select(*ACCOUNT_VERSIONED.fieldNames())


def enable_all_versioning(sources: BankSources, wh: Warehouse) -> dict[str, DataFrame]:
    """Build the four source-fed dimensions, add validity columns to each and store them."""
    out = {}
    for name, (schema, build) in DIMENSIONS.items():
        dim, rejects = build(sources)
        wh.publish(rejects, f"rejects/{name}")
        out[name] = wh.publish(enable_versioning(dim).select(*versioned(schema).fieldNames()),
                               f"dimension/{name}")
    return out


def apply_extract(sources: BankSources, dim: DataFrame, workday: dt.date,
                  now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(next dimension state, set-aside source rows) for the extract in force on ``workday``."""
    snapshot = account_snapshot(sources.accounts, sources.account_extracts, workday)
    source, set_aside = scd_source(snapshot)
    return apply_scd(dim, source, workday, now), set_aside


def store_applied(wh: Warehouse, dim: DataFrame, set_aside: DataFrame) -> DataFrame:
    wh.publish(set_aside, "rejects/account_extract")
    return wh.publish(dim.select(*ACCOUNT_VERSIONED.fieldNames()), ACCOUNT_DIM)


def replay_extracts(sources: BankSources, wh: Warehouse, now: dt.datetime | None = None,
                    through: dt.date | None = None) -> DataFrame:
    """Apply every extract in date order to the stored account dimension, resumably.

    After each extract the dimension is stored and then the extract date is recorded; a restart
    resumes after the recorded date. Without a stored dimension, it starts from ``accounts``.
    """
    dates = sorted(r[0] for r in sources.account_extracts.select("extract_date").distinct()
                   .collect() if r[0] is not None)
    if through is not None:
        dates = [d for d in dates if d <= through]
    now = now or default_now(dates[-1] if dates else dt.date.today())
    if wh.has(REPLAY_STATE) and wh.has(ACCOUNT_DIM):
        done = wh.read(REPLAY_STATE, REPLAY_SCHEMA).first()["LastExtractDate"]
        dim = wh.read(ACCOUNT_DIM, ACCOUNT_VERSIONED)
    else:
        done = None
        dim = wh.publish(versioned_account_dimension(sources), ACCOUNT_DIM)
    for day in dates:
        if done is not None and day <= done:
            continue
        nxt, set_aside = apply_extract(sources, dim, day, now)
        dim = store_applied(wh, nxt, set_aside)
        wh.publish(wh.spark.createDataFrame([("account", day)], REPLAY_SCHEMA), REPLAY_STATE)
    return dim


def _wh(spark: SparkSession, warehouse: str | None, job: str, source_dir: str,
        **parameters) -> Warehouse:
    return Warehouse(spark, warehouse or default_root(spark, job, source_dir, **parameters))


def account_versioning_enable(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Add validity columns to all four dimensions; return the versioned account dimension."""
    wh = _wh(spark, warehouse, "account_versioning_enable", source_dir)
    return enable_all_versioning(open_sources(spark, source_dir), wh)["account"]


def account_scd_apply(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                      workday="2020-06-30", now=None) -> DataFrame:
    """Apply the extract in force on ``workday`` to the account dimension built from accounts."""
    workday = as_date(workday)
    now = as_timestamp(now) if now is not None else default_now(workday)
    sources = open_sources(spark, source_dir)
    wh = _wh(spark, warehouse, "account_scd_apply", source_dir)
    start = wh.publish(versioned_account_dimension(sources), ACCOUNT_DIM)
    nxt, set_aside = apply_extract(sources, start, workday, now)
    return store_applied(wh, nxt, set_aside)


def account_extract_replay(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                           now=None) -> DataFrame:
    """The account dimension after applying every extract in date order (resumable)."""
    wh = _wh(spark, warehouse, "account_extract_replay", source_dir, now=now)
    return replay_extracts(open_sources(spark, source_dir), wh,
                           as_timestamp(now) if now is not None else None)


def _replayed(spark: SparkSession, source_dir: str, warehouse: str | None, now) -> DataFrame:
    return account_extract_replay(spark, source_dir, warehouse, now)


def account_change_detection(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                             workday="2020-06-30") -> DataFrame:
    """Preview how the extract in force on ``workday`` would change the account dimension."""
    workday = as_date(workday)
    sources = open_sources(spark, source_dir)
    dim = versioned_account_dimension(sources)
    source, _ = scd_source(account_snapshot(sources.accounts, sources.account_extracts, workday))
    flagged = (change_flags(dim, source, workday)
               .groupBy("AccountID")
               .agg(F.max(F.col("number_change").cast("int")).cast("boolean").alias("number_change"),
                    F.max(F.col("overdraft_change").cast("int")).cast("boolean")
                    .alias("overdraft_change")))
    new = new_accounts(dim, source).select("AccountID", F.lit(True).alias("new_account"))
    src_ids = source.select("AccountID")
    out = (src_ids.join(flagged, "AccountID", "left").join(new, "AccountID", "left")
           .select("AccountID",
                   F.coalesce("number_change", F.lit(False)).alias("number_change"),
                   F.coalesce("overdraft_change", F.lit(False)).alias("overdraft_change"),
                   F.coalesce("new_account", F.lit(False)).alias("new_account")))
    return out.filter(F.col("number_change") | F.col("overdraft_change") | F.col("new_account"))


def current_account_versions(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                             workday="2020-12-31", now=None) -> DataFrame:
    """Versions in force on ``workday`` that are still open, after replaying every extract."""
    dim = _replayed(spark, source_dir, warehouse, now)
    return open_versions(dim, as_date(workday))


def account_key_as_of(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                      workday="2020-09-15", now=None) -> DataFrame:
    """Surrogate key and overdraft of the version of each account in force on ``workday``."""
    dim = _replayed(spark, source_dir, warehouse, now)
    return in_force(dim, as_date(workday)).select("AccountID", "AccountKey", "AllowedOverdraft")


def version_as_of_date(ledger: DataFrame, dim: DataFrame, hot: DataFrame) -> DataFrame:
    """Each ledger row with the account version in force on its transaction date.

    An equi-join on the account plus the validity range; versions of one account never overlap, so at
    most one matches. The rows of ``hot`` accounts stay where they are, and their few versions are sent there.
    """
    versions = dim.select(F.col("AccountID").alias("account_id"), "AccountKey",
                          "AllowedOverdraft", "ValidFrom", "ValidTo")
    valid = (F.col("ValidFrom") <= F.col("transaction_date")) & (F.col("transaction_date") < F.col("ValidTo"))
    return join_beside_hot(ledger, versions, hot, ["account_id"], valid).select(
        "id", "account_id", "transaction_date", "AccountKey", "AllowedOverdraft")


def ledger_version_lookup(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                          now=None) -> DataFrame:
    """Every distinct ledger row with the account version in force on its transaction date."""
    dim = _replayed(spark, source_dir, warehouse, now)
    entries = open_sources(spark, source_dir).ledger_entries
    hot = hot_keys(entries.groupBy("account_id").agg(F.count(F.lit(1)).alias("entries")), "entries")
    return version_as_of_date(distinct_ledger(entries, ["id", "account_id", "transaction_date"]), dim, hot)


def overdraft_change_log(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                         now=None) -> DataFrame:
    """Every recorded overdraft change: its date and the old and new limit."""
    dim = _replayed(spark, source_dir, warehouse, now)
    w = Window.partitionBy("AccountID").orderBy("ValidFrom", "AccountKey")
    with_prev = dim.withColumns({
        "_prev_overdraft": F.lag("AllowedOverdraft").over(w),
        "_has_prev": F.lag("AccountKey").over(w).isNotNull(),
    })
    return with_prev.filter("_has_prev").select(
        "AccountID", F.col("ValidFrom").alias("change_date"),
        F.col("_prev_overdraft").alias("old_overdraft"),
        F.col("AllowedOverdraft").alias("new_overdraft"))


def interval_problems(dim: DataFrame) -> DataFrame:
    """One row per AccountID and history problem found, with the account's version count."""
    by_account = Window.partitionBy("AccountID")
    ordered = by_account.orderBy("ValidFrom", "ValidTo", "AccountKey").rowsBetween(
        Window.unboundedPreceding, -1)
    nonempty = F.col("ValidFrom") < F.col("ValidTo")
    rows = dim.withColumns({
        "_versions": F.count(F.lit(1)).over(by_account),
        "_open": F.sum((F.col("ValidTo") == F.lit(OPEN_END)).cast("int")).over(by_account),
        "_prev_end": F.max(F.when(nonempty, F.col("ValidTo"))).over(ordered),
        "_key_rows": F.count(F.lit(1)).over(Window.partitionBy("AccountKey")),
    })
    problems = F.array(
        F.when(F.col("_open") > 1, F.lit("several_open")),
        F.when(nonempty & (F.col("ValidFrom") < F.col("_prev_end")), F.lit("overlap")),
        F.when(F.col("ValidFrom") > F.col("ValidTo"), F.lit("reversed")),
        F.when(F.col("ValidFrom") == F.col("ValidTo"), F.lit("empty")),
        F.when(F.col("_key_rows") > 1, F.lit("duplicate_key")),
    )
    return (rows.select("AccountID", "_versions", F.explode(problems).alias("problem"))
            .filter(F.col("problem").isNotNull())
            .groupBy("AccountID", "problem").agg(F.max("_versions").alias("versions")))


def scd_interval_integrity(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                           now=None) -> DataFrame:
    """Broken history in the replayed account dimension (no rows when healthy)."""
    return interval_problems(_replayed(spark, source_dir, warehouse, now))


def account_extract_changes(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """How each account changed between consecutive snapshots (accounts, then each extract)."""
    sources = open_sources(spark, source_dir)
    extracts = sources.account_extracts
    dates = sorted(r[0] for r in extracts.select("extract_date").distinct().collect()
                   if r[0] is not None)
    seq = spark.createDataFrame([(d, i + 1) for i, d in enumerate(dates)],
                                "extract_date date, _seq int")
    cols = ["id", "account_number", "allowed_overdraft"]
    later = (extracts.dropDuplicates(["extract_date", "id"])
             .join(F.broadcast(seq), "extract_date").select("_seq", "extract_date", *cols))
    first = sources.accounts.select(F.lit(0).alias("_seq"), *cols)
    earlier = first.unionByName(later.drop("extract_date")).withColumn("_seq", F.col("_seq") + 1)
    a = earlier.select("_seq", "id", F.col("account_number").alias("_old_number"),
                       F.col("allowed_overdraft").alias("_old_overdraft"), F.lit(True).alias("_a"))
    b = later.select("_seq", "id", F.col("account_number").alias("_new_number"),
                     F.col("allowed_overdraft").alias("_new_overdraft"), F.lit(True).alias("_b"))
    joined = a.join(b, ["_seq", "id"], "full").filter(F.col("_seq") <= len(dates))
    num = text_differs(F.col("_old_number"), F.col("_new_number"))
    od = amount_differs(F.col("_old_overdraft"), F.col("_new_overdraft"))
    change = (F.when(F.col("_a").isNull(), "opened").when(F.col("_b").isNull(), "closed")
              .when(num & od, "number_and_overdraft").when(num, "number").when(od, "overdraft"))
    out = joined.join(F.broadcast(seq), "_seq").select("extract_date", "id",
                                                        change.alias("change"))
    return out.filter(F.col("change").isNotNull())
