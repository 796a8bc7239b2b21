"""Ingesting operational extracts into the warehouse's landing tables.

Each ingest enforces the declared schema before writing anything, sets invalid rows aside in a
quarantine table with a reason, and stores the rest in a layout that makes reruns safe:
the ledger is appended by month with an anti-join against what is already stored, the account
extracts replace only the extract dates being ingested, and master-table snapshots replace only
their own day. A rerun that finds no valid rows any more replaces the old rows as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from starfold.functions.dates import as_date, known_by, month_start
from starfold.operators.ledger import deal_out
from starfold.operators.skew import split_by_known
from starfold.sources.bank import read_source
from starfold.sources.schemas import SOURCE_SCHEMAS
from starfold.sources.store import Warehouse, checkpoint, default_root, source_identity

CLEAN_LEDGER = "landing/ledger"
LEDGER_QUARANTINE = "quarantine/ledger"
LEDGER_PROGRESS = "integration/ledger_ingest"
EXTRACTS = "landing/account_extracts"
EXTRACT_VERSIONS = "integration/account_extract_versions"
EXTRACT_QUARANTINE = "quarantine/account_extracts"

#: A batch stores a month in one file for about this many rows.
ROWS_PER_FILE = 500_000

PROGRESS_SCHEMA = StructType([StructField("source", StringType()),
                              StructField("through", DateType()),
                              StructField("state", StringType())])
SNAPSHOT_SUMMARY = StructType([StructField("table_name", StringType()),
                               StructField("rows_read", LongType()),
                               StructField("rows_stored", LongType()),
                               StructField("rows_quarantined", LongType())])
MASTER_TABLES = ["cities", "currencies", "location_types", "locations", "account_holders",
                 "staff", "accounts"]


def _path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _wh(spark, warehouse, job, source_dir) -> Warehouse:
    return Warehouse(spark, warehouse or default_root(spark, job, source_dir))


def ingest_ledger(spark: SparkSession, ledger: DataFrame, known_ids: DataFrame, wh: Warehouse,
                  through: dt.date | None = None) -> DataFrame:
    """Append new distinct ledger rows by month; unknown accounts go to quarantine.

    Only rows whose id is not stored yet are appended (checked against the stored months the
    batch touches), so a rerun after a stop neither loses nor repeats rows.

    Copies of a row share its account, date and time of record. So the rows are shuffled once, into the
    months they are stored by, and meet their copies there, those already stored included.
    """
    schema = SOURCE_SCHEMAS["ledger_entries"]
    cols = schema.fieldNames()
    rows = ledger if through is None else ledger.filter(known_by(F.col("recorded_at"), through))
    known, unknown = split_by_known(rows.select(*cols), "account_id", known_ids.select(F.col("id").alias("account_id")))
    unknown = checkpoint(deal_out(unknown, "id").dropDuplicates(["id"])).withColumn("reason", F.lit("unknown_account"))
    # What is stored is read with its declared schema, as a run that stored no row leaves no file to tell it.
    if wh.exists(LEDGER_QUARANTINE):
        held = spark.read.schema(schema).parquet(wh.path(LEDGER_QUARANTINE)).select("id")
        unknown = unknown.join(held, "id", "left_anti")
    unknown.select(*cols, "reason").hint("rebalance").write.mode("append").parquet(wh.path(LEDGER_QUARANTINE))

    known = known.withColumns({"month": month_start(F.col("transaction_date")), "stored": F.lit(False)})
    # One row for each month touched.
    recorded = F.unix_micros("recorded_at")
    months = known.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.min(recorded).alias("first"), F.max(recorded).alias("last")).collect()
    if months and wh.exists(CLEAN_LEDGER):
        first, last = (F.timestamp_micros(F.lit(pick((m[c] for m in months if m[c] is not None), default=None)).cast("long"))
                       for pick, c in ((min, "first"), (max, "last")))
        stored = spark.read.schema(StructType([*schema, StructField("month", DateType())])).parquet(wh.path(CLEAN_LEDGER)).filter(
            F.col("month").isin([m["month"] for m in months]) & (F.col("recorded_at").isNull() | F.col("recorded_at").between(first, last)))
        known = known.unionByName(stored.select("id", "account_id", "month", F.lit(True).alias("stored")), allowMissingColumns=True)
    shares = spark.createDataFrame([(m["month"], -(-m["n"] // ROWS_PER_FILE)) for m in months], "month date, shares long")
    dealt = deal_out(known.join(F.broadcast(shares), "month", "left").withColumn("share", F.expr("pmod(hash(account_id), shares)")), "month", "share")
    new = dealt.groupBy("month", "share", "id").agg(
        *[F.first(c).alias(c) for c in cols if c != "id"], F.max("stored").alias("stored")).filter("not stored")
    new.select(*cols, "month").write.mode("append").partitionBy("month").parquet(wh.path(CLEAN_LEDGER))
    return clean_ledger(spark, wh)


def clean_ledger(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored ledger: one row for each id of a known account."""
    schema = SOURCE_SCHEMAS["ledger_entries"]
    return spark.read.schema(schema).parquet(wh.path(CLEAN_LEDGER)).select(*schema.fieldNames())


def ledger_file_ingest(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                       through=None) -> DataFrame:
    """Ingest the raw ledger files: one row per id, unknown accounts quarantined, by month.

    After a run, the state of the source files is recorded with ``through``. While neither has
    changed, running again returns the stored ledger without reading the files.
    """
    wh = _wh(spark, warehouse, "ledger_file_ingest", source_dir)
    ledger = read_source(spark, _path(source_dir, "ledger_entries"), "ledger_entries")
    accounts = read_source(spark, _path(source_dir, "accounts"), "accounts")
    extracts = read_source(spark, _path(source_dir, "account_extracts"), "account_extracts")
    through = as_date(through) if through is not None else None
    read = ("ledger_entries.", "accounts.", "account_extracts.")
    state = "\n".join(t for t in source_identity(spark, source_dir) if t.startswith(read))
    done = ("ledger_entries", through, state)
    if wh.has(LEDGER_PROGRESS) and tuple(wh.read(LEDGER_PROGRESS, PROGRESS_SCHEMA).first()) == done:
        return clean_ledger(spark, wh)
    known_ids = accounts.select("id").unionByName(extracts.select("id"))
    stored = ingest_ledger(spark, ledger, known_ids, wh, through)
    wh.publish(spark.createDataFrame([done], PROGRESS_SCHEMA), LEDGER_PROGRESS)
    return stored


def extract_problems() -> F.Column:
    """Comma-separated reasons an extract row is invalid, NULL when it is valid."""
    reasons = F.array(
        F.when(F.length("account_number") > 20, F.lit("account_number_too_long")),
        F.when(F.col("id").isNull(), F.lit("missing_id")),
        F.when(F.col("extract_date").isNull(), F.lit("missing_extract_date")),
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer_id")),
        F.when(F.col("currency_id").isNull(), F.lit("missing_currency_id")),
    )
    kept = F.filter(reasons, lambda r: r.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(kept, ","))


def account_extract_ingest(spark: SparkSession, source_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Ingest account extracts: copies once, invalid rows quarantined, stored by extract date.

    Each run stores a version of its own, and then records it as the current one of every extract
    date it read. So a date whose rows are all invalid now loses its old rows, other dates keep
    theirs, and a run that stops halfway changes nothing.
    """
    wh = _wh(spark, warehouse, "account_extract_ingest", source_dir)
    rows = read_source(spark, _path(source_dir, "account_extracts"), "account_extracts") \
        .dropDuplicates().withColumn("reason", extract_problems())
    good = rows.filter(F.col("reason").isNull()).drop("reason")
    wh.publish(rows.filter(F.col("reason").isNotNull()), EXTRACT_QUARANTINE)
    version = wh.overwrite_partitioned(good, EXTRACTS, "extract_date")
    dates = rows.select("extract_date").distinct().withColumn("version", F.lit(version))
    if wh.has(EXTRACT_VERSIONS):
        dates = wh.read(EXTRACT_VERSIONS).join(dates, "extract_date", "left_anti").unionByName(dates)
    wh.publish(dates, EXTRACT_VERSIONS)
    return stored_extracts(spark, wh)


def stored_extracts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The valid rows of each extract date's latest ingest."""
    declared = SOURCE_SCHEMAS["account_extracts"]
    schema = StructType([*declared.fields, StructField("version", IntegerType())])
    rows = spark.read.schema(schema).parquet(wh.path(EXTRACTS))
    # One row for each extract date, so the table of versions is small.
    return rows.join(F.broadcast(wh.read(EXTRACT_VERSIONS)), ["extract_date", "version"]).select(
        "extract_date", *[c for c in declared.fieldNames() if c != "extract_date"])


def snapshot_path(table: str, day: dt.date) -> str:
    """Name of a master table's snapshot of one day; its latest version holds."""
    return f"snapshots/{table}/snapshot_date={day}"


def source_snapshot_ingest(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                           snapshot_date=None) -> DataFrame:
    """Store a dated snapshot of the master tables; NULL or repeated ids are quarantined."""
    wh = _wh(spark, warehouse, "source_snapshot_ingest", source_dir)
    day = as_date(snapshot_date) if snapshot_date is not None else dt.datetime.now(
        dt.timezone.utc).date()
    # Every table is checked before anything is stored.
    tables = {t: read_source(spark, _path(source_dir, t), t) for t in MASTER_TABLES}
    summary = []
    for table, df in tables.items():
        repeated = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter(
            (F.col("_n") > 1) | F.col("id").isNull()).select("id")
        bad_rows = df.filter(F.col("id").isNull()).unionByName(
            df.join(repeated.filter(F.col("id").isNotNull()), "id", "left_semi"))
        good = df.filter(F.col("id").isNotNull()).join(repeated, "id", "left_anti")
        stored = wh.publish(good, snapshot_path(table, day)).count()
        wh.publish(bad_rows, f"quarantine/{table}/snapshot_date={day}")
        read = df.count()
        summary.append((table, read, stored, read - stored))
    return spark.createDataFrame(summary, SNAPSHOT_SUMMARY)
