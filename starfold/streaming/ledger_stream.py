"""Streaming ledger jobs on Structured Streaming.

The ledger arrives as Parquet files in a landing folder. One job, :func:`stream_ingest`, drops
re-delivered copies, however late they come, and stores each row once. The other jobs read what it
stored as a stream of their own (:func:`stored_rows`), so none of them has to remember ids.

Every job keeps its progress in a checkpoint folder. What it finds in a micro-batch is stored under
the number of the batch, and a batch that is run again replaces its own part. So a job that was
stopped at any point and started again on the same checkpoint ends with the same tables. No result
depends on the order or the size of the batches: rows are never dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.compare import is_atm_name
from starfold.functions.dates import month_start
from starfold.plans.ingest import CLEAN_LEDGER, LEDGER_QUARANTINE, clean_ledger, ingest_ledger
from starfold.sources.schemas import SOURCE_SCHEMAS
from starfold.sources.store import Warehouse

LEDGER_SCHEMA = SOURCE_SCHEMAS["ledger_entries"]
EXACT = "decimal(38,6)"

BALANCE_UPDATES = "stream/balance_updates"
BALANCES = "stream/balances"
BALANCE_COLUMNS = "account_id long, balance decimal(38,6), entries long, last_recorded timestamp"
FLOWS = "stream/flows"
FLOW_SUMS = ("on_time", "inflows", "inflow_amount", "outflows", "outflow_amount", "late_rows")
FLOW_COLUMNS = ("account_id long, on_time long, inflows long, inflow_amount decimal(38,6), outflows long, "
                "outflow_amount decimal(38,6), late_rows long, month date")
LATE_ROWS = "stream/late_rows"
CLOSED_MONTHS = "stream/closed_months"
CLOCK = "stream/clock"
WITHDRAWALS = "stream/atm_withdrawals"
WITHDRAWAL_COLUMNS = ("id long, account_id long, transaction_date date, withdrawn decimal(18,6), "
                      "recorded_at timestamp, month date")
ALERTS = "stream/atm_alerts"
ALERT_COLUMNS = ("account_id long, transaction_date date, withdrawn decimal(38,6), withdrawals long, "
                 "first_alert_at timestamp, first_time boolean")


def read_ledger_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The ledger landing folder as a stream, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(LEDGER_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def stored_rows(spark: SparkSession, wh: Warehouse, files_per_batch: int = 1000) -> DataFrame:
    """All rows that the ingest has stored, as a stream without copies, unknown accounts included."""
    clean, held = (read_ledger_stream(spark, wh.path(t), files_per_batch).select(*LEDGER_SCHEMA.fieldNames())
                   for t in (CLEAN_LEDGER, LEDGER_QUARANTINE))
    return clean.unionByName(held)


def _run(stream: DataFrame, batch, checkpoint_dir: str, mode: str = "append") -> None:
    """Handle everything that has arrived since the last run, then stop."""
    (stream.writeStream.outputMode(mode).foreachBatch(batch).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def _store_part(df: DataFrame, wh: Warehouse, name: str, batch_id: int, *by: str) -> None:
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{wh.path(name)}/batch_id={batch_id}")


def _parts(spark: SparkSession, wh: Warehouse, name: str, columns: str) -> DataFrame:
    return spark.read.schema(f"{columns}, batch_id long").parquet(wh.path(name))


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` per key."""
    others = [c for c in updates.columns if c not in keys]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("newest"))
    return newest.select(*keys, "newest.*")


# Ingest -----------------------------------------------------------------------------------------

def stream_ingest(stream: DataFrame, known_ids: DataFrame, wh: Warehouse,
                  checkpoint_dir: str) -> DataFrame:
    """Append each batch's new ids to the clean ledger; unknown accounts go to quarantine.

    The batch is checked against the stored months it touches, so copies arriving in any later
    batch, or a batch replayed after a restart, add nothing.
    """
    spark = stream.sparkSession
    _run(stream, lambda df, _: ingest_ledger(spark, df, known_ids, wh), checkpoint_dir)
    return clean_ledger(spark, wh)


# Running balance --------------------------------------------------------------------------------

def stream_running_balance(stream: DataFrame, wh: Warehouse, checkpoint_dir: str,
                           batches_per_summary: int = 50) -> DataFrame:
    """Keep every account's balance, row count and last ``recorded_at`` current.

    ``stream`` has each ledger row once. The state is one row per account. After each batch, the
    accounts that it changed are stored; every ``batches_per_summary`` batches these updates are
    summed up in a table of all accounts, so readers need only the updates since.
    """
    spark = stream.sparkSession
    totals = stream.groupBy("account_id").agg(
        F.sum("amount").cast(EXACT).alias("balance"), F.count(F.lit(1)).alias("entries"),
        F.max("recorded_at").alias("last_recorded"))

    def batch(df: DataFrame, batch_id: int) -> None:
        _store_part(df, wh, BALANCE_UPDATES, batch_id)
        if (batch_id + 1) % batches_per_summary == 0:
            wh.publish(_latest_balances(spark, wh), BALANCES)

    _run(totals, batch, checkpoint_dir, "update")
    return running_balances(spark, wh)


def _latest_balances(spark: SparkSession, wh: Warehouse) -> DataFrame:
    updates = _parts(spark, wh, BALANCE_UPDATES, BALANCE_COLUMNS)
    if wh.has(BALANCES):
        summary = wh.read(BALANCES)
        through = summary.agg(F.max("batch_id")).first()[0]
        updates = summary.unionByName(updates.filter(F.col("batch_id") > F.lit(-1 if through is None else through)))
    return latest_per_key(updates, ["account_id"])


def running_balances(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The balance of every account after the last batch."""
    return _latest_balances(spark, wh).drop("batch_id")


# Monthly flows with a grace period ---------------------------------------------------------------

def _closing_day(month: Column, grace_days: int) -> Column:
    return F.date_add(F.add_months(month, 1), grace_days)


def stream_monthly_flows(stream: DataFrame, wh: Warehouse, checkpoint_dir: str,
                         grace_days: int = 10) -> DataFrame:
    """Monthly inflow and outflow totals per account, closed ``grace_days`` after month end.

    ``stream`` has each ledger row once. A row is on time when recorded before the first day of the
    next month plus the grace period (00:00 UTC); later rows go to the late output and never change
    a closed month. Each batch stores its sums by month. Once the newest ``recorded_at`` passes a
    month's closing day, the sums of the month are added up and emitted as closed. If a row that was
    recorded in time reaches the stream after that, its account's month is emitted again, corrected.
    """
    spark = stream.sparkSession
    a = F.col("amount")
    total = lambda which: F.coalesce(F.sum(F.when(which, a)), F.lit(0)).cast(EXACT)

    def batch(df: DataFrame, batch_id: int) -> None:
        month = month_start(F.col("transaction_date"))
        closes_ms = F.unix_date(_closing_day(month, grace_days)).cast("long") * 86_400_000
        rows = df.withColumns({"month": month, "late": F.unix_millis("recorded_at") >= closes_ms}).persist()
        _store_part(rows.filter("late").drop("late"), wh, LATE_ROWS, batch_id)
        on_time = ~F.col("late")
        _store_part(rows.groupBy("account_id", "month").agg(
            F.count(F.when(on_time, 1)).alias("on_time"),
            F.count(F.when(on_time & (a > 0), 1)).alias("inflows"), total(on_time & (a > 0)).alias("inflow_amount"),
            F.count(F.when(on_time & (a < 0), 1)).alias("outflows"), total(on_time & (a < 0)).alias("outflow_amount"),
            F.count(F.when(F.col("late"), 1)).alias("late_rows")), wh, FLOWS, batch_id, "month")
        newest = rows.agg(F.max(F.unix_millis("recorded_at"))).first()[0]
        rows.unpersist()
        _close_months(spark, wh, batch_id, newest and newest // 86_400_000, grace_days)

    _run(stream, batch, checkpoint_dir)
    return monthly_flows(_parts(spark, wh, FLOWS, FLOW_COLUMNS))


def _close_months(spark: SparkSession, wh: Warehouse, batch_id: int, newest: int | None, grace_days: int) -> None:
    """Emit the months whose closing day this batch passed, and corrections of months closed before.

    Days are counted from 1970-01-01. The clock, the newest day seen, is handed from batch to batch.
    """
    before = None
    if wh.exists(f"{CLOCK}/batch_id={batch_id - 1}"):
        before = spark.read.schema("day int").parquet(f"{wh.path(CLOCK)}/batch_id={batch_id - 1}").first()[0]
    now = max((d for d in (before, newest) if d is not None), default=None)
    _store_part(spark.createDataFrame([(now,)], "day int"), wh, CLOCK, batch_id)
    if now is None:
        return
    sums = _parts(spark, wh, FLOWS, FLOW_COLUMNS).filter(F.col("batch_id") <= batch_id)
    closes = F.unix_date(_closing_day(F.col("month"), grace_days))
    due = sums.filter(closes <= now)
    if before is not None:
        changed = sums.filter((F.col("batch_id") == batch_id) & (F.col("on_time") > 0) & (closes <= before))
        # One value for each month changed after it closed: they prune the stored sums.
        months = [r[0] for r in changed.select("month").distinct().collect()]
        due = due.filter(closes > before).unionByName(
            sums.filter(F.col("month").isin(months)).join(changed.select("account_id", "month"), ["account_id", "month"], "left_semi"))
    _store_part(monthly_flows(due), wh, CLOSED_MONTHS, batch_id)


def monthly_flows(sums: DataFrame) -> DataFrame:
    """Totals per account and month with a row on time, from the sums of batches."""
    flows = sums.groupBy("account_id", "month").agg(*[F.sum(c).alias(c) for c in FLOW_SUMS]).filter("on_time > 0")
    return flows.select("account_id", "month", "inflows", F.col("inflow_amount").cast(EXACT), "outflows",
                        F.col("outflow_amount").cast(EXACT), "late_rows")


# ATM withdrawal alerts --------------------------------------------------------------------------

def days_over_limit(withdrawals: DataFrame, limit: float, batch_id: int) -> DataFrame:
    """Accounts and days that withdrew more than ``limit``, and when the running sum first did.

    Rows count in ``recorded_at`` then ``id`` order. ``first_time`` tells whether the day was within the
    limit before this batch.
    """
    day = ["account_id", "transaction_date"]
    limit = F.lit(str(limit)).cast(EXACT)
    running = F.sum("withdrawn").over(Window.partitionBy(*day).orderBy("recorded_at", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    before = F.coalesce(F.sum(F.when(F.col("batch_id") < batch_id, F.col("withdrawn"))), F.lit(0))
    return withdrawals.withColumn("running", running).groupBy(*day).agg(
        F.sum("withdrawn").cast(EXACT).alias("withdrawn"), F.count(F.lit(1)).alias("withdrawals"),
        F.min(F.when(F.col("running") > limit, F.col("recorded_at"))).alias("first_alert_at"),
        (before <= limit).alias("first_time")).filter(F.col("withdrawn") > limit)


def stream_atm_alerts(stream: DataFrame, locations: DataFrame, location_types: DataFrame,
                      wh: Warehouse, checkpoint_dir: str, limit: float = 2000) -> DataFrame:
    """Alert once per account and day when ATM withdrawals exceed ``limit`` in absolute value.

    ``stream`` has each ledger row once. Withdrawals are rows with amount < 0 at locations whose type
    name means ATM. They are stored by month, and each batch looks again at the days it touches. The
    first time that a day is over the limit is the alert; later batches only update its totals.
    """
    spark = stream.sparkSession
    atm_types = location_types.filter(is_atm_name(F.col("name"))).select(
        F.col("id").alias("location_type_id"))
    atm_ids = locations.join(atm_types, "location_type_id", "left_semi").select(
        F.col("id").alias("location_id"))

    def batch(df: DataFrame, batch_id: int) -> None:
        new = df.filter(F.col("amount") < 0).join(atm_ids, "location_id", "left_semi").select(
            "id", "account_id", "transaction_date", F.abs("amount").cast("decimal(18,6)").alias("withdrawn"),
            "recorded_at", month_start(F.col("transaction_date")).alias("month"))
        _store_part(new, wh, WITHDRAWALS, batch_id, "month")
        stored = _parts(spark, wh, WITHDRAWALS, WITHDRAWAL_COLUMNS).filter(F.col("batch_id") <= batch_id)
        touched = stored.filter(F.col("batch_id") == batch_id).select("account_id", "transaction_date", "month").distinct()
        # One value for each month touched: they prune the stored withdrawals.
        months = [r[0] for r in touched.select("month").distinct().collect()]
        days = stored.filter(F.col("month").isin(months)).join(touched, ["account_id", "transaction_date"], "left_semi")
        _store_part(days_over_limit(days, limit, batch_id), wh, ALERTS, batch_id)

    _run(stream, batch, checkpoint_dir)
    return latest_per_key(_parts(spark, wh, ALERTS, ALERT_COLUMNS), ["account_id", "transaction_date"]).select(
        "account_id", "transaction_date", "withdrawn", "withdrawals", "first_alert_at")
