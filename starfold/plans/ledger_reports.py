"""Reports straight from the transaction ledger.

Every report first keeps one row per ledger ``id`` (copies of a row are exact re-deliveries) and
then aggregates with Spark's partial (map-side) aggregation, so one hot account or one repeated
id never sends all of its rows to a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.dates import (
    CALENDAR_START,
    CALENDAR_YEARS,
    as_date,
    calendar_end,
    day_after,
    is_weekend,
    month_start,
    us_week,
    utc_day_start,
)
from starfold.operators.calendar import build_calendar
from starfold.operators.checks import duplicate_keys
from starfold.operators.keys import assign_surrogate_keys
from starfold.operators.ledger import balances_as_of, distinct_ledger
from starfold.operators.scd import account_snapshot
from starfold.sources.bank import open_sources

REPORT_END = dt.date(2020, 12, 31)
EXACT = "decimal(38,6)"


def _ledger(spark: SparkSession, source_dir: str, where: Column | None = None) -> DataFrame:
    return distinct_ledger(open_sources(spark, source_dir).ledger_entries, where=where)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def account_balance_as_of(spark: SparkSession, source_dir: str, as_of="2020-12-31") -> DataFrame:
    """Balance, row count and last date of every account from its rows dated up to ``as_of``."""
    return balances_as_of(open_sources(spark, source_dir).ledger_entries, as_date(as_of))


def account_daily_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-of-day running balance of every account on each day it has ledger rows.

    The running sum runs over one row per account and day, so even the settlement account's
    window holds only its number of active days.
    """
    days = _ledger(spark, source_dir).groupBy("account_id", "transaction_date").agg(
        F.sum("amount").cast(EXACT).alias("day_net"), F.count(F.lit(1)).alias("entries"))
    running = Window.partitionBy("account_id").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.select("account_id", "transaction_date", "day_net",
                       F.sum("day_net").over(running).cast(EXACT).alias("balance"), "entries")


def account_first_last_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last transaction date and row count of every account, known or not."""
    sources = open_sources(spark, source_dir)
    activity = distinct_ledger(sources.ledger_entries, ["id", "account_id", "transaction_date"]) \
        .groupBy("account_id").agg(F.min("transaction_date").alias("first_date"),
                                   F.max("transaction_date").alias("last_date"),
                                   F.count(F.lit(1)).alias("entries"))
    known = sources.accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("_known"))
    return activity.join(known, "account_id", "full").select(
        "account_id", "first_date", "last_date",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("_known", F.lit(False)).alias("known"))


def amount_direction_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: inflows, outflows, zero and missing amounts, and the inflow/outflow sums."""
    a = F.col("amount")
    zero = F.lit(0).cast(EXACT)
    return _ledger(spark, source_dir).groupBy(month_start(F.col("transaction_date")).alias("month")) \
        .agg(F.count(F.when(a > 0, 1)).alias("inflows"),
             F.count(F.when(a < 0, 1)).alias("outflows"),
             F.count(F.when(a == 0, 1)).alias("zeros"),
             F.count(F.when(a.isNull(), 1)).alias("missing"),
             F.coalesce(F.sum(F.when(a > 0, a)), zero).cast(EXACT).alias("inflow_amount"),
             F.coalesce(F.sum(F.when(a < 0, a)), zero).cast(EXACT).alias("outflow_amount"))


def dormant_accounts(spark: SparkSession, source_dir: str, as_of="2020-12-31",
                     months: int = 6) -> DataFrame:
    """Open accounts with no ledger row dated in the ``months`` months before ``as_of``."""
    as_of = as_date(as_of)
    sources = open_sources(spark, source_dir)
    open_ids = account_snapshot(sources.accounts, sources.account_extracts, as_of).select(
        F.col("id").alias("account_id")).distinct()
    since = F.add_months(F.lit(as_of), -months)
    stats = (distinct_ledger(sources.ledger_entries,
                             where=F.col("transaction_date") <= F.lit(as_of))
             .groupBy("account_id")
             .agg(F.max("transaction_date").alias("last_date"),
                  F.sum("amount").cast(EXACT).alias("balance")))
    joined = open_ids.join(stats, "account_id", "left")
    return joined.filter(F.col("last_date").isNull() | (F.col("last_date") <= since)).select(
        "account_id", "last_date", "balance")


def late_arrival_report(spark: SparkSession, source_dir: str, mark="2020-06-30",
                        through="2020-12-31") -> DataFrame:
    """Rows dated on or before the mark but recorded after it: what a refresh never sees."""
    m, t = as_date(mark), as_date(through)
    rec = F.col("recorded_at")
    late = _ledger(
        spark, source_dir, (F.col("transaction_date") <= F.lit(m)) & (rec >= F.lit(utc_day_start(day_after(m))))
        & (rec < F.lit(utc_day_start(day_after(t)))))
    return late.groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.countDistinct("account_id").alias("accounts"),
        F.sum("amount").cast(EXACT).alias("amount_sum"),
        F.max(F.datediff(utc_date(rec), F.col("transaction_date"))).cast("int")
        .alias("max_delay_days"))


def ledger_calendar_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct ledger row with its calendar attributes (NULL outside the calendar).

    The calendar is generated with at most 366 rows a year, so it is broadcast.
    """
    cal = build_calendar(spark, CALENDAR_START, CALENDAR_YEARS).select(
        F.col("DateKey").alias("transaction_date"), "Weekday", "IsWeekend", "DOWInMonth",
        "WeekOfYear", "ISOWeekOfYear", "MonthYear", "LastDayOfMonth")
    rows = distinct_ledger(open_sources(spark, source_dir).ledger_entries,
                           ["id", "account_id", "transaction_date"])
    return rows.join(F.broadcast(cal), "transaction_date", "left").select(
        "id", "account_id", "transaction_date", "Weekday", "IsWeekend", "DOWInMonth",
        "WeekOfYear", "ISOWeekOfYear", "MonthYear", "LastDayOfMonth")


def ledger_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals of the raw ledger per month, repeats counted and then collapsed."""
    per_id = open_sources(spark, source_dir).ledger_entries.groupBy("id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("account_id").alias("account_id"),
        F.first("transaction_date").alias("transaction_date"), F.first("amount").alias("amount"))
    return per_id.groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        F.sum("_copies").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_ids"),
        F.countDistinct("account_id").alias("accounts"),
        F.sum("amount").cast(EXACT).alias("net_amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("null_amounts"))


def ledger_window_filter(spark: SparkSession, source_dir: str, after="2020-06-30",
                         through="2020-07-31") -> DataFrame:
    """Ledger rows dated in (after, through], copies kept; the filter reaches the scan."""
    d = F.col("transaction_date")
    return open_sources(spark, source_dir).ledger_entries.filter(
        (d > F.lit(as_date(after))) & (d <= F.lit(as_date(through))))


def location_type_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ledger activity per location type name, as stored.

    Rows are first reduced to one per location and month, so the join to locations sees a small
    table and the rows without a location never meet on one join key.
    """
    sources = open_sources(spark, source_dir)
    a = F.col("amount")
    zero = F.lit(0).cast(EXACT)
    per_location = _ledger(spark, source_dir).groupBy(
        "location_id", month_start(F.col("transaction_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.when(a > 0, a)).alias("inflow_amount"),
        F.sum(F.when(a < 0, a)).alias("outflow_amount"),
        F.count(F.when(a.isNull(), 1)).alias("null_amounts"))
    names = sources.locations.join(
        sources.location_types.select(F.col("id").alias("location_type_id"),
                                      F.col("name").alias("type_name")),
        "location_type_id", "left").select(F.col("id").alias("location_id"), "type_name")
    return per_location.join(names, "location_id", "left").groupBy("type_name", "month").agg(
        F.sum("entries").alias("entries"),
        F.coalesce(F.sum("inflow_amount"), zero).cast(EXACT).alias("inflow_amount"),
        F.coalesce(F.sum("outflow_amount"), zero).cast(EXACT).alias("outflow_amount"),
        F.sum("null_amounts").alias("null_amounts"))


def monthly_nets(ledger: DataFrame) -> DataFrame:
    """Per account and month start: net amount (NULL when all NULL) and row count."""
    return ledger.groupBy("account_id", month_start(F.col("transaction_date")).alias("_m")).agg(
        F.sum("amount").alias("_net"), F.count(F.lit(1)).alias("_rows"))


def month_spine(firsts: DataFrame, first_col: str, end: dt.date) -> DataFrame:
    """One row per account and month start from ``first_col``'s month through ``end``'s month.

    Each account gets at most one row per month of the span, however many ledger rows it has.
    """
    stop = F.lit(end.replace(day=1))
    start = F.trunc(F.col(first_col), "month")
    return firsts.filter(start <= stop).select(
        "account_id", F.explode(F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))).alias("_m"))


def dense_month_balances(ledger: DataFrame, end: dt.date) -> DataFrame:
    """(account_id, _m, balance at month end, rows in month) for every month of every account.

    Months run from the account's first row through ``end``; the balance is the exact running
    sum, NULL while no non-NULL amount has occurred.
    """
    nets = monthly_nets(ledger)
    firsts = nets.groupBy("account_id").agg(F.min("_m").alias("_first"))
    spine = month_spine(firsts, "_first", end)
    dense = spine.join(nets, ["account_id", "_m"], "left")
    running = Window.partitionBy("account_id").orderBy("_m").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return dense.select("account_id", "_m", F.sum("_net").over(running).cast(EXACT)
                        .alias("balance"), F.coalesce("_rows", F.lit(0)).alias("_rows"))


def negative_balance_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive month ends with a negative balance, per account (through 2020)."""
    dense = dense_month_balances(_ledger(spark, source_dir), REPORT_END)
    neg = F.coalesce(F.col("balance") < 0, F.lit(False))
    by_account = Window.partitionBy("account_id").orderBy("_m")
    runs = dense.withColumn("_neg", neg).withColumn(
        "_run", F.sum(F.when(~F.col("_neg"), 1).otherwise(0)).over(
            by_account.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (runs.filter("_neg").groupBy("account_id", "_run")
            .agg(F.last_day(F.min("_m")).alias("start_month"),
                 F.last_day(F.max("_m")).alias("end_month"),
                 F.count(F.lit(1)).cast("int").alias("months"),
                 F.min("balance").cast(EXACT).alias("min_balance"))
            .drop("_run"))


def quarter_end_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense quarter-end balances of every account from its first quarter through 2020."""
    ledger = _ledger(spark, source_dir)
    per_quarter = ledger.groupBy("account_id",
                                 F.trunc("transaction_date", "quarter").alias("_q")).agg(
        F.sum("amount").alias("_net"), F.count(F.lit(1)).alias("_rows"))
    firsts = per_quarter.groupBy("account_id").agg(F.min("_q").alias("_first"))
    stop = F.lit(dt.date(2020, 10, 1))
    spine = firsts.filter(F.col("_first") <= stop).select(
        "account_id", F.explode(F.sequence(F.col("_first"), stop, F.expr("INTERVAL 3 MONTH")))
        .alias("_q"))
    dense = spine.join(per_quarter, ["account_id", "_q"], "left")
    running = Window.partitionBy("account_id").orderBy("_q").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return dense.select(
        "account_id", F.last_day(F.add_months(F.col("_q"), 2)).alias("quarter_end"),
        F.sum("_net").over(running).cast(EXACT).alias("balance"),
        F.col("_rows").isNotNull().alias("moved"))


def pre_calendar_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account, its rows dated outside the calendar (2000-2029)."""
    d = F.col("transaction_date")
    outside = _ledger(
        spark, source_dir, (d < F.lit(CALENDAR_START)) | (d > F.lit(calendar_end(CALENDAR_START, CALENDAR_YEARS))))
    return outside.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").cast(EXACT).alias("amount_sum"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by several rows (or with NULL parts) in the ledger and the extracts."""
    sources = open_sources(spark, source_dir)

    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    ledger = duplicate_keys(sources.ledger_entries, ["id"]).select(
        F.lit("ledger_entries").alias("table_name"), text(F.col("id")).alias("key_value"),
        "row_count", "identical")
    extracts = duplicate_keys(sources.account_extracts, ["extract_date", "id"]).select(
        F.lit("account_extracts").alias("table_name"),
        F.concat_ws("|", text(F.date_format("extract_date", "yyyy-MM-dd")), text(F.col("id")))
        .alias("key_value"), "row_count", "identical")
    return ledger.unionByName(extracts)


def surrogate_key_assign(spark: SparkSession, source_dir: str, after: int = 0) -> DataFrame:
    """Consecutive keys for every ledger row in (account_id, transaction_date, id) order."""
    ledger = open_sources(spark, source_dir).ledger_entries.select(
        "id", "account_id", "transaction_date")
    keyed = assign_surrogate_keys(ledger, "row_key", ["account_id", "transaction_date", "id"],
                                  after=int(after))
    return keyed.select("row_key", "id", "account_id", "transaction_date")


def top_outflow_accounts_month(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest total outflow in each month.

    The rank filter is planned as a window group limit, so each task sends at most ``k`` rows
    per month to the final ranking.
    """
    per_account = _ledger(spark, source_dir, F.col("amount") < 0).groupBy(
        month_start(F.col("transaction_date")).alias("month"), "account_id").agg(
        F.abs(F.sum("amount")).cast(EXACT).alias("outflow"))
    w = Window.partitionBy("month").orderBy(F.col("outflow").desc(), F.col("account_id"))
    return per_account.withColumn("place", F.row_number().over(w)).filter(
        F.col("place") <= k).select("month", F.col("place").cast("int"), "account_id", "outflow")


def unknown_account_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows of accounts found in neither the account table nor any extract."""
    sources = open_sources(spark, source_dir)
    ids = sources.accounts.select("id").unionByName(sources.account_extracts.select("id"))
    per_account = _ledger(spark, source_dir).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").cast(EXACT).alias("amount_sum"),
        F.min("recorded_at").alias("first_recorded"), F.max("recorded_at").alias("last_recorded"))
    return per_account.join(ids.select(F.col("id").alias("account_id")), "account_id",
                            "left_anti")


def weekend_activity_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's outflows, by count and amount, that fall on Saturday or Sunday."""
    out = _ledger(spark, source_dir, F.col("amount") < 0)
    wk = is_weekend(F.col("transaction_date"))
    agg = out.groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("outflows"), F.count(F.when(wk, 1)).alias("weekend_outflows"),
        F.sum("amount").alias("_all"), F.sum(F.when(wk, F.col("amount"))).alias("_weekend"))
    return agg.select(
        "month", "outflows", "weekend_outflows",
        (F.col("weekend_outflows") / F.col("outflows")).cast("double").alias("count_share"),
        (F.coalesce(F.col("_weekend"), F.lit(0)).cast("double") / F.col("_all").cast("double"))
        .alias("amount_share"))


def weekly_outflows_us_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outflows per year and US week (Sunday-start weeks, week 1 holds 1 January)."""
    d = F.col("transaction_date")
    end = calendar_end(CALENDAR_START, CALENDAR_YEARS)
    out = _ledger(
        spark, source_dir, (F.col("amount") < 0) & (d >= F.lit(CALENDAR_START)) & (d <= F.lit(end)))
    return out.groupBy(F.year(d).alias("Year"), us_week(d).cast("tinyint").alias("WeekOfYear")) \
        .agg(F.count(F.lit(1)).alias("outflows"),
             F.sum("amount").cast(EXACT).alias("outflow_amount"),
             F.countDistinct("account_id").alias("accounts"))


def sampled_ledger_audit(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                         seed: int = 0) -> DataFrame:
    """A reproducible audit sample: each distinct id is drawn with probability ``fraction``.

    The draw hashes the id with the seed, so it does not depend on partitioning or on which copy
    of a repeated row is kept.
    """
    u = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(2 ** 53)) / F.lit(float(2 ** 53))
    return _ledger(spark, source_dir, u < F.lit(fraction))
