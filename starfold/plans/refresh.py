"""Incremental refresh of the monthly fact, driven by a high-water mark.

The load-state table ``integration/last_aggregation`` holds, per fact, the date up to which the
ledger has been summarised. A refresh for a workday W:

1. reads the mark M (a missing or NULL mark is an error, never "load nothing");
2. adds the ledger rows recorded since the last run to the stored monthly totals (``plans.totals``);
3. finds the account-months with ledger rows known at W and dated in (M, W];
4. rebuilds each of them from the account's monthly totals, with keys of the dimension versions in
   force on W;
5. stores the touched months as new parts of the fact, then the new mark, and publishes all of it as
   one release, so a run that stops on the way changes nothing and is repaired by running W again.

Only step 2 and 3 read the ledger, each with conditions on dates by which the scan skips older rows.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from starfold.functions.dates import (
    CALENDAR_START,
    CALENDAR_YEARS,
    as_date,
    as_timestamp,
    day_after,
)
from starfold.operators.calendar import whole_month_bounds
from starfold.operators.keys import max_key
from starfold.operators.ledger import (
    account_month_measures,
    distinct_by_month,
    ledger_known_at,
    measures_of_totals,
)
from starfold.operators.scd import account_snapshot, enable_versioning, latest_extract_date
from starfold.plans.facts import FACT_TABLE, account_keys, build_fact, fact_rows_only, key_measures
from starfold.plans.history import ACCOUNT_DIM, ACCOUNT_VERSIONED, apply_extract, store_applied
from starfold.plans.totals import store_arrivals, store_recent_totals, totals_dated_by
from starfold.plans.warehouse import dimension_path, full_load, read_fact
from starfold.sources.bank import BankSources, open_sources
from starfold.sources.schemas import (
    DIM_ACCOUNT,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    FACT_ACCOUNT_DETAILS,
    FACT_KEYS,
    FACT_NAME,
    LAST_AGGREGATION,
    MEASURES,
    versioned,
)
from starfold.sources.store import Warehouse, checkpoint, default_root

MARK_TABLE = "integration/last_aggregation"
DIM_SCHEMAS = {"customer": DIM_CUSTOMER, "currency": DIM_CURRENCY, "employee": DIM_EMPLOYEE,
               "account": DIM_ACCOUNT}
ADVANCE_SCHEMA = StructType([StructField("FactName", StringType()),
                             StructField("previous_mark", DateType()),
                             StructField("LastAggregation", DateType())])

APPLIED_TABLE = "integration/applied_workdays"
APPLIED_SCHEMA = StructType(
    [StructField(c, DateType()) for c in ("workday", "extract_date", "mark_before")]
    + [StructField(c, LongType()) for c in ("versions_added", "months_rebuilt", "rows_deleted",
                                            "rows_inserted", "rows_rejected")])

#: Account-months that a refresh couldn't load, with one part for each workday.
WORKDAY_REJECTS = "rejects/account_details_refresh"
REJECT_SCHEMA = StructType([StructField("AccountID", LongType()),
                            *[f for f in FACT_ACCOUNT_DETAILS if f.name != "AccountDetailsKey"]])

DEFAULT_CUTOFF = dt.date(2020, 6, 30)
DEFAULT_WORKDAY = dt.date(2020, 8, 31)


class MissingMarkError(RuntimeError):
    """The fact has no usable high-water mark."""


# Load state -------------------------------------------------------------------------------------

def read_mark(wh: Warehouse, fact_name: str = FACT_NAME) -> dt.date:
    if not wh.has(MARK_TABLE):
        raise MissingMarkError(f"no load-state table under {wh.root}")
    rows = wh.read(MARK_TABLE, LAST_AGGREGATION).filter(F.col("FactName") == fact_name).collect()
    if not rows or rows[0]["LastAggregation"] is None:
        raise MissingMarkError(f"{fact_name} has no high-water mark")
    return rows[0]["LastAggregation"]


def write_mark(wh: Warehouse, value: dt.date, fact_name: str = FACT_NAME) -> DataFrame:
    """Store ``value`` as the mark of ``fact_name``; other facts keep theirs."""
    spark = wh.spark
    new = spark.createDataFrame([(fact_name, value)], LAST_AGGREGATION)
    if wh.has(MARK_TABLE):
        others = wh.read(MARK_TABLE, LAST_AGGREGATION).filter(F.col("FactName") != fact_name)
        new = others.unionByName(new)
    # The control table has one row per fact, so it is collected and stored as a literal table.
    rows = [tuple(r) for r in new.collect()]
    return wh.publish(spark.createDataFrame(rows, LAST_AGGREGATION), MARK_TABLE)


def seed_mark(wh: Warehouse, fact: DataFrame, seed: dt.date | None = None) -> DataFrame:
    """Record the fact's greatest DateKey (or ``seed``) as its mark; empty facts need a seed."""
    value = seed if seed is not None else fact.agg(F.max("DateKey")).first()[0]
    if value is None:
        raise MissingMarkError("the fact is empty; give a seed date")
    return write_mark(wh, value)


# Start state ------------------------------------------------------------------------------------

def version_stored_dimensions(wh: Warehouse) -> None:
    """Add validity columns to the four stored dimensions that do not have them yet."""
    for name, schema in DIM_SCHEMAS.items():
        dim = wh.read(dimension_path(name))
        if "ValidFrom" not in dim.columns:
            wh.publish(enable_versioning(dim.select(*schema.fieldNames()))
                       .select(*versioned(schema).fieldNames()), dimension_path(name))


def start_state(sources: BankSources, wh: Warehouse, cutoff: dt.date) -> dt.date:
    """Full load of rows known at ``cutoff``, versioned dimensions, seeded mark; returns it."""
    with wh.release(cutoff):
        result = full_load(sources, wh, cutoff, with_calendar=False)
        version_stored_dimensions(wh)
        seed_mark(wh, result.fact)
    return read_mark(wh)


def has_state(wh: Warehouse) -> bool:
    return wh.has(MARK_TABLE) and wh.has(ACCOUNT_DIM)


# Refresh ----------------------------------------------------------------------------------------

def touched_pairs(ledger: DataFrame, snapshot: DataFrame, mark: dt.date, workday: dt.date,
                  first_day: dt.date, last_day: dt.date) -> DataFrame:
    """(AccountID, DateKey, entries) with de-duplicated rows dated in (mark, workday].

    Rows are counted per account and month first, and only then kept for source accounts, so a
    hot account is reduced before any join.
    """
    lo = max(mark, first_day - dt.timedelta(days=1))
    hi = min(workday, last_day)
    dated = (F.col("transaction_date") > F.lit(lo)) & (F.col("transaction_date") <= F.lit(hi))
    counts = distinct_by_month(ledger, [], dated).groupBy(F.col("account_id").alias("AccountID"), "DateKey").agg(
        F.count(F.lit(1)).alias("entries"))
    ids = snapshot.select(F.col("id").alias("AccountID"))
    return counts.join(ids, "AccountID", "left_semi")


def history_of(ledger: DataFrame, pairs: DataFrame, workday: dt.date) -> DataFrame:
    """Ledger rows dated up to ``workday`` of the accounts in ``pairs``, copies included.

    Only touched accounts are rebuilt, so a daily run handles their history, not everyone's.
    """
    ids = pairs.select(F.col("AccountID").alias("account_id")).distinct()
    return ledger.filter(F.col("transaction_date") <= F.lit(workday)).join(ids, "account_id",
                                                                           "left_semi")


def stored_dimensions(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read(dimension_path(name), versioned(schema))
            for name, schema in DIM_SCHEMAS.items()}


def rebuild_touched(sources: BankSources, wh: Warehouse, mark: dt.date, workday: dt.date,
                    key_after: int, calendar_start: dt.date = CALENDAR_START,
                    calendar_years: int = CALENDAR_YEARS) -> tuple[DataFrame, DataFrame]:
    """(rebuilt fact rows with AccountID, rejected rows) for the months touched in (mark, W]."""
    first_day, last_day = whole_month_bounds(calendar_start, calendar_years)
    ledger = ledger_known_at(sources.ledger_entries, workday)
    snapshot = account_snapshot(sources.accounts, sources.account_extracts, workday)
    pairs = checkpoint(touched_pairs(ledger, snapshot, mark, workday, first_day, last_day))
    dims = stored_dimensions(wh)
    keys = account_keys(snapshot, dims["customer"], dims["currency"], dims["employee"],
                        dims["account"], as_of=workday)
    accounts = pairs.select(F.col("AccountID").alias("account_id")).distinct()
    since = max(day_after(mark), first_day)  # no touched month is earlier
    measures = measures_of_totals(totals_dated_by(sources, wh, workday, accounts, since), first_day, last_day)
    return key_measures(measures.join(pairs, ["AccountID", "DateKey"], "left_semi"), keys, key_after)


class RefreshRun(NamedTuple):
    """What one fact refresh found and changed."""

    mark_before: dt.date
    months_rebuilt: int
    rows_deleted: int
    rows_inserted: int
    rows_rejected: int


def refresh_fact(sources: BankSources, wh: Warehouse, workday: dt.date,
                 by_business_key: bool = False) -> RefreshRun:
    """Refresh the stored fact for ``workday`` and advance the mark.

    Existing rows are replaced when a rebuilt row has the same five keys, or, with
    ``by_business_key``, the same AccountID and DateKey.
    """
    with wh.release(workday):
        mark = read_mark(wh)
        store_arrivals(sources, wh, workday)
        store_recent_totals(wh)
        existing = read_fact(wh)
        after = max_key(existing, "AccountDetailsKey")
        rebuilt, rejects = rebuild_touched(sources, wh, mark, workday, after)
        rebuilt = checkpoint(rebuilt)
        # The touched months number at most the months of the calendar, so broadcasting them is safe.
        months = rebuilt.select("DateKey").distinct()
        in_months = existing.join(F.broadcast(months), "DateKey", "left_semi")
        if by_business_key:
            owners = wh.read(ACCOUNT_DIM, ACCOUNT_VERSIONED).select("AccountKey", "AccountID")
            survivors = (in_months.join(owners, "AccountKey", "left")
                         .join(rebuilt.select("AccountID", "DateKey"), ["AccountID", "DateKey"],
                               "left_anti"))
        else:
            survivors = in_months.join(rebuilt.select(*FACT_KEYS), FACT_KEYS, "left_anti")
        staged = checkpoint(fact_rows_only(survivors).unionByName(fact_rows_only(rebuilt)))
        inserted = rebuilt.count()
        rejected = wh.publish(rejects.select(*REJECT_SCHEMA.fieldNames()), WORKDAY_REJECTS, str(workday)).count()
        deleted = in_months.count() + inserted - staged.count()
        if inserted:
            wh.replace_partitions(staged, FACT_TABLE, "DateKey")
        write_mark(wh, workday)
    return RefreshRun(mark, inserted + rejected, deleted, inserted, rejected)


def daily_refresh(sources: BankSources, wh: Warehouse, workday: dt.date, now: dt.datetime,
                  by_business_key: bool = False) -> None:
    """Apply the day's account extract, refresh the fact and record the workday as applied."""
    with wh.release(workday):
        dim = wh.read(ACCOUNT_DIM, ACCOUNT_VERSIONED)
        nxt, set_aside = apply_extract(sources, dim, workday, now)
        added = store_applied(wh, nxt, set_aside).count() - dim.count()
        run = refresh_fact(sources, wh, workday, by_business_key)
        extract = latest_extract_date(sources.account_extracts, workday)
        record_workday(wh, (workday, extract, run.mark_before, added, *run[1:]))


def applied_workdays(wh: Warehouse) -> list[tuple]:
    """The record of applied workdays: one row for each, so it is small enough to collect."""
    if not wh.has(APPLIED_TABLE):
        return []
    return sorted((tuple(r) for r in wh.read(APPLIED_TABLE, APPLIED_SCHEMA).collect()),
                  key=lambda r: r[0])


def record_workday(wh: Warehouse, row: tuple) -> None:
    """Record a workday after its fact and mark are stored; a workday run again keeps its record."""
    rows = applied_workdays(wh)
    if row[0] not in {r[0] for r in rows}:
        wh.publish(wh.spark.createDataFrame([*rows, row], APPLIED_SCHEMA), APPLIED_TABLE)


# Jobs -------------------------------------------------------------------------------------------

def _setup(spark: SparkSession, source_dir: str, warehouse: str | None, job: str, **parameters):
    return open_sources(spark, source_dir), Warehouse(
        spark, warehouse or default_root(spark, job, source_dir, **parameters))


def _now(now, day: dt.date) -> dt.datetime:
    return as_timestamp(now) if now is not None else as_timestamp(day_after(day))


def fact_watermark_seed(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                        seed=None) -> DataFrame:
    """Full load, then record the fact's latest DateKey (or ``seed``) as its mark."""
    sources, wh = _setup(spark, source_dir, warehouse, "fact_watermark_seed")
    result = full_load(sources, wh, with_calendar=False)
    return seed_mark(wh, result.fact, as_date(seed) if seed is not None else None)


def fact_watermark_advance(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                           cutoff=DEFAULT_CUTOFF, workday=DEFAULT_WORKDAY) -> DataFrame:
    """Refresh a load made at ``cutoff`` for ``workday``; report the mark before and after."""
    sources, wh = _setup(spark, source_dir, warehouse, "fact_watermark_advance")
    workday = as_date(workday)
    start_state(sources, wh, as_date(cutoff))
    previous = refresh_fact(sources, wh, workday).mark_before
    marks = wh.read(MARK_TABLE, LAST_AGGREGATION)
    return marks.select(
        "FactName",
        F.when(F.col("FactName") == FACT_NAME, F.lit(previous)).otherwise(
            F.col("LastAggregation")).alias("previous_mark"),
        "LastAggregation")


def account_month_fact_refresh(spark: SparkSession, source_dir: str,
                               warehouse: str | None = None, cutoff=DEFAULT_CUTOFF,
                               workday=DEFAULT_WORKDAY) -> DataFrame:
    """Full load at ``cutoff``, then an incremental fact refresh for ``workday``."""
    sources, wh = _setup(spark, source_dir, warehouse, "account_month_fact_refresh")
    start_state(sources, wh, as_date(cutoff))
    refresh_fact(sources, wh, as_date(workday))
    return read_fact(wh)


def daily_warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                            cutoff=DEFAULT_CUTOFF, workday=DEFAULT_WORKDAY,
                            now=None) -> DataFrame:
    """The daily run: account extract into the dimension, then the fact refresh.

    Starts from a full load at ``cutoff`` when the warehouse has no state yet; otherwise runs on
    the stored state, so running a workday again changes nothing.
    """
    sources, wh = _setup(spark, source_dir, warehouse, "daily_warehouse_refresh",
                         cutoff=cutoff, now=now)
    workday = as_date(workday)
    if not has_state(wh):
        start_state(sources, wh, as_date(cutoff))
    daily_refresh(sources, wh, workday, _now(now, workday))
    return read_fact(wh)


def fact_refresh_by_business_key(spark: SparkSession, source_dir: str,
                                 warehouse: str | None = None, cutoff=DEFAULT_CUTOFF,
                                 workday=DEFAULT_WORKDAY, now=None) -> DataFrame:
    """Daily run that replaces fact rows by (AccountID, DateKey): no double count."""
    sources, wh = _setup(spark, source_dir, warehouse, "fact_refresh_by_business_key")
    workday = as_date(workday)
    start_state(sources, wh, as_date(cutoff))
    daily_refresh(sources, wh, workday, _now(now, workday), by_business_key=True)
    return read_fact(wh)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first.replace(day=1)
    while d <= last:
        nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append(nxt - dt.timedelta(days=1))
        d = nxt
    return out


DEFAULT_CATCH_UP = month_ends(dt.date(2020, 7, 1), dt.date(2020, 12, 31))


def catch_up(sources: BankSources, wh: Warehouse, cutoff: dt.date, workdays: list[dt.date],
             now: dt.datetime) -> None:
    """Run the daily refresh for each workday that is not recorded as applied, in order.

    The mark can't tell which days were applied: a row dated ahead moves it past days to come.
    """
    if not has_state(wh):
        start_state(sources, wh, cutoff)
    done = {row[0] for row in applied_workdays(wh)}
    for day in sorted(set(workdays) - done):
        daily_refresh(sources, wh, day, now)


def refresh_catch_up(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                     cutoff=DEFAULT_CUTOFF, workdays=None, now=None) -> DataFrame:
    """Bring a stale warehouse up to date, one missed workday at a time (resumable)."""
    _, wh = caught_up(spark, source_dir, warehouse, cutoff, workdays, now)
    return read_fact(wh)


def caught_up(spark: SparkSession, source_dir: str, warehouse: str | None, cutoff, workdays, now,
              job: str = "refresh_catch_up") -> tuple[BankSources, Warehouse]:
    """The sources, and the warehouse after all ``workdays`` (by default six month ends) are applied."""
    days = [as_date(d) for d in (workdays or DEFAULT_CATCH_UP)]
    sources, wh = _setup(spark, source_dir, warehouse, job, cutoff=cutoff, workdays=days, now=now)
    catch_up(sources, wh, as_date(cutoff), days, _now(now, max(days)))
    return sources, wh


def applied_workday_log(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                        cutoff=DEFAULT_CUTOFF, workdays=None, now=None) -> DataFrame:
    """Catch up as ``refresh_catch_up`` does; return what each workday's run found and changed."""
    _, wh = caught_up(spark, source_dir, warehouse, cutoff, workdays, now, "applied_workday_log")
    return wh.read(APPLIED_TABLE, APPLIED_SCHEMA)


def fact_mark_rewind_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                             cutoff=DEFAULT_CUTOFF, workday="2020-12-31", rewind="2020-03-31",
                             now=None) -> DataFrame:
    """Repair late rows: after the run for ``workday``, move the mark back and run it again."""
    sources, wh = _setup(spark, source_dir, warehouse, "fact_mark_rewind_refresh")
    workday = as_date(workday)
    stamp = _now(now, workday)
    start_state(sources, wh, as_date(cutoff))
    daily_refresh(sources, wh, workday, stamp)
    write_mark(wh, as_date(rewind))
    daily_refresh(sources, wh, workday, stamp)
    return read_fact(wh)


def incremental_full_consistency(spark: SparkSession, source_dir: str,
                                 warehouse: str | None = None, cutoff=DEFAULT_CUTOFF,
                                 workdays=None, now=None) -> DataFrame:
    """Account-months where the incrementally refreshed fact and a full load at W disagree."""
    sources, wh = caught_up(spark, source_dir, warehouse, cutoff, workdays, now,
                             "incremental_full_consistency")
    last = max(as_date(d) for d in (workdays or DEFAULT_CATCH_UP))
    owners = wh.read(ACCOUNT_DIM, ACCOUNT_VERSIONED).select("AccountKey", "AccountID")
    a = read_fact(wh).join(owners, "AccountKey", "left")
    dims = stored_dimensions(wh)
    snapshot = account_snapshot(sources.accounts, sources.account_extracts, last)
    keys = account_keys(snapshot, dims["customer"], dims["currency"], dims["employee"],
                        dims["account"], as_of=last)
    b, _ = build_fact(ledger_known_at(sources.ledger_entries, last),
                      sources.locations, sources.location_types, keys, through=last)
    return compare_facts(a, b)


def compare_facts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs (AccountID, DateKey) where two facts differ in row count or measures."""
    def side(df, tag):
        return df.groupBy("AccountID", "DateKey").agg(
            F.count(F.lit(1)).alias(f"rows_{tag}"),
            *[F.first(m).alias(f"{m}_{tag}") for m in MEASURES])
    joined = side(a, "a").join(side(b, "b"), ["AccountID", "DateKey"], "full")
    rows_a = F.coalesce(F.col("rows_a"), F.lit(0))
    rows_b = F.coalesce(F.col("rows_b"), F.lit(0))
    same = (rows_a == 1) & (rows_b == 1)
    for m in MEASURES:
        same = same & F.col(f"{m}_a").eqNullSafe(F.col(f"{m}_b"))
    return joined.select("AccountID", "DateKey", rows_a.alias("rows_a"), rows_b.alias("rows_b"),
                         same.alias("same_measures")).filter(~F.col("same_measures"))


def touched_account_months(spark: SparkSession, source_dir: str, mark="2020-06-30",
                           workday=DEFAULT_WORKDAY) -> DataFrame:
    """Account-months a refresh for ``workday`` must rebuild after ``mark``, with row counts."""
    sources = open_sources(spark, source_dir)
    workday = as_date(workday)
    first_day, last_day = whole_month_bounds(CALENDAR_START, CALENDAR_YEARS)
    snapshot = account_snapshot(sources.accounts, sources.account_extracts, workday)
    return touched_pairs(ledger_known_at(sources.ledger_entries, workday), snapshot,
                         as_date(mark), workday, first_day, last_day)


def account_month_recompute(spark: SparkSession, source_dir: str, mark="2020-06-30",
                            workday=DEFAULT_WORKDAY) -> DataFrame:
    """Balance and flows of each touched account-month, from rows known and dated by W."""
    sources = open_sources(spark, source_dir)
    workday = as_date(workday)
    first_day, last_day = whole_month_bounds(CALENDAR_START, CALENDAR_YEARS)
    ledger = ledger_known_at(sources.ledger_entries, workday)
    snapshot = account_snapshot(sources.accounts, sources.account_extracts, workday)
    pairs = checkpoint(touched_pairs(ledger, snapshot, as_date(mark), workday, first_day,
                                     last_day))
    measures = account_month_measures(history_of(ledger, pairs, workday), sources.locations, sources.location_types,
                                      first_day, last_day, through=workday)
    return measures.join(pairs.select("AccountID", "DateKey"), ["AccountID", "DateKey"],
                         "left_semi").select("AccountID", "DateKey", *MEASURES)

