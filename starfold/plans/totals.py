"""Monthly totals of every account, kept while ledger rows arrive.

Balances need an account's whole history. Instead of reading it again for every refresh, each day's new
rows are summed up by account and month and stored as that day's part. The parts add up to exact totals of
all rows, whichever way the rows arrived, so a refresh reads the ledger's new rows and these sums only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from starfold.functions.dates import as_date, day_after, known_by, utc_day_start
from starfold.operators.ledger import TOTAL_COUNTS, TOTAL_SUMS, add_totals, month_totals
from starfold.sources.bank import BankSources, open_sources
from starfold.sources.store import Warehouse, default_root

TOTALS = "integration/account_month_totals"
TOTALS_SCHEMA = StructType([StructField("account_id", LongType()), StructField("month", DateType()),
                            *[StructField(c, LongType()) for c in TOTAL_COUNTS],
                            *[StructField(c, DecimalType(38, 6)) for c in TOTAL_SUMS], StructField("changed_on", DateType())])

#: The parts of the totals once more, with all but each part's last months added up by account.
RECENT_TOTALS = "integration/account_recent_totals"
RECENT_MONTHS = 3


def arrived(ledger: DataFrame, after: str | None, through: dt.date) -> DataFrame:
    """Ledger rows recorded after the day ``after`` and by the end of ``through``.

    Rows are stored about in the order of ``recorded_at``, so the scan skips what was recorded before.
    Copies of a row are recorded at the same time and arrive together.
    """
    rows = ledger.filter(known_by(F.col("recorded_at"), through))
    return rows if after is None else rows.filter(F.col("recorded_at") >= F.lit(utc_day_start(day_after(as_date(after)))))


def _totals(sources: BankSources, rows: DataFrame, day: dt.date) -> DataFrame:
    totals = month_totals(rows, sources.locations, sources.location_types)
    return totals.withColumn("changed_on", F.lit(day)).select(*TOTALS_SCHEMA.fieldNames())


def store_arrivals(sources: BankSources, wh: Warehouse, day: dt.date, most_parts: int = 40) -> None:
    """Store the totals of the rows recorded since the last stored day, up to ``day``; a day is stored once.

    After ``most_parts`` days, the parts are merged, so readers never have many to add up. An account's months
    lie together in a part, so readers that need only their sum add them up as they read them.
    """
    days = wh.parts(TOTALS)
    if days and str(day) <= days[-1]:
        return
    with wh.release():
        new = _totals(sources, arrived(sources.ledger_entries, days[-1] if days else None, day), day)
        if len(days) < most_parts:
            wh.publish(new.repartition("account_id"), TOTALS, str(day))
        else:
            every = wh.read_parts(TOTALS, TOTALS_SCHEMA).unionByName(new)
            merged = add_totals(every.repartition("account_id"), F.max("changed_on").alias("changed_on"))
            wh.publish(merged.select(*TOTALS_SCHEMA.fieldNames()), TOTALS, str(day))
            drop_totals(wh, days)


def drop_totals(wh: Warehouse, days: list[str]) -> None:
    """Leave the totals of ``days`` out of the next release."""
    wh.drop_parts(TOTALS, days)
    wh.drop_parts(RECENT_TOTALS, [d for d in wh.parts(RECENT_TOTALS) if d in days])


def first_recent_month(day: dt.date) -> dt.date:
    """The first month that the recent totals of ``day`` tell apart."""
    year, month = divmod(12 * day.year + day.month - 1 - RECENT_MONTHS, 12)
    return dt.date(year, month + 1, 1)


def add_up_history(totals: DataFrame, since: dt.date) -> DataFrame:
    """``totals`` with all months before that of ``since`` moved to the month before it, to be added up there."""
    before = F.lit((since.replace(day=1) - dt.timedelta(days=1)).replace(day=1))
    return totals.withColumn("month", F.when(F.col("month") < before, before).otherwise(F.col("month")))


def store_recent_totals(wh: Warehouse) -> None:
    """Store the recent totals of each part that has none yet, so that refreshes don't add up its whole history again."""
    with wh.release():
        for day in sorted(set(wh.parts(TOTALS)) - set(wh.parts(RECENT_TOTALS))):
            rows = add_up_history(wh.read_parts(TOTALS, TOTALS_SCHEMA, [day]), first_recent_month(as_date(day)))
            recent = add_totals(rows, F.max("changed_on").alias("changed_on"))
            wh.publish(recent.select(*TOTALS_SCHEMA.fieldNames()), RECENT_TOTALS, day)


def totals_known_at(sources: BankSources, wh: Warehouse, day: dt.date, since: dt.date | None = None) -> DataFrame:
    """Parts of the totals of all rows recorded by ``day``, to be added up with ``add_totals``.

    What the stored days don't cover is summed up from the ledger. With ``since``, months before its own needn't be
    told apart, so recent totals are read where they reach back far enough.
    """
    days = [d for d in wh.parts(TOTALS) if d <= str(day)]
    recent = [d for d in wh.parts(RECENT_TOTALS) if d in days and since is not None and first_recent_month(as_date(d)) <= since]
    stored = wh.read_parts(TOTALS, TOTALS_SCHEMA, [d for d in days if d not in recent])
    if recent:
        stored = stored.unionByName(wh.read_parts(RECENT_TOTALS, TOTALS_SCHEMA, recent))
    if days and days[-1] == str(day):
        return stored
    return stored.unionByName(_totals(sources, arrived(sources.ledger_entries, days[-1] if days else None, day), day))


def totals_dated_by(sources: BankSources, wh: Warehouse, day: dt.date, accounts: DataFrame,
                    since: dt.date | None = None) -> DataFrame:
    """Totals of ``accounts`` (one column, account_id) over the rows recorded by ``day`` and dated by ``day``.

    With ``since``, only the months from its own on are told apart. All earlier ones are added up in the month before
    it, which is enough for balances and leaves one row of an account's history to shuffle.

    Of the rows dated ahead, only those of the current month are in its totals, so these are taken off.
    """
    month_end = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    rows = totals_known_at(sources, wh, day, since).filter(F.col("month") <= F.lit(day))
    if day < month_end:
        date = F.col("transaction_date")
        ahead = _totals(sources, arrived(sources.ledger_entries, None, day).filter((date > F.lit(day)) & (date <= F.lit(month_end))), day)
        rows = rows.unionByName(ahead.withColumns({c: -F.col(c) for c in TOTAL_COUNTS + TOTAL_SUMS}).select(
            *[F.col(f.name).cast(f.dataType) for f in TOTALS_SCHEMA]))
    if since is not None:
        rows = add_up_history(rows, since)
    return add_totals(rows).join(accounts, "account_id", "left_semi")


def account_month_net_store(spark: SparkSession, source_dir: str, warehouse: str | None = None, cutoff="2020-06-30",
                            workdays=("2020-07-31", "2020-08-31", "2020-09-30", "2020-10-31", "2020-11-30", "2020-12-31")) -> DataFrame:
    """Store the totals as known at ``cutoff``, then add each workday's new rows; return the totals after the last.

    ``changed_on`` is the last day that brought an account's month a row, so late rows show which months changed.
    """
    wh = Warehouse(spark, warehouse or default_root(spark, "account_month_net_store", source_dir, cutoff=cutoff, workdays=list(workdays)))
    sources = open_sources(spark, source_dir)
    days = sorted({as_date(cutoff), *map(as_date, workdays)})
    for day in days:
        store_arrivals(sources, wh, day)
    return add_totals(totals_known_at(sources, wh, days[-1]), F.max("changed_on").alias("changed_on")).select(
        "account_id", "month", "entries", "net_amount", "inflow_count", "inflow_amount", "outflow_count", "outflow_amount",
        "atm_count", "atm_amount", "changed_on")
