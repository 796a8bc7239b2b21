"""Ledger measures: de-duplication, ATM classification, monthly flows and closing balances.

The monthly snapshot needs, per account and month, the closing balance and the count and sum of
inflows, outflows and ATM outflows. All seven measures come from one grouped aggregate and one
running-sum window, so the ledger is scanned once:

1. Copies of a ledger row share their account and date as well as their ``id``. So the rows are dealt out
   by account and month, where copies meet and where the month is then added up: one shuffle does both. An
   account that holds a large share of all rows is spread over its months.
2. A bank has far fewer ATMs than ledger rows, so the ids of the ATMs are broadcast. Rows are looked up
   where they are, and those without a location never pile up on the NULL join key.
3. A running sum over the account's months gives the balance. Each account has at most one row
   per month, so the window partitions stay small whatever the ledger size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions.compare import is_atm_name
from starfold.functions.dates import known_by, month_start

LEDGER_COLUMNS = ["id", "account_id", "transaction_date", "amount", "location_id"]

FLOW_COUNTS = ["InflowTransactionsQuantity", "OutflowTransactionsQuantity",
               "OutflowTransactionsQuantityATM"]
FLOW_SUMS = ["InflowAmount", "OutflowAmount", "OutflowAmountATM"]

EXACT = "decimal(38,6)"
TOTAL_COUNTS = ["entries", "amounts", "inflow_count", "outflow_count", "atm_count"]
TOTAL_SUMS = ["net_amount", "inflow_amount", "outflow_amount", "atm_amount"]
TOTAL_COLUMNS = TOTAL_COUNTS + TOTAL_SUMS

#: Finding copies takes several times the memory of the rows read, so the rows are dealt out to more tasks than usual.
TASKS_PER_PARTITION = 4


def deal_out(rows: DataFrame, *by: str) -> DataFrame:
    """Shuffle ``rows`` by the columns ``by``, before copies are dropped.

    ``dropDuplicates`` alone first groups the rows of each task, which hardly ever share an id: that holds all
    of them in memory, or on disk, and leaves as many to shuffle.
    """
    return rows.repartition(TASKS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def distinct_ledger(ledger: DataFrame, columns: list[str] | None = None,
                    where: Column | None = None) -> DataFrame:
    """One row per ledger ``id``: copies of a row are exact, so any one of them stands for all.

    ``where`` selects rows before copies are dropped. Copies pass or fail it together, so the
    result is the same as filtering afterwards, but the filter reaches the scan and fewer rows are
    shuffled.
    """
    if where is not None:
        ledger = ledger.filter(where)
    cols = columns or ledger.columns
    if "id" not in cols:
        cols = ["id"] + list(cols)
    return deal_out(ledger.select(*cols), "id").dropDuplicates(["id"])


def distinct_by_month(ledger: DataFrame, columns: list[str], where: Column | None = None) -> DataFrame:
    """One row per ledger ``id`` with ``account_id``, the month end ``DateKey`` and ``columns``.

    For sums by account and month, or finer ones that also group by ``DateKey``: the rows already lie that
    way, so adding them up needs no further shuffle.
    """
    if where is not None:
        ledger = ledger.filter(where)
    rows = ledger.select("id", "account_id", F.last_day("transaction_date").alias("DateKey"), *columns)
    return deal_out(rows, "account_id", "DateKey").dropDuplicates(["account_id", "DateKey", "id"])


def ledger_known_at(ledger: DataFrame, day: dt.date | None) -> DataFrame:
    """Rows recorded before ``day + 1`` at 00:00 UTC (all rows when ``day`` is None)."""
    if day is None:
        return ledger
    return ledger.filter(known_by(F.col("recorded_at"), day))


def atm_locations(locations: DataFrame, location_types: DataFrame) -> DataFrame:
    """Ids of locations whose type name means ATM (see ``is_atm_name``)."""
    atm_types = location_types.filter(is_atm_name(F.col("name"))).select(
        F.col("id").alias("location_type_id"))
    return (locations.join(atm_types, "location_type_id", "left_semi")
            .select(F.col("id").alias("location_id")).distinct())


def flag_atm_outflows(ledger: DataFrame, atm_locs: DataFrame) -> DataFrame:
    """Add boolean ``is_atm``: an outflow at an ATM location. ``atm_locs`` holds each location once."""
    atms = F.broadcast(atm_locs.select(F.col("location_id").alias("_atm")))
    outflow_at = F.when(F.col("amount") < 0, F.col("location_id"))
    return (ledger.join(atms, outflow_at == F.col("_atm"), "left")
            .withColumn("is_atm", F.col("_atm").isNotNull()).drop("_atm"))


def flow_aggregates(amount: Column, is_atm: Column) -> list[Column]:
    """The six flow measures; zero and NULL amounts count nowhere, empty sums are 0."""
    pos, neg = amount > 0, amount < 0
    atm = neg & is_atm
    zero = F.lit(0).cast("decimal(18,6)")
    return [
        F.count(F.when(pos, 1)).cast("int").alias("InflowTransactionsQuantity"),
        F.coalesce(F.sum(F.when(pos, amount)), zero).cast("decimal(18,6)").alias("InflowAmount"),
        F.count(F.when(neg, 1)).cast("int").alias("OutflowTransactionsQuantity"),
        F.coalesce(F.sum(F.when(neg, amount)), zero).cast("decimal(18,6)").alias("OutflowAmount"),
        F.count(F.when(atm, 1)).cast("int").alias("OutflowTransactionsQuantityATM"),
        F.coalesce(F.sum(F.when(atm, amount)), zero).cast("decimal(18,6)")
        .alias("OutflowAmountATM"),
    ]


def monthly_flows(flagged: DataFrame) -> DataFrame:
    """Per account and month end (``DateKey``): net amount and the six flow measures.

    ``flagged`` may hold copies.
    """
    rows = distinct_by_month(flagged, ["amount", "is_atm"])
    return rows.groupBy(F.col("account_id").alias("AccountID"), "DateKey").agg(F.sum("amount").alias("_net"), *flow_aggregates(F.col("amount"), F.col("is_atm")))


def with_closing_balance(monthly: DataFrame) -> DataFrame:
    """Add ``CurrentBalance``: all the account's amounts through the month end, 2 decimals.

    NULL amounts are skipped and the balance is NULL while none is non-NULL. Rounding happens once,
    after the running sum, half away from zero.
    """
    running = Window.partitionBy("AccountID").orderBy("DateKey").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("CurrentBalance",
                              F.sum("_net").over(running).cast("decimal(18,2)")).drop("_net")


def account_month_measures(ledger: DataFrame, locations: DataFrame, location_types: DataFrame,
                           first_day: dt.date, last_day: dt.date,
                           through: dt.date | None = None) -> DataFrame:
    """Balance and flows of every account and month end in ``[first_day, last_day]``.

    ``ledger`` may hold copies. Rows dated before ``first_day`` create no
    month but count toward later balances. With ``through``, rows dated after it are ignored.
    """
    rows = ledger.select(*LEDGER_COLUMNS)
    if through is not None:
        rows = rows.filter(F.col("transaction_date") <= F.lit(through))
    flagged = flag_atm_outflows(rows, atm_locations(locations, location_types))
    measured = with_closing_balance(monthly_flows(flagged))
    return measured.filter(F.col("DateKey").between(F.lit(first_day), F.lit(last_day)))


def month_totals(ledger: DataFrame, locations: DataFrame, location_types: DataFrame) -> DataFrame:
    """Exact totals per ``account_id`` and ``month`` (its first day); ``ledger`` may hold copies.

    ``entries`` counts rows and ``amounts`` those with an amount. Totals of separate sets of rows add up
    (see :func:`add_totals`), so they can be kept while rows arrive.
    """
    rows = flag_atm_outflows(ledger.select(*LEDGER_COLUMNS), atm_locations(locations, location_types))
    flagged = distinct_by_month(rows, ["amount", "is_atm"])
    a = F.col("amount")
    kinds = {"inflow": a > 0, "outflow": a < 0, "atm": (a < 0) & F.col("is_atm")}
    totals = flagged.groupBy("account_id", "DateKey").agg(
        F.count(F.lit(1)).alias("entries"), F.count("amount").alias("amounts"), F.sum("amount").cast(EXACT).alias("net_amount"),
        *[column for kind, which in kinds.items() for column in (
            F.count(F.when(which, 1)).alias(f"{kind}_count"),
            F.coalesce(F.sum(F.when(which, a)), F.lit(0)).cast(EXACT).alias(f"{kind}_amount"))])
    return totals.select("account_id", month_start(F.col("DateKey")).alias("month"), *TOTAL_COLUMNS)


def add_totals(totals: DataFrame, *more: Column) -> DataFrame:
    """Add up monthly totals of different rows, negative ones included; months left without rows vanish.

    The net amount is NULL while no row has an amount. ``more`` are further aggregates to keep.
    """
    summed = totals.groupBy("account_id", "month").agg(
        *[F.sum(c).cast("bigint" if c in TOTAL_COUNTS else EXACT).alias(c) for c in TOTAL_COUNTS + TOTAL_SUMS], *more)
    return summed.filter("entries > 0").withColumn("net_amount", F.when(F.col("amounts") > 0, F.col("net_amount")))


def measures_of_totals(totals: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The measures of :func:`account_month_measures`, from all monthly totals of the accounts wanted."""
    names = {"inflow": "Inflow{}", "outflow": "Outflow{}", "atm": "Outflow{}ATM"}
    flows = [column for kind, name in names.items() for column in (
        F.col(f"{kind}_count").cast("int").alias(name.format("TransactionsQuantity")),
        F.col(f"{kind}_amount").cast("decimal(18,6)").alias(name.format("Amount")))]
    monthly = totals.select(F.col("account_id").alias("AccountID"), F.last_day("month").alias("DateKey"),
                            F.col("net_amount").alias("_net"), *flows)
    return with_closing_balance(monthly).filter(F.col("DateKey").between(F.lit(first_day), F.lit(last_day)))


def balances_as_of(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Per account with a row dated on or before ``as_of``: exact balance, row count, last date.

    ``ledger`` may hold copies.
    """
    return (distinct_ledger(ledger, ["id", "account_id", "transaction_date", "amount"],
                            F.col("transaction_date") <= F.lit(as_of))
            .groupBy("account_id")
            .agg(F.sum("amount").cast("decimal(38,6)").alias("balance"),
                 F.count(F.lit(1)).alias("entry_count"),
                 F.max("transaction_date").alias("last_date")))
