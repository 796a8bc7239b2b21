"""Approximate and statistical ledger analytics.

Sketches (HyperLogLog, quantile summaries) keep these cheap over the whole ledger: each task
builds a small summary and only summaries cross the network. Where an approximate answer must be
exact for small groups, the small groups are recounted exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.dates import as_date, month_start
from starfold.operators.ledger import (
    atm_locations,
    balances_as_of,
    distinct_by_month,
    distinct_ledger,
    flag_atm_outflows,
)
from starfold.operators.skew import hot_keys, join_beside_hot
from starfold.plans.ledger_reports import utc_date
from starfold.sources.bank import open_sources
from starfold.sources.store import checkpoint

EXACT = "decimal(38,6)"

# Relative standard deviation of the distinct-count sketch (about 16k registers).
DISTINCT_RSD = 0.01
# Counts below this are recounted exactly; the sketch is trusted above it.
EXACT_BELOW = 2000
# Rank accuracy of the quantile summary: rank error at most 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10000
#: By how much a month counts less in the outflow forecast than the month after it.
DECAY = 0.5


def approx_active_accounts_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active accounts per month, exact for small months.

    Copies of a row carry the same account, so the ledger is not de-duplicated first.
    """
    ledger = open_sources(spark, source_dir).ledger_entries.select(
        "account_id", month_start(F.col("transaction_date")).alias("month"))
    sketch = ledger.groupBy("month").agg(
        F.approx_count_distinct("account_id", DISTINCT_RSD).alias("_approx"))
    # The months needing an exact count are at most the months present, so this set is small.
    small = sketch.filter(F.col("_approx") < EXACT_BELOW).select("month")
    exact = ledger.join(F.broadcast(small), "month", "left_semi").groupBy("month").agg(
        F.countDistinct("account_id").alias("_exact"))
    return sketch.join(exact, "month", "left").select(
        "month", F.coalesce("_exact", "_approx").cast("bigint").alias("active_accounts"))


def approx_balance_quantiles(spark: SparkSession, source_dir: str,
                             as_of="2020-12-31") -> DataFrame:
    """Approximate quartiles and the 99th percentile of account balances per currency."""
    sources = open_sources(spark, source_dir)
    bal = balances_as_of(sources.ledger_entries, as_date(as_of)).filter(
        F.col("balance").isNotNull())
    rows = sources.accounts.select(F.col("id").alias("account_id"), "currency_id").join(
        bal, "account_id")
    q = F.percentile_approx("balance", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("currency_id").agg(F.count(F.lit(1)).alias("accounts"),
                                           q.alias("_q")).select(
        "currency_id", "accounts",
        *[F.col("_q")[i].cast(EXACT).alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def approx_heavy_accounts(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of a month's ledger rows.

    Counts per account and month are exact, so the result has no false positives or negatives; ``est_rows`` is the count.
    """
    per = (distinct_by_month(open_sources(spark, source_dir).ledger_entries, []).groupBy("account_id", "DateKey")
           .agg(F.count(F.lit(1)).alias("est_rows")).withColumn("month", month_start(F.col("DateKey"))))
    totals = per.groupBy("month").agg(F.sum("est_rows").alias("month_rows"))
    return per.join(totals, "month").filter(
        F.col("est_rows") >= F.lit(share) * F.col("month_rows")).select(
        "month", "account_id", "est_rows", F.col("month_rows").cast("bigint"))


def happened_months(ledger: DataFrame) -> list[dt.date]:
    """Months with rows that had happened when they were recorded, ascending: one value a month."""
    rows = ledger.filter(F.col("transaction_date") <= utc_date(F.col("recorded_at")))
    return sorted(r[0] for r in rows.select(month_start(F.col("transaction_date"))).distinct().collect())


def monthly_outflows(ledger: DataFrame, after: dt.date, through: dt.date) -> DataFrame:
    """Exact outflow per account and month, for the months from the one after ``after`` to ``through``."""
    month = month_start(F.col("transaction_date"))
    rows = distinct_ledger(ledger, ["id", "account_id", "transaction_date", "amount"],
                           (F.col("amount") < 0) & (month > F.lit(after)) & (month <= F.lit(through)))
    return rows.groupBy("account_id", month.alias("month")).agg(F.abs(F.sum("amount")).alias("outflow"))


def expected_outflow(age: Column, history_months: int, decay: float) -> Column:
    """Aggregate: the weighted mean of ``outflow`` over the last ``history_months`` months, rounded to cents.

    ``age`` is how many months a row lies before the last one known. Months without a row count as 0.
    """
    norm = sum(decay ** i for i in range(history_months))
    weighted = F.when(age.between(0, history_months - 1), F.col("outflow").cast("double") * F.pow(F.lit(decay), age))
    return F.round(F.coalesce(F.sum(weighted), F.lit(0.0)) / F.lit(norm), 2)


def add_months(month: dt.date, n: int) -> dt.date:
    return dt.date(month.year + (month.month - 1 + n) // 12, (month.month - 1 + n) % 12 + 1, 1)


def account_outflow_forecast(spark: SparkSession, source_dir: str, history_months: int = 12,
                             decay: float = DECAY) -> DataFrame:
    """Next-month outflow forecast per account, for branch and ATM liquidity planning.

    The forecast is an exponentially weighted mean of the account's monthly outflows over the
    ``history_months`` months up to the last one with rows that had happened when recorded, months without
    outflows counting as 0; weights shrink by ``decay`` with each month of age. Every account gets a
    forecast; rows dated ahead do not move the window. ``outflow_forecast_backtest`` measures its error.
    """
    sources = open_sources(spark, source_dir)
    last = next(reversed(happened_months(sources.ledger_entries)), dt.date(1970, 1, 1))
    recent = monthly_outflows(sources.ledger_entries, add_months(last, -history_months), last)
    age = F.months_between(F.lit(last), "month").cast("int")
    weighted = recent.groupBy("account_id").agg(
        expected_outflow(age, history_months, decay).alias("_mean"),
        F.count(F.lit(1)).alias("_months"), F.max(F.when(age == 0, F.col("outflow"))).alias("_last"))
    return sources.accounts.select(F.col("id").alias("account_id")).join(weighted, "account_id", "left").select(
        "account_id", F.lit(add_months(last, 1)).alias("forecast_month"),
        F.coalesce("_mean", F.lit(0.0)).alias("forecast_outflow"),
        F.coalesce("_months", F.lit(0)).alias("months_with_outflow"),
        F.coalesce("_last", F.lit(0)).cast(EXACT).alias("last_outflow"))


def outflow_forecast_backtest(spark: SparkSession, source_dir: str, first_month="2020-01-01", months: int = 12,
                              history_months: int = 12, decay: float = DECAY) -> DataFrame:
    """How far off the outflow forecast would have been in past months, beside repeating the month before.

    Each month's forecast uses only rows dated before it. Errors are added up over all accounts with a ledger
    row by then, per month and currency. The ledger is read once for all months: an account's monthly
    outflows meet the few months that they count for.
    """
    sources = open_sources(spark, source_dir)
    known = happened_months(sources.ledger_entries)
    start = as_date(first_month).replace(day=1)
    targets = []
    for target in (add_months(start, i) for i in range(months)):
        before = [m for m in known if m < target]
        targets.append((target, before[-1] if before else add_months(target, -1)))
    # One row for each month asked for.
    wanted = F.broadcast(spark.createDataFrame(targets, "target date, last date"))
    outflows = monthly_outflows(sources.ledger_entries, add_months(min(t[1] for t in targets), -history_months), targets[-1][0])
    age = F.months_between("last", "month").cast("int")
    in_month = lambda n: F.coalesce(F.sum(F.when(F.col("month") == F.add_months("target", -n), F.col("outflow"))), F.lit(0))
    counted = outflows.join(wanted, (F.col("month") <= F.col("target")) & (
        (F.col("month") > F.add_months("last", -history_months)) | (F.col("month") >= F.add_months("target", -1))))
    told = counted.groupBy("account_id", "target").agg(
        in_month(0).alias("_actual"), in_month(1).alias("_guess"),
        expected_outflow(F.when(F.col("month") < F.col("target"), age), history_months, decay).cast(EXACT).alias("_forecast"))
    firsts = sources.ledger_entries.groupBy("account_id").agg(F.min("transaction_date").alias("_first"))
    accounts = (sources.accounts.select(F.col("id").alias("account_id"), "currency_id").join(firsts, "account_id")
                .join(wanted.select("target"), F.col("_first") < F.col("target")))
    actual, guess, forecast = (F.coalesce(c, F.lit(0)) for c in ("_actual", "_guess", "_forecast"))
    return accounts.join(told, ["account_id", "target"], "left").groupBy(F.col("target").alias("month"), "currency_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum(actual).cast(EXACT).alias("actual_outflow"),
        F.sum(F.abs(actual - guess)).cast(EXACT).alias("guess_error"),
        F.sum(F.abs(actual - forecast)).cast("double").alias("forecast_error"))


def place_habits(rows: DataFrame) -> DataFrame:
    """How surprising each ``place`` is for each account: ``entries`` and ``rarity``.

    A place's surprise is the logarithm of the account's rows per row there. ``rarity`` is by how many standard
    deviations it exceeds the account's mean. So an account seen in many places is surprised by none of
    them, and one always at the same place by its first trip, whatever the number of its rows.
    """
    own = Window.partitionBy("account_id")  # one row for each of the account's places
    places = rows.groupBy("account_id", "place").agg(F.count(F.lit(1)).alias("entries"))
    share = F.col("entries") / F.sum("entries").over(own)
    places = places.withColumn("_share", share).withColumn("_surprise", -F.log("_share"))
    mean = F.sum(F.col("_share") * F.col("_surprise")).over(own)
    square = F.sum(F.col("_share") * F.col("_surprise") ** 2).over(own)
    places = places.withColumns({"_above": F.col("_surprise") - mean, "_variance": square - mean ** 2})
    return places.select("account_id", "place", "entries", F.when(
        (F.col("_variance") > 1e-9) & (F.col("_above") > 0), F.col("_above") / F.sqrt("_variance")).otherwise(0.0).alias("rarity"))


def ledger_amount_anomaly_score(spark: SparkSession, source_dir: str,
                                flag_above: float = 3.0) -> DataFrame:
    """Score every distinct ledger row by how unusual it is for its account.

    Three signals: how many standard deviations the amount lies from the account's median, on a logarithmic
    scale with its sign, the deviation taken from the quartiles; half of how many standard deviations the
    place is rarer than the account's others (see ``place_habits``); and how late the row was recorded, in
    months. ``score`` is the largest of the three (above 3 is unusual for each), and rows above ``flag_above``
    are flagged. What is usual is worked out once for each account and place and looked up in one join, in which the
    rows of busy accounts stay where they are.
    """
    sources = open_sources(spark, source_dir)
    rows = flag_atm_outflows(
        distinct_ledger(sources.ledger_entries),
        atm_locations(sources.locations, sources.location_types)).withColumn("place", F.coalesce("location_id", F.lit(-1)))
    amt = F.signum(F.col("amount").cast("double")) * F.log1p(F.abs(F.col("amount").cast("double")))
    places = checkpoint(place_habits(rows))
    amounts = rows.groupBy("account_id").agg(F.percentile_approx(amt, [0.25, 0.5, 0.75], 1000).alias("quartiles"))
    scored = join_beside_hot(rows, places.drop("entries").join(amounts, "account_id"), hot_keys(places, "entries"),
                             ["account_id", "place"])
    delay = F.datediff(utc_date(F.col("recorded_at")), F.col("transaction_date"))
    low, median, high = (F.col("quartiles")[i] for i in range(3))
    amount_z = F.abs(amt - median) / F.greatest((high - low) / 1.349, F.lit(0.5))
    out = scored.select(
        "id", "account_id", "transaction_date", "amount", "location_id", "is_atm",
        F.round(F.coalesce(amount_z, F.lit(0.0)), 4).alias("amount_z"),
        F.round(F.coalesce(F.col("rarity") / 2, F.lit(0.0)), 4).alias("location_rarity"),
        F.round(F.greatest(F.lit(0.0), delay.cast("double") / 30.0), 4).alias("recording_delay"))
    score = F.greatest("amount_z", "location_rarity", "recording_delay")
    return out.withColumn("score", score).withColumn("flagged", F.col("score") > flag_above)
