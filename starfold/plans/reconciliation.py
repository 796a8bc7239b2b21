"""Reconciling reported figures with the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.dates import CALENDAR_START, as_date, calendar_end, month_end
from starfold.operators.ledger import distinct_by_month, distinct_ledger
from starfold.plans.ledger_reports import utc_date
from starfold.plans.star_reports import EXACT, stored_star
from starfold.plans.warehouse import read_fact
from starfold.sources.bank import open_sources

#: Why ledger amounts are not in the fact; the first that fits counts.
LEFT_OUT = ["outside_calendar", "unknown_account", "unresolved_key"]


def reported_balance_restatements(spark: SparkSession, source_dir: str, through="2020-12-31") -> DataFrame:
    """Month-end balances that changed after they were reported, because ledger rows arrived late.

    A row enters the true balance at the month end after its date, and the reported one at the first
    month end by which it was recorded as well. Rows are summed by these two month ends, so running
    sums go over the few months in which an account's balances change; each state then holds until
    the next change.
    """
    end = F.lit(as_date(through))
    dated = F.greatest(F.last_day("transaction_date"), F.lit(month_end(CALENDAR_START)))
    groups = (distinct_ledger(open_sources(spark, source_dir).ledger_entries, where=F.col("transaction_date") <= end)
              .groupBy("account_id", dated.alias("_dated"),
                       F.greatest(dated, F.last_day(utc_date(F.col("recorded_at")))).alias("_reported"))
              .agg(F.sum("amount").alias("amount"), F.count("amount").alias("amounts"), F.count(F.lit(1)).alias("entries")))
    figures = ["amount", "amounts", "entries"]
    changes = (groups.select("account_id", *figures, F.explode(F.array(
        F.struct(F.col("_dated").alias("month"), F.lit(False).alias("reported")),
        F.struct(F.col("_reported").alias("month"), F.lit(True).alias("reported")))).alias("_at"))
        .groupBy("account_id", F.col("_at.month").alias("month"))
        .agg(*[F.sum(F.when(F.col("_at.reported") == reported, F.col(f))).alias(f"{kind}_{f}")
               for kind, reported in (("all", False), ("reported", True)) for f in figures])
        .filter(F.col("month") <= end))
    by_account = Window.partitionBy("account_id").orderBy("month")
    so_far = by_account.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.select(
        "account_id", "month", F.lead("month").over(by_account).alias("_next"),
        *[F.coalesce(F.sum(f"{kind}_{f}").over(so_far), F.lit(0)).alias(f"{kind}_{f}")
          for kind in ("all", "reported") for f in figures])
    reported = F.when(F.col("reported_amounts") > 0, F.col("reported_amount")).cast(EXACT)
    restated = F.when(F.col("all_amounts") > 0, F.col("all_amount")).cast(EXACT)
    last = F.add_months(F.coalesce(F.trunc("_next", "month"), F.trunc(F.date_add(end, 1), "month")), -1)
    return (states.filter((F.col("reported_entries") > 0) & ~reported.eqNullSafe(restated))
            .withColumn("_first", F.trunc("month", "month")).withColumn("_last", last)
            .select("account_id", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_month"),
                    reported.alias("reported_balance"), restated.alias("restated_balance"),
                    (F.col("all_entries") - F.col("reported_entries")).alias("late_entries"))
            .select("account_id", F.last_day("_month").alias("DateKey"), "reported_balance", "restated_balance", "late_entries"))


def ledger_fact_reconciliation(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Account for every ledger amount per month: in the fact, or left out for a known reason.

    The ledger is summed per account and month before anything is joined to it. ``difference`` is
    what stays unexplained, 0 for a correct fact.
    """
    wh = stored_star(spark, source_dir, warehouse)
    sources = open_sources(spark, source_dir)
    counted = F.count(F.when(F.col("amount") != 0, 1))
    ledger = (distinct_by_month(sources.ledger_entries, ["amount"])
              .groupBy(F.col("account_id").alias("AccountID"), "DateKey")
              .agg(counted.alias("entries"), F.sum("amount").alias("amount")))
    known = sources.accounts.select(F.col("id").alias("AccountID"), F.lit(True).alias("_known"))
    rejected = wh.read("rejects/account_details").select("AccountID", "DateKey", F.lit(True).alias("_rejected"))
    in_calendar = F.col("DateKey").between(F.lit(CALENDAR_START), F.lit(calendar_end()))
    reasons = (ledger.join(known, "AccountID", "left").join(rejected, ["AccountID", "DateKey"], "left")
               .withColumn("part", F.when(~in_calendar, LEFT_OUT[0]).when(F.col("_known").isNull(), LEFT_OUT[1])
                           .when(F.col("_rejected"), LEFT_OUT[2]).otherwise("ledger")))
    fact = read_fact(wh).select(
        "DateKey", F.lit("fact").alias("part"),
        (F.col("InflowTransactionsQuantity") + F.col("OutflowTransactionsQuantity")).alias("entries"),
        (F.col("InflowAmount") + F.col("OutflowAmount")).alias("amount"))
    months = (reasons.select("DateKey", "part", "entries", "amount").unionByName(fact)
              .groupBy("DateKey").agg(
                  F.count(F.when(F.col("part") != "fact", 1)).alias("_in_ledger"),
                  *[F.struct(F.coalesce(F.sum(F.when(fits, F.col("entries"))), F.lit(0)).cast("bigint").alias("entries"),
                             F.coalesce(F.sum(F.when(fits, F.col("amount"))), F.lit(0)).cast(EXACT).alias("amount")).alias(name)
                    for name, fits in [("ledger", F.col("part") != "fact"),
                                       *[(p, F.col("part") == p) for p in ("fact", *LEFT_OUT)]]]))
    explained = ["fact", *LEFT_OUT]

    def rest(field: str):
        return F.col(f"ledger.{field}") - sum((F.col(f"{p}.{field}") for p in explained), F.lit(0))

    parts = F.array(*[F.struct(F.lit(p).alias("part"), F.col(f"{p}.entries").alias("entries"), F.col(f"{p}.amount").alias("amount"))
                      for p in ("ledger", *explained)],
                    F.struct(F.lit("difference").alias("part"), rest("entries").alias("entries"), rest("amount").cast(EXACT).alias("amount")))
    return (months.select("DateKey", "_in_ledger", F.explode(parts).alias("_p"))
            .filter(F.when(F.col("_p.part").isin("ledger", "difference"), F.col("_in_ledger") > 0).otherwise(F.col("_p.entries") != 0))
            .select("DateKey", "_p.*"))
