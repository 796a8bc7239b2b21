"""What interest and overdraft charges are based on: balances day by day, month by month.

A balance and a limit hold until the next one, so days are not written out. Each account is cut at the days
on which something changes and at the first of each month, and each stretch counts with its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.dates import CALENDAR_START, as_date, day_after
from starfold.operators.ledger import EXACT, distinct_by_month
from starfold.plans.history import account_extract_replay
from starfold.plans.ledger_reports import month_spine
from starfold.sources.bank import open_sources


def limit_changes(versions: DataFrame) -> DataFrame:
    """The days on which an account's overdraft limit changes (``account_id``, ``day``, ``limit``), 0 where none holds.

    ``versions`` has AccountID, AllowedOverdraft, ValidFrom and ValidTo, the first day without the version.
    """
    held = versions.filter("ValidFrom < ValidTo").select(F.col("AccountID").alias("account_id"), F.explode(F.array(
        F.struct(F.col("ValidFrom").alias("day"), F.coalesce("AllowedOverdraft", F.lit(0)).cast(EXACT).alias("limit")),
        F.struct(F.col("ValidTo").alias("day"), F.lit(None).cast(EXACT).alias("limit")))).alias("c"))
    return held.groupBy("account_id", "c.day").agg(F.coalesce(F.max("c.limit"), F.lit(0)).cast(EXACT).alias("limit"))


def mean_to_cents(total, days):
    """``total`` / ``days`` in cents, rounded once, half away from zero. Whole numbers keep it exact."""
    part = days.cast("decimal(10,0)") * 10000
    millionths = (F.abs(total) * 1000000).cast("decimal(38,0)")
    rest = millionths % part
    cents = ((millionths - rest) / part).cast("decimal(20,0)") + F.when(rest * 2 >= part, 1).otherwise(0)
    return (F.when(total < 0, -cents).otherwise(cents) / 100).cast("decimal(18,2)")


def average_balances(ledger: DataFrame, accounts: DataFrame, versions: DataFrame, end) -> DataFrame:
    """Average and lowest daily balance and days overdrawn, per account and month through ``end``'s month.

    ``ledger`` may hold copies. An account's days with activity, months and versions meet in one window, so
    its size is bounded by the calendar, not by the number of ledger rows.
    """
    known = accounts.select(F.col("id").alias("account_id")).distinct()
    daily = (distinct_by_month(ledger, ["transaction_date", "amount"], F.col("transaction_date") <= F.lit(end))
             .groupBy("account_id", "DateKey", F.col("transaction_date").alias("day"))
             .agg(F.sum("amount").cast(EXACT).alias("amount")).drop("DateKey")
             .join(known, "account_id", "left_semi"))
    firsts = daily.filter(F.col("day") >= F.lit(CALENDAR_START)).groupBy("account_id").agg(F.min("day").alias("_first"))
    months = month_spine(firsts, "_first", end).withColumnRenamed("_m", "day").withColumn("_in", F.lit(True))
    changes = (daily.unionByName(months, allowMissingColumns=True)
               .unionByName(limit_changes(versions).filter(F.col("day") <= F.lit(end)), allowMissingColumns=True)
               .groupBy("account_id", "day").agg(F.sum("amount").alias("amount"), F.max("limit").alias("limit"), F.max("_in").alias("_in")))
    in_order = Window.partitionBy("account_id").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = changes.select(
        F.col("account_id").alias("AccountID"), F.last_day("day").alias("DateKey"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast(EXACT).alias("balance"),
        F.coalesce(F.last("limit", ignorenulls=True).over(so_far), F.lit(0)).alias("limit"),
        F.max("_in").over(so_far).alias("_in"),
        F.datediff(F.coalesce(F.lead("day").over(in_order), F.lit(day_after(end))), "day").alias("days")).filter("_in")
    per = stretches.groupBy("AccountID", "DateKey").agg(
        F.sum(F.col("balance") * F.col("days")).cast(EXACT).alias("total"), F.sum("days").alias("days"),
        F.min("balance").alias("lowest_balance"),
        F.sum(F.when(F.col("balance") < 0, F.col("days")).otherwise(0)).cast("int").alias("days_overdrawn"),
        F.sum(F.when(F.col("balance") < -F.col("limit"), F.col("days")).otherwise(0)).cast("int").alias("days_over_limit"))
    return per.select("AccountID", "DateKey", mean_to_cents(F.col("total"), F.col("days")).alias("average_balance"),
                      "lowest_balance", "days_overdrawn", "days_over_limit")


def account_month_average_balance(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                                  through="2020-12-31") -> DataFrame:
    """Average daily balance, days overdrawn and days over the limit in force, per account and month.

    Months run from an account's first ledger row in the calendar through the month of ``through``, which
    should be a month's last day. Limits come from the account's history after all extracts.
    """
    sources = open_sources(spark, source_dir)
    return average_balances(sources.ledger_entries, sources.accounts,
                            account_extract_replay(spark, source_dir, warehouse), as_date(through))
