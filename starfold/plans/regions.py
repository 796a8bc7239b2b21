"""Balances, flows and active customers by the region that customers lived in at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions.dates import quarter_end
from starfold.plans.customers import customer_dimension_scd
from starfold.plans.dimensions import build_currency_dimension
from starfold.plans.late_keys import account_month_dense_snapshot_by_key
from starfold.sources.bank import open_sources
from starfold.sources.store import Warehouse, default_root

EXACT = "decimal(38,6)"


def active_customers(months: DataFrame, scopes: Column) -> DataFrame:
    """How many customers had an active month, for each period and each of ``scopes``.

    The active months of a customer's year are the bits of one number. So a customer has one row a year, from
    which the months, quarters and the year are counted at once.
    """
    held = months.filter("active").groupBy("CustomerID", "CurrencyID", "Region", F.year("DateKey").alias("_year")).agg(
        F.bit_or(F.expr("shiftleft(1, month(DateKey) - 1)")).alias("_months"))
    by_scope = (held.withColumn("_s", F.explode(scopes)).select("_s.*", "CurrencyID", "CustomerID", "_year", "_months")
                .groupBy("Region", "all_regions", "CurrencyID", "_year", "CustomerID").agg(F.bit_or("_months").alias("_months")))
    spans = [(name, last, ((1 << length) - 1) << (last - length))
             for name, length in (("month", 1), ("quarter", 3), ("year", 12)) for last in range(length, 13, length)]
    counts = by_scope.groupBy("Region", "all_regions", "CurrencyID", "_year").agg(*[
        F.count(F.when(F.col("_months").bitwiseAND(F.lit(bits)) != 0, 1)).alias(f"_{name}{last}") for name, last, bits in spans])
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.last_day(F.make_date("_year", F.lit(last), F.lit(1))).alias("period_end"),
                                 F.col(f"_{name}{last}").alias("_active")) for name, last, _ in spans])
    return counts.withColumn("_p", F.explode(periods)).select("_p.*", "CurrencyID", "Region", "all_regions").filter("_active > 0")


def roll_up_periods(months: DataFrame) -> DataFrame:
    """Totals by month, quarter and year, for each region and for all.

    ``months`` has DateKey, CustomerID, CurrencyID, Region, the two flow amounts, CurrentBalance and active.
    Amounts are added up by month and region before they are spread over the periods, so few rows are
    multiplied. Balances are those of the period's last day.
    """
    date = F.col("DateKey")
    ends = {"month": date, "quarter": quarter_end(date), "year": F.make_date(F.year(date), F.lit(12), F.lit(31))}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), end.alias("period_end")) for name, end in ends.items()])
    scopes = F.array(F.struct(F.col("Region").alias("Region"), F.lit(False).alias("all_regions")),
                     F.struct(F.lit(None).cast("string").alias("Region"), F.lit(True).alias("all_regions")))
    by_month = months.groupBy("DateKey", "CurrencyID", "Region").agg(
        F.sum("InflowAmount").alias("_in"), F.sum("OutflowAmount").alias("_out"), F.sum("CurrentBalance").alias("_balance"))
    amounts = by_month.withColumn("_p", F.explode(periods)).withColumn("_s", F.explode(scopes)).select(
        "_p.*", "_s.*", "CurrencyID", "_in", "_out", F.when(date == F.col("_p.period_end"), F.col("_balance")).alias("_balance"),
        F.lit(0).cast("bigint").alias("_active"))
    return amounts.unionByName(active_customers(months, scopes), allowMissingColumns=True).groupBy(
        "period", "period_end", "CurrencyID", "Region", "all_regions").agg(
        F.sum("_in").cast(EXACT).alias("inflow_amount"), F.sum("_out").cast(EXACT).alias("outflow_amount"),
        F.sum("_balance").cast("decimal(38,2)").alias("balance"), F.sum("_active").cast("bigint").alias("active_customers"))


def region_period_rollup(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Balances, flows and active customers by region and currency, per month, quarter and year, with totals.

    A move counts from the month end on which the customer's new version holds.
    """
    wh = Warehouse(spark, warehouse or default_root(spark, "region_period_rollup", source_dir))
    months = account_month_dense_snapshot_by_key(spark, source_dir, wh.root)
    customers = customer_dimension_scd(spark, source_dir, wh.path("history"))
    currencies, _ = build_currency_dimension(open_sources(spark, source_dir).currencies)
    return roll_up_periods(months.join(customers.select("CustomerKey", "CustomerID", "Region"), "CustomerKey")
                           .join(currencies.select("CurrencyKey", "CurrencyID"), "CurrencyKey"))
