"""Reports over the stored star schema and over the master tables.

Fact reports read the monthly fact as the full load stores it (loading it first when the
warehouse has none) and join dimensions on their surrogate keys. Dimensions hold one row per key
and are small next to the fact, so Spark broadcasts them by its own size estimates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.compare import is_atm_name
from starfold.functions.dates import CALENDAR_START, as_date, month_end
from starfold.operators.checks import orphan_values, split_by_limits
from starfold.operators.ledger import (
    atm_locations,
    balances_as_of,
    flag_atm_outflows,
    monthly_flows,
    with_closing_balance,
)
from starfold.plans.dimensions import (
    ACCOUNT_LIMITS,
    CURRENCY_LIMITS,
    CUSTOMER_LIMITS,
    EMPLOYEE_LIMITS,
    account_candidates,
    currency_candidates,
    customer_candidates,
    employee_candidates,
)
from starfold.plans.history import account_extract_replay
from starfold.plans.warehouse import dimension_path, full_load, read_fact
from starfold.sources.bank import open_sources
from starfold.sources.schemas import MEASURES
from starfold.sources.store import Warehouse, default_root

EXACT = "decimal(38,6)"
MONEY_TOTAL = "decimal(38,2)"


def stored_star(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> Warehouse:
    """The warehouse holding the full load of ``source_dir``, loaded now if it has no fact."""
    wh = Warehouse(spark, warehouse or default_root(spark, "account_month_fact_load", source_dir))
    try:
        read_fact(wh)
        wh.read(dimension_path("account"))
    except FileNotFoundError:
        full_load(open_sources(spark, source_dir), wh, with_calendar=False)
    return wh


def _fact(spark, source_dir, warehouse):
    wh = stored_star(spark, source_dir, warehouse)
    return wh, read_fact(wh)


def atm_outflow_share_by_month(spark: SparkSession, source_dir: str,
                               warehouse: str | None = None) -> DataFrame:
    """Share of each month's outflows, by count and amount, made at ATMs."""
    _, fact = _fact(spark, source_dir, warehouse)
    agg = fact.groupBy("DateKey").agg(
        F.sum("OutflowTransactionsQuantity").alias("outflows"),
        F.sum("OutflowTransactionsQuantityATM").alias("atm_outflows"),
        F.sum("OutflowAmount").alias("_out"), F.sum("OutflowAmountATM").alias("_atm"))
    return agg.filter(F.col("outflows") > 0).select(
        "DateKey", F.col("outflows").cast("bigint"), F.col("atm_outflows").cast("bigint"),
        (F.col("atm_outflows") / F.col("outflows")).cast("double").alias("count_share"),
        F.when(F.col("_out") != 0, F.col("_atm").cast("double") / F.col("_out").cast("double"))
        .alias("amount_share"))


def balance_month_change(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Month-over-month change of each account's closing balance, with the gap in months."""
    _, fact = _fact(spark, source_dir, warehouse)
    w = Window.partitionBy("AccountKey").orderBy("DateKey")
    prev_date = F.lag("DateKey").over(w)
    prev_bal = F.lag("CurrentBalance").over(w)
    month_index = F.year("DateKey") * 12 + F.month("DateKey")
    prev_index = F.lag(month_index).over(w)
    return fact.select(
        "AccountKey", "DateKey", "CurrentBalance", prev_date.alias("prev_date"),
        (month_index - prev_index).cast("int").alias("months_gap"),
        (F.col("CurrentBalance") - prev_bal).cast("decimal(19,2)").alias("change"))


def currency_month_totals(spark: SparkSession, source_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Monthly totals of balances and flows per currency code."""
    wh, fact = _fact(spark, source_dir, warehouse)
    currency = wh.read(dimension_path("currency")).select("CurrencyKey", "Code")
    return fact.join(currency, "CurrencyKey").groupBy("Code", "DateKey").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.sum("CurrentBalance").cast(MONEY_TOTAL).alias("balance_total"),
        F.sum("InflowAmount").cast(EXACT).alias("inflow_amount"),
        F.sum("OutflowAmount").cast(EXACT).alias("outflow_amount"))


def customer_month_balances(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Per customer, currency and month: combined balance and flows of active accounts."""
    _, fact = _fact(spark, source_dir, warehouse)
    return fact.groupBy("CustomerKey", "CurrencyKey", "DateKey").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("CurrentBalance").cast(MONEY_TOTAL).alias("balance_total"),
        F.sum("InflowAmount").cast(EXACT).alias("inflow_amount"),
        F.sum("OutflowAmount").cast(EXACT).alias("outflow_amount"))


def employee_portfolio_month(spark: SparkSession, source_dir: str,
                             warehouse: str | None = None) -> DataFrame:
    """Per account officer and month: active accounts, transactions and gross money moved."""
    wh, fact = _fact(spark, source_dir, warehouse)
    employee = wh.read(dimension_path("employee")).select("EmployeeKey", "JobTitle")
    per = fact.groupBy("EmployeeKey", "DateKey").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.sum(F.col("InflowTransactionsQuantity") + F.col("OutflowTransactionsQuantity"))
        .cast("bigint").alias("transactions"),
        F.sum(F.col("InflowAmount") - F.col("OutflowAmount")).cast(EXACT).alias("moved_amount"))
    return per.join(employee, "EmployeeKey", "left").select(
        "EmployeeKey", "DateKey", "JobTitle", "active_accounts", "transactions", "moved_amount")


def control_totals(fact: DataFrame, *by: str) -> DataFrame:
    """Number of fact rows and totals of all measures."""
    return fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("InflowTransactionsQuantity").cast("bigint").alias("inflow_count"),
        F.sum("InflowAmount").cast(EXACT).alias("inflow_amount"),
        F.sum("OutflowTransactionsQuantity").cast("bigint").alias("outflow_count"),
        F.sum("OutflowAmount").cast(EXACT).alias("outflow_amount"),
        F.sum("OutflowTransactionsQuantityATM").cast("bigint").alias("atm_count"),
        F.sum("OutflowAmountATM").cast(EXACT).alias("atm_amount"),
        F.sum("CurrentBalance").cast(MONEY_TOTAL).alias("balance_total"))


def fact_control_totals(spark: SparkSession, source_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """Monthly control totals of the fact, for reconciliation."""
    _, fact = _fact(spark, source_dir, warehouse)
    return control_totals(fact, "DateKey")


def region_month_flows(spark: SparkSession, source_dir: str,
                       warehouse: str | None = None) -> DataFrame:
    """Monthly flows by the customer's region and the currency code."""
    wh, fact = _fact(spark, source_dir, warehouse)
    customer = wh.read(dimension_path("customer")).select("CustomerKey", "Region")
    currency = wh.read(dimension_path("currency")).select("CurrencyKey", "Code")
    joined = fact.join(customer, "CustomerKey", "left").join(currency, "CurrencyKey", "left")
    return joined.groupBy("Region", "Code", "DateKey").agg(
        F.sum("InflowTransactionsQuantity").cast("bigint").alias("inflows"),
        F.sum("InflowAmount").cast(EXACT).alias("inflow_amount"),
        F.sum("OutflowTransactionsQuantity").cast("bigint").alias("outflows"),
        F.sum("OutflowAmount").cast(EXACT).alias("outflow_amount"),
        F.sum("OutflowTransactionsQuantityATM").cast("bigint").alias("atm_outflows"),
        F.sum("OutflowAmountATM").cast(EXACT).alias("atm_amount"))


def overdraft_breaches(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                       now=None) -> DataFrame:
    """Account-months closing below the overdraft limit in force at the month end."""
    wh, fact = _fact(spark, source_dir, warehouse)
    owners = wh.read(dimension_path("account")).select("AccountKey", "AccountID")
    history = account_extract_replay(spark, source_dir, None, now).select(
        "AccountID", "AllowedOverdraft", "ValidFrom", "ValidTo")
    rows = fact.join(owners, "AccountKey").filter(F.col("CurrentBalance").isNotNull())
    cond = ((rows["AccountID"] == history["AccountID"])
            & (history["ValidFrom"] <= rows["DateKey"]) & (rows["DateKey"] < history["ValidTo"]))
    limit = F.coalesce(history["AllowedOverdraft"], F.lit(0).cast("decimal(18,2)"))
    joined = rows.join(history, cond).select(
        rows["AccountID"], rows["DateKey"], rows["CurrentBalance"],
        limit.alias("overdraft_limit"))
    return joined.filter(F.col("CurrentBalance") < -F.col("overdraft_limit")).select(
        "AccountID", "DateKey", "CurrentBalance", "overdraft_limit",
        (-F.col("overdraft_limit") - F.col("CurrentBalance")).cast("decimal(19,2)")
        .alias("excess"))


def account_month_dense_snapshot(spark: SparkSession, source_dir: str,
                                 through="2020-12-31") -> DataFrame:
    """Every month from an account's first activity (2000 on) to ``through``, gaps filled.

    Inactive months carry the previous balance with zero flows. Each month with ledger rows is repeated up to
    the account's next one, so gaps are filled where the balance is worked out and nothing is joined back.
    """
    end = month_end(as_date(through))
    sources = open_sources(spark, source_dir)
    flagged = flag_atm_outflows(sources.ledger_entries.filter(F.col("transaction_date") <= F.lit(end)),
                                atm_locations(sources.locations, sources.location_types))
    monthly = monthly_flows(flagged).join(
        sources.accounts.select(F.col("id").alias("AccountID")), "AccountID", "left_semi")
    following = F.lead("DateKey").over(Window.partitionBy("AccountID").orderBy("DateKey"))
    last = F.coalesce(F.last_day(F.add_months(following, -1)), F.lit(end))
    held = with_closing_balance(monthly).withColumn("_last", last).filter(F.col("DateKey") >= F.lit(CALENDAR_START))
    months = held.withColumn("_m", F.explode(F.sequence(F.trunc("DateKey", "month"), F.trunc("_last", "month"),
                                                        F.expr("INTERVAL 1 MONTH"))))
    active = F.last_day("_m") == F.col("DateKey")
    return months.select(
        "AccountID", F.last_day("_m").alias("DateKey"), "CurrentBalance",
        *[F.when(active, F.col(c)).otherwise(F.lit(0).cast(monthly.schema[c].dataType)).alias(c)
          for c in MEASURES if c != "CurrentBalance"],
        active.alias("active"))


# Master-table reports ---------------------------------------------------------------------------

def atm_location_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations whose type name means ATM (trailing blanks dropped, case ignored)."""
    sources = open_sources(spark, source_dir)
    types = sources.location_types.filter(is_atm_name(F.col("name"))).select(
        F.col("id").alias("location_type_id"), F.col("name").alias("type_name"))
    return sources.locations.join(types, "location_type_id").select(
        F.col("id").alias("location_id"), "location_type_id", "type_name")


def hire_cohort_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account portfolio of staff grouped by hire year (NULL hire dates form their own group)."""
    sources = open_sources(spark, source_dir)
    staff = sources.staff.select(F.col("id").alias("employee_id"),
                                 F.year("hire_date").alias("hire_year"))
    officers = staff.groupBy("hire_year").agg(F.count(F.lit(1)).alias("officers"))
    managed = sources.accounts.join(staff, "employee_id").groupBy("hire_year").agg(
        F.count(F.lit(1)).alias("accounts"), F.countDistinct("customer_id").alias("holders"),
        F.sum("allowed_overdraft").alias("_od"))
    joined = officers.join(managed, officers["hire_year"].eqNullSafe(managed["hire_year"]), "left")
    return joined.select(
        officers["hire_year"].cast("int").alias("hire_year"), "officers",
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders"),
        F.coalesce(F.col("_od"), F.lit(0)).cast(MONEY_TOTAL).alias("overdraft_total"))


def holder_account_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per account holder: accounts, currencies and overdraft limits."""
    sources = open_sources(spark, source_dir)
    per = sources.accounts.groupBy(F.col("customer_id")).agg(
        F.count(F.lit(1)).alias("accounts"), F.countDistinct("currency_id").alias("currencies"),
        F.sum("allowed_overdraft").alias("_od"),
        F.count(F.when(F.col("allowed_overdraft").isNull(), 1)).alias("missing_overdraft"))
    holders = sources.account_holders.select(F.col("id").alias("customer_id"))
    return holders.join(per, "customer_id", "left").select(
        "customer_id", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("currencies", F.lit(0)).cast("bigint").alias("currencies"),
        F.coalesce("_od", F.lit(0)).cast(MONEY_TOTAL).alias("overdraft_total"),
        F.coalesce("missing_overdraft", F.lit(0)).cast("bigint").alias("missing_overdraft"))


def whole_years(born: Column, day: dt.date) -> Column:
    """Completed years of age on ``day``."""
    d = F.lit(day)
    before_birthday = (F.month(d) < F.month(born)) | (
        (F.month(d) == F.month(born)) & (F.dayofmonth(d) < F.dayofmonth(born)))
    return F.year(d) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def _account_balances(sources, as_of: dt.date) -> DataFrame:
    """Accounts rows with their exact balance at ``as_of`` (NULL-balance accounts dropped)."""
    bal = balances_as_of(sources.ledger_entries, as_of).filter(
        F.col("balance").isNotNull()).select(F.col("account_id").alias("id"), "balance")
    return sources.accounts.join(bal, "id")


def holder_age_band_balances(spark: SparkSession, source_dir: str,
                             as_of="2020-12-31") -> DataFrame:
    """Balances by the owner's ten-year age band at ``as_of`` and currency."""
    as_of = as_date(as_of)
    sources = open_sources(spark, source_dir)
    owners = sources.account_holders.select(F.col("id").alias("customer_id"), "date_of_birth")
    rows = _account_balances(sources, as_of).join(owners, "customer_id", "left")
    band = (F.floor(whole_years(F.col("date_of_birth"), as_of) / 10) * 10).cast("int")
    return rows.withColumn("band", band).groupBy("band", "currency_id").agg(
        F.countDistinct("customer_id").alias("holders"), F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").cast(EXACT).alias("balance_total"))


def inactive_holder_balances(spark: SparkSession, source_dir: str,
                             as_of="2020-12-31") -> DataFrame:
    """Accounts of holders marked inactive that still carry a non-zero balance."""
    sources = open_sources(spark, source_dir)
    inactive = sources.account_holders.filter(F.col("is_active") == F.lit(False)).select(
        F.col("id").alias("customer_id"))
    rows = _account_balances(sources, as_date(as_of)).join(inactive, "customer_id", "left_semi")
    return rows.filter(F.col("balance") != 0).select(
        F.col("id").alias("account_id"), "customer_id", "balance")


def dimension_conformance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source row that breaks a declared dimension limit, one row per broken rule."""
    s = open_sources(spark, source_dir)
    parts = [
        ("account_holders", customer_candidates(s.account_holders, s.cities), "CustomerID",
         CUSTOMER_LIMITS),
        ("staff", employee_candidates(s.staff, s.cities), "EmployeeID", EMPLOYEE_LIMITS),
        ("currencies", currency_candidates(s.currencies), "CurrencyID", CURRENCY_LIMITS),
        ("accounts", account_candidates(s.accounts), "AccountID", ACCOUNT_LIMITS),
    ]
    out = None
    for table, candidates, id_col, limits in parts:
        _, rejected = split_by_limits(candidates, limits)
        rows = rejected.select(F.lit(table).alias("source_table"), F.col(id_col).alias("id"),
                               F.explode("rules").alias("rule"))
        out = rows if out is None else out.unionByName(rows)
    return out


def source_foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference, child values that point to no parent row, with their row counts."""
    s = open_sources(spark, source_dir)
    account_ids = s.accounts.select("id").unionByName(s.account_extracts.select("id"))
    refs = [
        ("accounts.customer_id", s.accounts, "customer_id", s.account_holders),
        ("account_extracts.customer_id", s.account_extracts, "customer_id", s.account_holders),
        ("accounts.currency_id", s.accounts, "currency_id", s.currencies),
        ("account_extracts.currency_id", s.account_extracts, "currency_id", s.currencies),
        ("accounts.employee_id", s.accounts, "employee_id", s.staff),
        ("account_extracts.employee_id", s.account_extracts, "employee_id", s.staff),
        ("ledger_entries.account_id", s.ledger_entries, "account_id", account_ids),
        ("ledger_entries.location_id", s.ledger_entries, "location_id", s.locations),
        ("locations.location_type_id", s.locations, "location_type_id", s.location_types),
        ("locations.city_id", s.locations, "city_id", s.cities),
        ("account_holders.city_id", s.account_holders, "city_id", s.cities),
        ("staff.city_id", s.staff, "city_id", s.cities),
    ]
    out = None
    for label, child, column, parent in refs:
        rows = orphan_values(child, column, parent.select("id").distinct()).select(
            F.lit(label).alias("child"), "value", "row_count")
        out = rows if out is None else out.unionByName(rows)
    return out
