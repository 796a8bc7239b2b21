"""The four source-fed dimensions: customer, currency, employee and account.

Each is a denormalised copy of its operational table with consecutive surrogate keys in business
id order. Rows that break a declared limit of the dimension (a required value missing, text too
long, a population too large for ``decimal(10,3)``) are left out and written to a rejects table
with every rule they break, instead of failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators.checks import Limit, below, max_length, required, split_by_limits
from starfold.operators.keys import assign_surrogate_keys
from starfold.sources.bank import BankSources, open_sources
from starfold.sources.schemas import DIM_ACCOUNT, DIM_CURRENCY, DIM_CUSTOMER, DIM_EMPLOYEE
from starfold.sources.store import Warehouse, default_root

POPULATION_BOUND = 10_000_000  # decimal(10,3) holds values below ten million

CUSTOMER_LIMITS: list[Limit] = [
    required("FirstName"), max_length("FirstName", 100),
    required("LastName"), max_length("LastName", 100),
    max_length("Gender", 1), max_length("NationalIdNumber", 15), max_length("PhoneNumber", 20),
    max_length("CityName", 100), max_length("Region", 100), required("IsActive"),
    below("Population", POPULATION_BOUND),
]

EMPLOYEE_LIMITS: list[Limit] = [
    required("FirstName"), max_length("FirstName", 100),
    required("LastName"), max_length("LastName", 100),
    max_length("NationalIdNumber", 15), max_length("JobTitle", 50),
    max_length("MaritalStatus", 1), max_length("Gender", 1),
    max_length("CityName", 100), max_length("Region", 100),
    below("Population", POPULATION_BOUND),
]

CURRENCY_LIMITS: list[Limit] = [
    max_length("Code", 5), max_length("Name", 100), max_length("ShortName", 20),
    max_length("CountryName", 100),
]

ACCOUNT_LIMITS: list[Limit] = [max_length("AccountNumber", 20)]


def _with_city(people: DataFrame, cities: DataFrame) -> DataFrame:
    """Flatten the city's name, region and population into each row (NULL when unmatched)."""
    city = cities.select(F.col("id").alias("city_id"), F.col("name").alias("CityName"),
                         F.col("region").alias("Region"), F.col("population").alias("Population"))
    return people.join(city, "city_id", "left")


def customer_candidates(holders: DataFrame, cities: DataFrame) -> DataFrame:
    """Customer dimension rows before limits and keys."""
    return _with_city(holders, cities).select(
        F.col("id").alias("CustomerID"), F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"), F.col("gender").alias("Gender"),
        F.col("national_id_number").alias("NationalIdNumber"),
        F.col("date_of_birth").alias("DateOfBirth"),
        F.lit(None).cast("string").alias("RegionName"),
        F.col("phone_number").alias("PhoneNumber"), F.col("is_active").alias("IsActive"),
        "CityName", "Region", "Population",
    )


def employee_candidates(staff: DataFrame, cities: DataFrame) -> DataFrame:
    return _with_city(staff, cities).select(
        F.col("id").alias("EmployeeID"), F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
        F.col("national_id_number").alias("NationalIdNumber"),
        F.col("job_title").alias("JobTitle"), F.col("date_of_birth").alias("DateOfBirth"),
        F.col("marital_status").alias("MaritalStatus"), F.col("gender").alias("Gender"),
        F.col("hire_date").alias("HireDate"), "CityName", "Region", "Population",
    )


def currency_candidates(currencies: DataFrame) -> DataFrame:
    return currencies.select(
        F.col("id").alias("CurrencyID"), F.col("code").alias("Code"), F.col("name").alias("Name"),
        F.col("short_name").alias("ShortName"), F.col("country_name").alias("CountryName"))


def account_candidates(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("id").alias("AccountID"),
                           F.col("account_number").alias("AccountNumber"),
                           F.col("allowed_overdraft").alias("AllowedOverdraft"))


def _keyed(candidates: DataFrame, limits: list[Limit], id_col: str, key: str,
           schema) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = split_by_limits(candidates, limits)
    if "Population" in accepted.columns:
        accepted = accepted.withColumn("Population", F.col("Population").cast("decimal(10,3)"))
    keyed = assign_surrogate_keys(accepted, key, [id_col], key_type="int")
    return keyed.select(*schema.fieldNames()), rejected.select(id_col, "rules")


def build_customer_dimension(holders: DataFrame, cities: DataFrame):
    """(dimension, rejects) of the customer dimension."""
    return _keyed(customer_candidates(holders, cities), CUSTOMER_LIMITS, "CustomerID",
                  "CustomerKey", DIM_CUSTOMER)


def build_employee_dimension(staff: DataFrame, cities: DataFrame):
    return _keyed(employee_candidates(staff, cities), EMPLOYEE_LIMITS, "EmployeeID",
                  "EmployeeKey", DIM_EMPLOYEE)


def build_currency_dimension(currencies: DataFrame):
    return _keyed(currency_candidates(currencies), CURRENCY_LIMITS, "CurrencyID",
                  "CurrencyKey", DIM_CURRENCY)


def build_account_dimension(accounts: DataFrame):
    return _keyed(account_candidates(accounts), ACCOUNT_LIMITS, "AccountID",
                  "AccountKey", DIM_ACCOUNT)


DIMENSIONS = {
    "customer": (DIM_CUSTOMER, lambda s: build_customer_dimension(s.account_holders, s.cities)),
    "currency": (DIM_CURRENCY, lambda s: build_currency_dimension(s.currencies)),
    "employee": (DIM_EMPLOYEE, lambda s: build_employee_dimension(s.staff, s.cities)),
    "account": (DIM_ACCOUNT, lambda s: build_account_dimension(s.accounts)),
}


def load_dimension(sources: BankSources, wh: Warehouse, name: str) -> tuple[DataFrame, int]:
    """Build one dimension, store it and its rejects (replacing earlier copies).

    Returns the stored dimension and the number of rejected source rows.
    """
    schema, build = DIMENSIONS[name]
    dim, rejects = build(sources)
    stored_rejects = wh.publish(rejects, f"rejects/{name}")
    stored = wh.publish(dim.select(*schema.fieldNames()), f"dimension/{name}")
    return stored, stored_rejects.count()


def _run(spark: SparkSession, source_dir: str, warehouse: str | None, name: str,
         job: str) -> DataFrame:
    wh = Warehouse(spark, warehouse or default_root(spark, job, source_dir))
    stored, _ = load_dimension(open_sources(spark, source_dir), wh, name)
    return stored


def customer_dimension_load(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Build and store the customer dimension; holders breaking a limit go to rejects."""
    return _run(spark, source_dir, warehouse, "customer", "customer_dimension_load")


def currency_dimension_load(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Build and store the currency dimension; currencies breaking a limit go to rejects."""
    return _run(spark, source_dir, warehouse, "currency", "currency_dimension_load")


def employee_dimension_load(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Build and store the employee dimension; staff rows breaking a limit go to rejects."""
    return _run(spark, source_dir, warehouse, "employee", "employee_dimension_load")


def account_dimension_load(spark: SparkSession, source_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Build and store the account dimension; numbers over 20 characters go to rejects."""
    return _run(spark, source_dir, warehouse, "account", "account_dimension_load")
