"""Declared schemas of the operational source tables and of the warehouse tables.

Source tables arrive as Parquet extracts of the bank's operational database. Every job reads them
through these schemas so that a changed extract fails before anything is written.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(18, 2)
AMOUNT = DecimalType(18, 6)
POPULATION = DecimalType(10, 3)

# Operational source tables, as the warehouse jobs receive them.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "cities": _schema(
        ("id", LongType()), ("name", StringType()), ("region", StringType()),
        ("population", DecimalType(12, 3)),
    ),
    "currencies": _schema(
        ("id", LongType()), ("code", StringType()), ("name", StringType()),
        ("short_name", StringType()), ("country_name", StringType()),
    ),
    "location_types": _schema(("id", LongType()), ("name", StringType())),
    "locations": _schema(
        ("id", LongType()), ("location_type_id", LongType()), ("city_id", LongType()),
    ),
    "account_holders": _schema(
        ("id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("gender", StringType()), ("national_id_number", StringType()),
        ("date_of_birth", DateType()), ("phone_number", StringType()),
        ("is_active", BooleanType()), ("city_id", LongType()),
    ),
    "account_holder_extracts": _schema(
        ("extract_date", DateType()), ("id", LongType()), ("first_name", StringType()),
        ("last_name", StringType()), ("gender", StringType()),
        ("national_id_number", StringType()), ("date_of_birth", DateType()),
        ("phone_number", StringType()), ("is_active", BooleanType()), ("city_id", LongType()),
    ),
    "staff": _schema(
        ("id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("national_id_number", StringType()), ("job_title", StringType()),
        ("date_of_birth", DateType()), ("marital_status", StringType()),
        ("gender", StringType()), ("hire_date", DateType()), ("city_id", LongType()),
    ),
    "accounts": _schema(
        ("id", LongType()), ("account_number", StringType()), ("allowed_overdraft", MONEY),
        ("customer_id", LongType()), ("currency_id", LongType()), ("employee_id", LongType()),
    ),
    "account_extracts": _schema(
        ("extract_date", DateType()), ("id", LongType()), ("account_number", StringType()),
        ("allowed_overdraft", MONEY), ("customer_id", LongType()),
        ("currency_id", LongType()), ("employee_id", LongType()),
    ),
    "ledger_entries": _schema(
        ("id", LongType()), ("account_id", LongType()), ("transaction_date", DateType()),
        ("amount", AMOUNT), ("location_id", LongType()), ("recorded_at", TimestampType()),
    ),
}

# Warehouse tables of the star schema.
DIM_CUSTOMER = _schema(
    ("CustomerKey", IntegerType()), ("CustomerID", LongType()), ("FirstName", StringType()),
    ("LastName", StringType()), ("Gender", StringType()), ("NationalIdNumber", StringType()),
    ("DateOfBirth", DateType()), ("RegionName", StringType()), ("PhoneNumber", StringType()),
    ("IsActive", BooleanType()), ("CityName", StringType()), ("Region", StringType()),
    ("Population", POPULATION),
)

DIM_CURRENCY = _schema(
    ("CurrencyKey", IntegerType()), ("CurrencyID", LongType()), ("Code", StringType()),
    ("Name", StringType()), ("ShortName", StringType()), ("CountryName", StringType()),
)

DIM_EMPLOYEE = _schema(
    ("EmployeeKey", IntegerType()), ("EmployeeID", LongType()), ("FirstName", StringType()),
    ("LastName", StringType()), ("NationalIdNumber", StringType()), ("JobTitle", StringType()),
    ("DateOfBirth", DateType()), ("MaritalStatus", StringType()), ("Gender", StringType()),
    ("HireDate", DateType()), ("CityName", StringType()), ("Region", StringType()),
    ("Population", POPULATION),
)

DIM_ACCOUNT = _schema(
    ("AccountKey", IntegerType()), ("AccountID", LongType()), ("AccountNumber", StringType()),
    ("AllowedOverdraft", MONEY),
)

# Columns added to a dimension when it becomes versioned.
VERSION_FIELDS = [
    StructField("ValidFrom", DateType(), True),
    StructField("ValidTo", DateType(), True),
    StructField("ModifiedDate", TimestampNTZType(), True),
]


def versioned(schema: StructType) -> StructType:
    """The schema of a dimension after validity columns are added."""
    return StructType(list(schema.fields) + VERSION_FIELDS)


DIM_DATE = _schema(
    ("DateKey", DateType()), ("Day", ByteType()), ("DaySuffix", StringType()),
    ("Weekday", ByteType()), ("WeekDayName", StringType()), ("IsWeekend", BooleanType()),
    ("IsHoliday", BooleanType()), ("HolidayText", StringType()), ("DOWInMonth", ByteType()),
    ("DayOfYear", ShortType()), ("WeekOfMonth", ByteType()), ("WeekOfYear", ByteType()),
    ("ISOWeekOfYear", ByteType()), ("Month", ByteType()), ("MonthName", StringType()),
    ("Quarter", ByteType()), ("QuarterName", StringType()), ("Year", IntegerType()),
    ("MMYYYY", StringType()), ("MonthYear", StringType()), ("FirstDayOfMonth", DateType()),
    ("LastDayOfMonth", DateType()), ("FirstDayOfQuarter", DateType()),
    ("LastDayOfQuarter", DateType()), ("FirstDayOfYear", DateType()),
    ("LastDayOfYear", DateType()), ("FirstDayOfNextMonth", DateType()),
    ("FirstDayOfNextYear", DateType()),
)

FACT_ACCOUNT_DETAILS = _schema(
    ("AccountDetailsKey", LongType()), ("CustomerKey", IntegerType()),
    ("CurrencyKey", IntegerType()), ("EmployeeKey", IntegerType()),
    ("AccountKey", IntegerType()), ("DateKey", DateType()), ("CurrentBalance", MONEY),
    ("InflowTransactionsQuantity", IntegerType()), ("InflowAmount", AMOUNT),
    ("OutflowTransactionsQuantity", IntegerType()), ("OutflowAmount", AMOUNT),
    ("OutflowTransactionsQuantityATM", IntegerType()), ("OutflowAmountATM", AMOUNT),
)

FACT_KEYS = ["CustomerKey", "CurrencyKey", "EmployeeKey", "AccountKey", "DateKey"]

MEASURES = [
    "CurrentBalance",
    "InflowTransactionsQuantity", "InflowAmount",
    "OutflowTransactionsQuantity", "OutflowAmount",
    "OutflowTransactionsQuantityATM", "OutflowAmountATM",
]

LAST_AGGREGATION = _schema(("FactName", StringType()), ("LastAggregation", DateType()))

FACT_NAME = "fact.AccountDetails"
