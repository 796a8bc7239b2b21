"""A small bank made up for the tests, whose results can be worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import types as T

from starfold.sources.schemas import SOURCE_SCHEMAS

DAY = dt.date.fromisoformat
DEFAULTS = {T.StringType: "M", T.DateType: DAY("1980-01-01"), T.DecimalType: D(1), T.LongType: 1, T.BooleanType: True,
            T.TimestampType: dt.datetime(2019, 1, 1, 12)}

LEDGER = [  # id, account, date, amount, location, date of record
    (1, 1, "1999-12-31", "100", 2, "2019-01-01"), (2, 1, "2019-01-01", "1000", 2, "2019-01-01"),
    (3, 1, "2019-01-15", "-200", 1, "2019-01-15"), (4, 1, "2019-01-15", "-50", None, "2019-01-15"),
    (5, 1, "2019-01-31", "30", 1, "2019-01-31"), (6, 1, "2019-03-10", "-20.005", 3, "2019-03-10"),
    (6, 1, "2019-03-10", "-20.005", 3, "2019-03-10"), (7, 2, "2019-01-20", None, 2, "2019-01-20"),
    (8, 2, "2019-02-05", "0", 2, "2019-02-05"), (9, 99, "2019-01-10", "5", 2, "2019-01-10"),
    (10, 1, "2019-03-25", "10", 2, "2019-04-02"), (11, 1, "2019-04-05", "300", 2, "2019-04-05"),
    (12, 1, "2019-04-20", "-100", 1, "2019-04-20"),
]


def write(spark, folder, table, rows):
    schema = SOURCE_SCHEMAS[table]
    full = [tuple(r.get(f.name, DEFAULTS[type(f.dataType)]) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def write_ledger(spark, folder, rows):
    write(spark, folder, "ledger_entries", [
        {"id": i, "account_id": a, "transaction_date": DAY(d), "amount": m and D(m), "location_id": at,
         "recorded_at": dt.datetime.fromisoformat(f"{seen}T12:00")} for i, a, d, m, at, seen in rows])


def account(i, number, overdraft, **more):
    return {"id": i, "account_number": number, "allowed_overdraft": overdraft and D(overdraft)} | more


def write_bank(spark, folder):
    one = [{"id": 1}]
    for table in ("account_holders", "staff", "cities", "currencies"):
        write(spark, folder, table, one)
    write(spark, folder, "location_types", [{"id": 1, "name": "ATM"}, {"id": 2, "name": "Branch"}, {"id": 3, "name": "atm "}])
    write(spark, folder, "locations", [{"id": i, "location_type_id": i} for i in (1, 2, 3)])
    write(spark, folder, "accounts", [account(1, "A-1", "1000"), account(2, "A-2", None), account(3, "A-3", "500")])
    day = {"extract_date": DAY("2019-04-30")}
    write(spark, folder, "account_extracts", [
        account(1, "410123456789014", "286000", **day), account(2, "a-2", "0", **day), account(4, "A-4", "50", **day)])
    write_ledger(spark, folder, LEDGER)
