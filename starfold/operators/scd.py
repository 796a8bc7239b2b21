"""Slowly changing dimensions, above all the account's: Type 1 account number, Type 2 overdraft.

A day's source snapshot is compared with the dimension in one join on ``AccountID``. The same
join yields the Type 1 overwrite, the expiry of changed versions and the new versions; accounts
without an open version are found with an anti-join. The next state of the whole dimension is
computed as a DataFrame and stored as a new version of the table, so a failure never leaves it
half-applied.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.compare import amount_differs, text_differs, value_differs
from starfold.functions.dates import BEGINNING, OPEN_END
from starfold.operators.checks import max_length, split_by_limits
from starfold.operators.keys import assign_surrogate_keys, max_key

NUMBER_LIMIT = 20


def enable_versioning(dim: DataFrame) -> DataFrame:
    """Add ``ValidFrom`` 1753-01-01, ``ValidTo`` 9999-12-31 and a NULL ``ModifiedDate``."""
    return dim.withColumns({
        "ValidFrom": F.lit(BEGINNING),
        "ValidTo": F.lit(OPEN_END),
        "ModifiedDate": F.lit(None).cast("timestamp_ntz"),
    })


def latest_extract_date(extracts: DataFrame, day: dt.date) -> dt.date | None:
    """The latest ``extract_date`` on or before ``day`` (None when there is none)."""
    return extracts.filter(F.col("extract_date") <= F.lit(day)).agg(
        F.max("extract_date")).first()[0]


def account_snapshot(accounts: DataFrame, extracts: DataFrame, day: dt.date) -> DataFrame:
    """The live account table on ``day``: the latest extract up to ``day``, else ``accounts``.

    Repeated extract rows count once. Columns are those of ``accounts``.
    """
    latest = latest_extract_date(extracts, day)
    if latest is None:
        return accounts
    return (extracts.filter(F.col("extract_date") == F.lit(latest)).drop("extract_date")
            .dropDuplicates(["id"]).select(*accounts.columns))


def scd_source(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(source rows, set-aside rows): numbers over 20 characters are set aside."""
    src = snapshot.select(F.col("id").alias("AccountID"),
                          F.col("account_number").alias("AccountNumber"),
                          F.col("allowed_overdraft").alias("AllowedOverdraft"))
    ok, bad = split_by_limits(src, [max_length("AccountNumber", NUMBER_LIMIT)])
    return ok, bad


def change_flags(dim: DataFrame, source: DataFrame, workday: dt.date) -> DataFrame:
    """Every dimension row joined to its source row with the change flags.

    ``number_change`` and ``overdraft_change`` are only set on the open version in force
    (``ValidTo`` 9999-12-31 and ``ValidFrom <= workday``) of an account present in the source.
    """
    src = source.select("AccountID", F.col("AccountNumber").alias("_src_number"),
                        F.col("AllowedOverdraft").alias("_src_overdraft"),
                        F.lit(True).alias("_in_source"))
    joined = dim.join(src, "AccountID", "left")
    current = ((F.col("ValidTo") == F.lit(OPEN_END)) & (F.col("ValidFrom") <= F.lit(workday))
               & F.col("_in_source").isNotNull())
    return joined.withColumns({
        "number_change": current & text_differs(F.col("AccountNumber"), F.col("_src_number")),
        "overdraft_change": current & amount_differs(F.col("AllowedOverdraft"),
                                                     F.col("_src_overdraft")),
    })


def new_accounts(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Source accounts with no open version (``ValidTo`` 9999-12-31) at all."""
    open_ids = dim.filter(F.col("ValidTo") == F.lit(OPEN_END)).select("AccountID")
    return source.join(open_ids, "AccountID", "left_anti")


def apply_scd(dim: DataFrame, source: DataFrame, workday: dt.date, now: dt.datetime) -> DataFrame:
    """The dimension after applying ``source`` on ``workday``, stamped ``now``.

    A changed number overwrites the open version; a changed overdraft closes it at ``workday`` and
    adds a version from ``workday``; an account with no open version is added. New keys follow the
    highest existing key: new versions by AccountID, then new accounts by AccountID.
    """
    stamp = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")  # as text: no time zone applies
    flagged = change_flags(dim, source, workday)
    changed = F.col("number_change") | F.col("overdraft_change")
    existing = flagged.select(
        "AccountKey", "AccountID",
        F.when(F.col("number_change"), F.col("_src_number")).otherwise(F.col("AccountNumber"))
        .alias("AccountNumber"),
        "AllowedOverdraft", "ValidFrom",
        F.when(F.col("overdraft_change"), F.lit(workday)).otherwise(F.col("ValidTo"))
        .alias("ValidTo"),
        F.when(changed, stamp).otherwise(F.col("ModifiedDate")).alias("ModifiedDate"),
    )
    versions = flagged.filter(F.col("overdraft_change")).select(
        F.lit(0).alias("_batch"), "AccountID", F.col("_src_number").alias("AccountNumber"),
        F.col("_src_overdraft").alias("AllowedOverdraft"))
    added = new_accounts(dim, source).select(
        F.lit(1).alias("_batch"), "AccountID", "AccountNumber", "AllowedOverdraft")
    additions = assign_surrogate_keys(versions.unionByName(added), "AccountKey",
                                      ["_batch", "AccountID"], after=max_key(dim, "AccountKey"),
                                      key_type="int")
    additions = additions.select(
        "AccountKey", "AccountID", "AccountNumber", "AllowedOverdraft",
        F.lit(workday).alias("ValidFrom"), F.lit(OPEN_END).alias("ValidTo"),
        stamp.alias("ModifiedDate"))
    return existing.unionByName(additions)


def apply_changes(dim: DataFrame, source: DataFrame, key: str, business: str, overwrite: list[str],
                  version: list[str], day: dt.date, now: dt.datetime) -> DataFrame:
    """The versioned dimension ``dim`` after applying a snapshot dated ``day``, stamped ``now``.

    ``source`` has one row per ``business`` id with the columns ``overwrite`` (changed in place in
    the open version) and ``version`` (a change closes the open version and adds another). Ids
    without an open version are added; ids missing from ``source`` stay as they are. New keys follow
    the highest: new versions in order of id, then new ids.
    """
    stamp = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")  # as text: no time zone applies
    is_open = F.col("ValidTo") == F.lit(OPEN_END)
    values = overwrite + version

    def differs(column: str) -> Column:
        return value_differs(F.col(column), F.col(f"_new.{column}"), dim.schema[column].dataType)

    def any_differs(columns: list[str]) -> Column:
        found = is_open & F.col("_new").isNotNull()
        return found & reduce(Column.__or__, map(differs, columns))

    joined = (dim.join(source.select(business, F.struct(*values).alias("_new")), business, "left")
              .withColumns({"_overwritten": any_differs(overwrite), "_replaced": any_differs(version)}))
    changes = {c: F.when(F.col("_overwritten") & differs(c), F.col(f"_new.{c}")).otherwise(F.col(c))
               for c in overwrite}
    changes["ValidTo"] = F.when(F.col("_replaced"), F.lit(day)).otherwise(F.col("ValidTo"))
    changes["ModifiedDate"] = F.when(F.col("_overwritten") | F.col("_replaced"), stamp).otherwise(
        F.col("ModifiedDate"))
    existing = joined.select(*[changes.get(c, F.col(c)).alias(c) for c in dim.columns])

    versions = joined.filter("_replaced").select(F.lit(0).alias("_batch"), business, "_new.*")
    added = source.join(dim.filter(is_open).select(business), business, "left_anti").select(
        F.lit(1).alias("_batch"), business, *values)
    additions = assign_surrogate_keys(versions.unionByName(added), key, ["_batch", business],
                                      after=max_key(dim, key), key_type="int")
    return existing.unionByName(additions.drop("_batch").withColumns({
        "ValidFrom": F.lit(day), "ValidTo": F.lit(OPEN_END), "ModifiedDate": stamp}))
