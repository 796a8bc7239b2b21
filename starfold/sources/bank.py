"""Reading the operational source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starfold.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatchError(ValueError):
    """An input does not carry the declared column names and types."""


def check_schema(df: DataFrame, declared: StructType, what: str) -> DataFrame:
    """Return ``df`` with the declared column order, or raise if names or types differ.

    Nullability is not compared: Parquet writers mark most columns nullable.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    extra = sorted(set(actual) - {f.name for f in declared.fields})
    if extra:
        problems.append(f"unexpected columns {extra}")
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_source(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one operational table from ``path`` and enforce its declared schema."""
    return check_schema(spark.read.parquet(path), SOURCE_SCHEMAS[table], f"{table} at {path}")


@dataclass
class BankSources:
    """The operational tables of one extract folder, read lazily on first use.

    Each table lives at ``<folder>/<table>.parquet``.
    """

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, f"{self.folder}/{name}.parquet", name)
        return self._cache[name]

    @property
    def cities(self) -> DataFrame:
        return self.table("cities")

    @property
    def currencies(self) -> DataFrame:
        return self.table("currencies")

    @property
    def location_types(self) -> DataFrame:
        return self.table("location_types")

    @property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @property
    def account_holders(self) -> DataFrame:
        return self.table("account_holders")

    @property
    def account_holder_extracts(self) -> DataFrame:
        return self.table("account_holder_extracts")

    @property
    def staff(self) -> DataFrame:
        return self.table("staff")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def account_extracts(self) -> DataFrame:
        return self.table("account_extracts")

    @property
    def ledger_entries(self) -> DataFrame:
        return self.table("ledger_entries")


def open_sources(spark: SparkSession, folder: str) -> BankSources:
    return BankSources(spark, folder.rstrip("/"))
