"""Where the warehouse keeps its tables.

Plain Parquet has no transactions, so each write goes to a new folder and readers take the highest
``version=<n>`` whose ``_SUCCESS`` marker exists. A failed write therefore never replaces what readers see.

Tables that belong together are published together, as a release. What is stored within
:meth:`Warehouse.release` goes to ``staged=<n>`` folders, which nobody reads yet. The release is one small
table that names the valid folder of every table, or of each part of a table such as a month of the
fact. It is written last, so readers change from one complete state to the next.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

WAREHOUSE_CONF = "starfold.warehouse.root"
RELEASES = "releases"
RELEASE_SCHEMA = StructType([StructField("release_date", DateType()), StructField("table_name", StringType()),
                             StructField("part", StringType()), StructField("folder", StringType())])


def warehouse_base(spark: SparkSession) -> str:
    """Shared folder under which jobs keep tables when no root is given."""
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if base:
        return base.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/starfold"


def source_identity(spark: SparkSession, source_dir: str) -> list[str]:
    """Name, size, file count and time of change of each table in a source folder."""
    files = _Files(spark)
    fs, folder = files._fs(source_dir), files._path(source_dir)
    found = []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        held = fs.getContentSummary(status.getPath())
        found.append(f"{status.getPath().getName()} {held.getLength()} {held.getFileCount()} "
                     f"{status.getModificationTime()}")
    return sorted(found)


def default_root(spark: SparkSession, job: str, source_dir: str | None = None,
                 **parameters) -> str:
    """Warehouse root for a job run without an explicit one.

    Uses the ``starfold.warehouse.root`` setting when present, else Spark's own warehouse folder.
    Each job, source folder, state of its tables and set of ``parameters`` gets its own root: a
    stopped run is resumed, and state is never picked up by a run over other data or with other
    parameters.
    """
    root = f"{warehouse_base(spark)}/{job}"
    if source_dir is not None:
        run = [source_dir.rstrip("/"), *source_identity(spark, source_dir),
               *(f"{k}={v}" for k, v in sorted(parameters.items()))]
        tag = hashlib.sha1("\n".join(run).encode()).hexdigest()[:12]
        root = f"{root}/{tag}"
    return root


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder and cut its lineage.

    The folder is the one the session names in ``spark.checkpoint.dir``; it must be shared
    storage on a cluster so that the data outlives any executor. Without that setting, a folder
    under the warehouse location is used, which is shared storage as well.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or f"{warehouse_base(spark)}/_checkpoints")
    return df.checkpoint(eager=True)


class _Files:
    """Listing and marker checks through the Hadoop file system of the session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def children(self, path: str) -> list[str]:
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]


class Warehouse:
    """Tables of one warehouse root: ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _Files(spark)
        self._changes: dict | None = None  # (table, part) -> folder, stored since the release was begun
        self._known: tuple[int, dict] = (0, {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self.path(name))

    # Releases ------------------------------------------------------------------------------

    @contextmanager
    def release(self, release_date: dt.date | None = None) -> Iterator[None]:
        """Publish all that is stored in this block at once, when the block has ended without an error.

        Reads in the block see what it has stored. A release within another one is part of it.
        """
        if self._changes is not None:
            yield
            return
        self._changes = {}
        try:
            yield
            tables = {k: f for k, f in {**self._released(), **self._changes}.items() if f is not None}
        finally:
            changes, self._changes = self._changes, None
        if changes:  # one row for each table and month
            rows = [(release_date, *key, folder) for key, folder in tables.items()]
            self._write(self.spark.createDataFrame(rows, RELEASE_SCHEMA).coalesce(1), RELEASES)

    def releases(self) -> DataFrame:
        """All releases: ``release`` (their number) and the folder of each table or part in them."""
        schema = "release_date date, table_name string, part string, folder string, version int"
        return self.spark.read.schema(schema).parquet(self.path(RELEASES)).withColumnRenamed("version", "release")

    def _released(self) -> dict:
        number = self._latest(RELEASES)
        if number != self._known[0]:
            rows = self.spark.read.schema(RELEASE_SCHEMA).parquet(f"{self.path(RELEASES)}/version={number:08d}").collect()
            self._known = number, {(r["table_name"], r["part"]): r["folder"] for r in rows}
        return self._known[1]

    def _folders(self, name: str) -> dict[str | None, str]:
        """The valid folder of each part of a released table; the part of an undivided table is None."""
        valid = {**self._released(), **(self._changes or {})}
        return {part: folder for (table, part), folder in valid.items() if table == name and folder is not None}

    # Versions ------------------------------------------------------------------------------

    def _next(self, name: str) -> int:
        found = [re.fullmatch(r"(?:version|staged)=(\d+)", child) for child in self._files.children(self.path(name))]
        return 1 + max((int(m[1]) for m in found if m), default=0)

    def _latest(self, name: str) -> int:
        """The highest complete version, 0 without one."""
        found = [re.fullmatch(r"version=(\d+)", child) for child in self._files.children(self.path(name))]
        return next((n for n in sorted((int(m[1]) for m in found if m), reverse=True)
                     if self._files.exists(f"{self.path(name)}/version={n:08d}/_SUCCESS")), 0)

    def _write(self, df: DataFrame, name: str) -> str:
        folder = f"version={self._next(name):08d}"
        df.write.mode("errorifexists").parquet(f"{self.path(name)}/{folder}")
        return folder

    def has(self, name: str) -> bool:
        return bool(self._folders(name) or self._latest(name))

    def publish(self, df: DataFrame, name: str, part: str | None = None) -> DataFrame:
        """Store ``df`` as the next version of ``name``, or of one ``part`` of it, and return the stored rows.

        Parts, and tables that a release holds, change with a release: the one begun, or one of their own.
        """
        if self._changes is None and part is None and not self._folders(name):
            folder = self._write(df, name)
        else:
            with self.release():
                folder = f"staged={self._next(name):08d}"
                df.write.mode("errorifexists").parquet(f"{self.path(name)}/{folder}")
                self._changes[name, part] = folder
        return self.spark.read.schema(df.schema).parquet(f"{self.path(name)}/{folder}")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The valid state of an undivided table."""
        folder = self._folders(name).get(None)
        if folder is None:
            version = self._latest(name)
            if not version:
                raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
            folder = f"version={version:08d}"
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path(name)}/{folder}")

    # Tables in parts -------------------------------------------------------------------------

    def parts(self, name: str) -> list[str]:
        return sorted(p for p in self._folders(name) if p is not None)

    def read_parts(self, name: str, schema: StructType, parts: list[str] | None = None) -> DataFrame:
        """The rows of all ``parts`` of a table, by default of every one."""
        folders = self._folders(name)
        paths = [f"{self.path(name)}/{folders[p]}" for p in (self.parts(name) if parts is None else parts)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def drop_parts(self, name: str, parts: list[str]) -> None:
        """Leave ``parts`` out of the next release; earlier releases keep them."""
        with self.release():
            self._changes |= {(name, p): None for p in parts}

    def overwrite_partitioned(self, df: DataFrame, name: str, partition_col: str) -> int:
        """Store a new version of the whole table, laid out by ``partition_col``; return its number.

        Rows are rebalanced on the partition column so each folder gets a few well-sized files;
        adaptive execution splits months that are too large for one task.
        """
        version = self._next(name)
        (df.hint("rebalance", partition_col).write.mode("errorifexists")
         .partitionBy(partition_col).parquet(f"{self.path(name)}/version={version:08d}"))
        return version

    def replace_partitions(self, df: DataFrame, name: str, partition_col: str) -> None:
        """Store the partitions present in ``df`` as new parts of the table; others stay as they are."""
        with self.release():
            self._changes |= self._store_partitions(df, name, partition_col)

    def replace_table(self, df: DataFrame, name: str, partition_col: str) -> None:
        """Store ``df`` as the whole table, laid out by ``partition_col``; all earlier parts are left out."""
        with self.release():
            self._changes |= {(name, p): None for p in self.parts(name)} | self._store_partitions(df, name, partition_col)

    def _store_partitions(self, df: DataFrame, name: str, partition_col: str) -> dict:
        """The folder of each partition stored, and one of the table itself: an empty table has no parts."""
        folder = f"staged={self._next(name):08d}"
        (df.hint("rebalance", partition_col).write.mode("errorifexists")
         .partitionBy(partition_col).parquet(f"{self.path(name)}/{folder}"))
        found = [c for c in self._files.children(f"{self.path(name)}/{folder}") if c.startswith(f"{partition_col}=")]
        return {(name, None): folder} | {(name, c.split("=", 1)[1]): f"{folder}/{c}" for c in found}

    def read_partitioned(self, name: str, schema: StructType) -> DataFrame:
        """The valid partitions of a table stored with :meth:`replace_partitions`."""
        folders = self._folders(name)
        if not folders:
            raise FileNotFoundError(f"table {name} is in no release under {self.root}")
        paths = [f"{self.path(name)}/{folders[p]}" for p in self.parts(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths).select(*schema.fieldNames())
