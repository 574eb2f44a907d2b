"""Reading input tables and publishing output tables safely.

Input tables are Parquet files named ``<name>.parquet`` in a data folder.
``register_tables`` names them in the session catalog so jobs can address
them by name through the API (``spark.read.table``) or SQL text.

Without a table format (no transaction log is available), outputs are
published as ``VersionedTable``: every write goes to a fresh directory, and
a commit ledger (one small JSON file per commit, published by an atomic
rename through the cluster's file system) records which directory is
current and which labels (batch ids, micro-batch ids) it contains. A write
that fails leaves the previous version current; a rerun that finds its label
in the ledger skips the work. Readers resolve the newest committed version
only, so they never see a half-written table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, names: Iterable[str],
                    database: str | None = None) -> list[str]:
    """Name Parquet tables in the catalog (as external tables or temp views)."""
    registered = []
    for name in names:
        path = table_path(data_dir, name)
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            qualified = f"{database}.{name}"
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
            registered.append(qualified)
        else:
            spark.read.parquet(path).createOrReplaceTempView(name)
            registered.append(name)
    return registered


def create_or_replace_table(spark: SparkSession, name: str, schema: StructType, location: str,
                            properties: dict[str, str] | None = None) -> str:
    """Create (or reset) a named Parquet table with a declared schema.

    ``name`` may be ``database.table``; the database is created if needed.
    Parquet tables cannot be replaced in place, so an existing definition is
    dropped first (its files stay where they are; ``location`` should be a
    fresh folder). NOT NULL columns are declared but Parquet does not enforce
    them; writers use ``functions.schema.enforce_not_null``.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}"
                        for f in schema.fields)
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'{props}")
    return name


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small file atomically: write a hidden temporary file, then rename.

    The rename fails if ``path`` exists, so two writers cannot commit the
    same version.
    """
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    temp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(temp, target):
        fs.delete(temp, False)
        raise RuntimeError(f"could not commit {path}: it already exists or the rename failed")


def publish_folder(spark: SparkSession, staged: str, path: str) -> None:
    """Give a completely written folder its final name, in one rename."""
    fs, source = _fs(spark, staged)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise RuntimeError(f"could not publish {path}")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def _read_small_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    texts = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(".") or not name.endswith(suffix):
            continue
        stream = fs.open(status.getPath())
        try:
            texts.append(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
    return texts


class VersionedTable:
    """A table published as immutable versions plus a commit ledger.

    ``root`` lives in shared storage. Data of version ``n`` is written under
    ``root/data/<n>-<random>``; only after that write completes is the
    ledger entry ``root/_ledger/<n>.json`` published. The ledger is tiny
    (one file per commit), so reading it to the driver is cheap and bounded
    by the number of commits, not by data size. A second writer racing for
    the same version fails at its rename instead of overwriting.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self._entries: list[dict] | None = None

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/_ledger"

    def ledger(self) -> list[dict]:
        """Committed versions, oldest first.

        Read once per instance and then kept up to date by this instance's
        own commits (one writer per table, as the jobs here are run).
        """
        if self._entries is None:
            self._entries = self._read_ledger()
        return list(self._entries)

    def _read_ledger(self) -> list[dict]:
        entries = [json.loads(t) for t in _read_small_files(self.spark, self.ledger_path, ".json")]
        return sorted(entries, key=lambda r: r["version"])

    def labels(self) -> set[str]:
        return {r["label"] for r in self.ledger() if r["label"] is not None}

    def current_path(self) -> str | None:
        entries = self.ledger()
        return entries[-1]["path"] if entries else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        df = self.spark.read.parquet(path)
        if self.name:
            df.createOrReplaceTempView(self.name)
        return df

    def write(self, df: DataFrame, label: str | None = None,
              partition_by: Iterable[str] = ()) -> str:
        """Write ``df`` as the next version and commit it; returns its path."""
        entries = self.ledger()
        version = (entries[-1]["version"] + 1) if entries else 1
        path = f"{self.root}/data/{version:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        parts = list(partition_by)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        self._commit(version, label, path)
        if self.name:
            self.spark.read.parquet(path).createOrReplaceTempView(self.name)
        return path

    def _commit(self, version: int, label: str | None, path: str) -> None:
        """Record a completed write as version ``version`` (one small file per commit)."""
        entry = {"version": version, "label": label, "path": path,
                 "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        write_small_file(self.spark, f"{self.ledger_path}/{version:012d}.json", json.dumps(entry))
        if self._entries is not None:
            self._entries.append(entry)


class AppendLog:
    """An append-only table whose commits are idempotent by label.

    Each commit writes its rows to ``root/data/<label>-<random>`` and then
    records the label in a ledger; a label already in the ledger is never
    written again, so replaying a commit after a failure adds nothing twice.
    Reading returns the union of committed directories only.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._ledger = VersionedTable(spark, f"{self.root}/_commits")

    def labels(self) -> set[str]:
        return self._ledger.labels()

    def append(self, df: DataFrame, label: str) -> bool:
        if label in self.labels():
            return False
        path = f"{self.root}/data/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        entries = self._ledger.ledger()
        version = (entries[-1]["version"] + 1) if entries else 1
        self._ledger._commit(version, label, path)
        return True

    def paths(self) -> list[str]:
        return [r["path"] for r in self._ledger.ledger()]

    def read(self) -> DataFrame:
        paths = self.paths()
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"nothing committed under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)
