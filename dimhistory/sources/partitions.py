"""Parquet tables rewritten one partition at a time with Spark's dynamic partition overwrite.

A load that changes a few keys rewrites only their partitions; all others keep
their files. Where the new rows depend on the old ones, ``step`` first writes them
beside the table. A load stopped while its partitions are being replaced is then
completed from that copy, so none is lost or left half written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dimhistory.sources.tables import folder_names, path_exists, write_small_file


def key_part(keys: Sequence[str], parts: int) -> Column:
    """Partition number of a row from a hash of its key."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("bigint")


class PartitionedTable:
    """A table under ``root`` with one folder per value of ``column`` (a bigint).

    ``key`` names a column that is never NULL. A row of NULLs marks partitions that
    were emptied, as an overwrite leaves partitions without rows alone; readers
    never see it.
    """

    def __init__(self, spark: SparkSession, root: str, column: str, key: str):
        self.spark, self.column, self.key = spark, column, key
        self.path, self.steps = f"{root}/table", f"{root}/steps"

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def _schema(self) -> StructType:
        fields = self.spark.read.parquet(self.path).schema
        return StructType([f if f.name != self.column else StructField(f.name, LongType()) for f in fields])

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Rows of the table, or of some partitions; Spark lists and reads no others."""
        rows = self.spark.read.schema(self._schema()).parquet(self.path).where(F.col(self.key).isNotNull())
        return rows if parts is None else rows.where(F.col(self.column).isin(list(parts)))

    def replace(self, rows: DataFrame, parts: Iterable[int] = ()) -> None:
        """Replace every partition that ``rows`` has rows for, and those named in ``parts``."""
        self._write(self._marked(rows, parts), self.path, "dynamic")

    def _marked(self, rows: DataFrame, parts: Iterable[int]) -> DataFrame:
        marks = [(p,) for p in parts]
        if not marks:
            return rows
        return rows.unionByName(self.spark.createDataFrame(marks, f"`{self.column}` bigint"), allowMissingColumns=True)

    def _write(self, rows: DataFrame, path: str, overwrite: str) -> None:
        # Spark splits large partitions over several tasks and writes few files for small ones.
        (rows.hint("rebalance", F.col(self.column)).write.mode("overwrite")
         .option("partitionOverwriteMode", overwrite).partitionBy(self.column).parquet(path))

    def step(self, number: int, rows: DataFrame, parts: Iterable[int] = ()) -> DataFrame:
        """``replace`` with rows that may be made from the table itself; returns the rows as written."""
        staged = f"{self.steps}/{number}"
        self._write(self._marked(rows, parts), staged, "static")
        written = self.spark.read.schema(rows.schema).parquet(staged)
        self._publish(staged, written)
        return written

    def _publish(self, staged: str, rows: DataFrame) -> None:
        self.replace(rows)
        write_small_file(self.spark, f"{staged}/_PUBLISHED", "")

    def resume(self) -> int | None:
        """Number of the last step, after completing it if it was stopped; None before the first."""
        done = [int(n) for n in folder_names(self.spark, self.steps) if path_exists(self.spark, f"{self.steps}/{n}/_SUCCESS")]
        if not done:
            return None
        last = f"{self.steps}/{max(done)}"
        if not path_exists(self.spark, f"{last}/_PUBLISHED"):
            if folder_names(self.spark, last):
                rows = self.spark.read.parquet(last)
                self._publish(last, rows.withColumn(self.column, F.col(self.column).cast("bigint")))
            else:
                write_small_file(self.spark, f"{last}/_PUBLISHED", "")
        return max(done)
