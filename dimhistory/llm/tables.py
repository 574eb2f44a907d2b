"""Intermediate results of jobs with many steps, and the disk they take."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from dimhistory.config import job_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder as Parquet, which takes far less room than a checkpoint."""
    path = job_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` stored as ``stored`` does for the length of this block; the folder made for it is removed at the end."""
    spark, path = df.sparkSession, job_root(df.sparkSession, job)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str, default: str) -> Iterator[None]:
    before = spark.conf.get(name, default)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Let the shuffle files of queries made in this block go as soon as each query ends.

    For jobs that pin every result they read twice. Otherwise the files of all steps
    stay on the executors' disks until the driver happens to collect garbage.
    """
    return _setting(spark, _CLEANUP, "true", "false")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python a thousand or about 4 MB at a time in queries run in this block, for rows that hold whole texts or sets.

    Each running task has its batch in memory several times, in the JVM and in Python. Spark's own
    limit is 64 MB, which long texts and their near copies reach where they follow one another.
    """
    with _setting(spark, _BATCH_ROWS, "1000", "10000"), _setting(spark, _BATCH_BYTES, "4m", "64m"):
        yield
