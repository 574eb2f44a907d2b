"""Update batches of the employee table and their loading rules.

A batch is the ``emp_updates`` rows of one ``batch_id``. Its load date
(``as_of``) is the UTC date of its earliest ``extracted_at``, resolved once
and used for every version the batch opens or closes. Loading rules: rows
with a NULL id or NULL name are set aside; rows equal in id, name, age and
dept count once; an id still given with different values is set aside
entirely. Absence from a batch never deletes anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.dates import utc_date
from dimhistory.operators.scd2 import clean_batch
from dimhistory.sources.tables import read_table

KEYS = ["id"]
TRACKED = ["name", "age", "dept"]
REQUIRED = ["name"]
BATCH_COLUMNS = ["batch_id", "id", "name", "age", "dept", "extracted_at"]


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_updates")


def batch_rows(all_updates: DataFrame, batch_id: int) -> DataFrame:
    return all_updates.where(F.col("batch_id") == F.lit(batch_id))


def batch_ids(all_updates: DataFrame) -> list[int]:
    """Batch ids in load order (one value per batch, so small)."""
    return sorted(r[0] for r in all_updates.select("batch_id").distinct().collect())


def stamps(all_updates: DataFrame) -> DataFrame:
    """One row per batch: its load date, load instant and row count."""
    return (all_updates.groupBy("batch_id")
            .agg(utc_date(F.min("extracted_at")).alias("as_of"),
                 F.min("extracted_at").alias("as_of_ts"),
                 F.count(F.lit(1)).alias("batch_rows")))


def as_of(batch: DataFrame) -> tuple[dt.date, dt.datetime]:
    """The load date and instant of one batch (a single scalar pair)."""
    row = batch.agg(utc_date(F.min("extracted_at")).alias("d"), F.min("extracted_at").alias("t")).first()
    if row["d"] is None:
        raise ValueError("empty batch has no load date")
    return row["d"], row["t"]


def split_batch(batch: DataFrame, group: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept rows: one per id with extracted_at, rejected rows with a reason).

    Rejection reasons are 'null_id', 'null_name' and 'conflicting_id'.
    """
    group = group or []
    return clean_batch(batch, KEYS, TRACKED, REQUIRED, group, carry=["extracted_at"])


def quarantine_rows(all_updates: DataFrame) -> DataFrame:
    """Distinct batch rows that cannot be loaded, with the reason."""
    _, rejected = split_batch(all_updates.select(*BATCH_COLUMNS), group=["batch_id"])
    return rejected.select(*BATCH_COLUMNS, "reason").dropDuplicates()
