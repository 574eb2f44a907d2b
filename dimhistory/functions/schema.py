"""Declared schemas, casts and NOT NULL enforcement.

Parquet tables accept ``NOT NULL`` in DDL without enforcing it, so writes
that must respect required columns wrap them in ``raise_error``: the job
fails inside the write and no commit happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, LongType, StringType, StructField,
                               StructType, TimestampType)

DIMENSION_SCHEMA = StructType([
    StructField("surrogate_id", LongType(), False),
    StructField("id", LongType(), False),
    StructField("name", StringType(), False),
    StructField("age", LongType(), True),
    StructField("dept", StringType(), True),
    StructField("valid_from", DateType(), False),
    StructField("valid_to", DateType(), True),
    StructField("is_current", BooleanType(), False),
    StructField("hash", LongType(), False),
])

MASTER_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("name", StringType(), True),
    StructField("age", LongType(), True),
    StructField("dept", StringType(), True),
    StructField("email", StringType(), True),
    StructField("sys_edit_dt", TimestampType(), True),
])

SOURCE_SCHEMA = StructType([
    StructField("id", LongType(), True),
    StructField("name", StringType(), True),
    StructField("age", LongType(), True),
    StructField("sys_edit_dt", TimestampType(), True),
])

BATCH_SCHEMA = StructType([
    StructField("id", LongType(), True),
    StructField("name", StringType(), True),
    StructField("age", LongType(), True),
])


def required_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order, cast to its types, matched by name.

    A column the input lacks becomes a typed NULL; input columns the schema
    lacks are not written.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def null_offenders(df: DataFrame, required: Sequence[str], label: str = "null_column") -> DataFrame:
    """Rows with NULL in a required column, naming the first such column."""
    reason: Column = F.lit(None).cast("string")
    for c in reversed(list(required)):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return df.withColumn(label, reason).where(F.col(label).isNotNull())


def enforce_not_null(df: DataFrame, required: Sequence[str], table: str = "table") -> DataFrame:
    """Fail the job at write time if a required column holds NULL."""
    checked = {c: F.coalesce(F.col(c), F.raise_error(F.lit(f"NULL in NOT NULL column {table}.{c}")).cast(
        df.schema[c].dataType)) for c in required}
    return df.withColumns(checked)


def derive_version_columns(df: DataFrame, valid_from: Column) -> DataFrame:
    """Add the columns a row needs to become an open version."""
    return df.withColumns({
        "valid_from": valid_from.cast("date"),
        "valid_to": F.lit(None).cast("date"),
        "is_current": F.lit(True),
    })
