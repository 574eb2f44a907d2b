"""Publishing tables: versions, idempotent appends, partial rewrites, failed writes."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimhistory.sources.partitions import PartitionedTable
from dimhistory.sources.tables import AppendLog, VersionedTable, create_or_replace_table


@pytest.fixture
def root(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/tests/{uuid.uuid4().hex}"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_failed_write_keeps_previous_version(spark, root):
    table = VersionedTable(spark, f"{root}/t")
    table.write(spark.createDataFrame([(1, "a")], "k long, v string"), "one")
    bad = spark.createDataFrame([(2, None)], "k long, v string").withColumn(
        "v", F.coalesce("v", F.raise_error(F.lit("no NULL here")).cast("string")))
    with pytest.raises(Exception):
        table.write(bad, "two")
    assert _rows(VersionedTable(spark, f"{root}/t").read()) == [(1, "a")]
    assert VersionedTable(spark, f"{root}/t").labels() == {"one"}


def test_append_log_is_idempotent_by_label(spark, root):
    log = AppendLog(spark, f"{root}/log")
    df = spark.createDataFrame([(1,), (2,)], "k long")
    assert log.append(df, "a") and not log.append(df, "a")
    assert _rows(AppendLog(spark, f"{root}/log").read()) == [(1,), (2,)]


def _files(path):
    """Name and time of change of every data file, by partition."""
    return {p.parent.name: (p.name, p.stat().st_mtime_ns) for p in Path(path).glob("*/*.parquet")}


def test_only_replaced_partitions_get_new_files(spark, root):
    table = PartitionedTable(spark, root, "part", "k")
    table.replace(spark.range(200).selectExpr("id k", "'old' v", "id % 8 part"))
    before = _files(table.path)
    table.replace(table.read([1, 2]).where("part = 1").withColumn("v", F.lit("new")), [2])
    after = _files(table.path)
    assert {p for p in before if after[p] != before[p]} == {"part=1", "part=2"}
    assert {(r.part, r.v): r["count"] for r in table.read().groupBy("part", "v").count().collect()} == (
        {(p, "old"): 25 for p in (0, 3, 4, 5, 6, 7)} | {(1, "new"): 25})


def test_a_stopped_replacement_is_completed(spark, root, monkeypatch):
    table = PartitionedTable(spark, root, "part", "k")
    assert table.resume() is None
    table.step(0, spark.range(20).selectExpr("id k", "0 v", "id % 4 part"))
    with monkeypatch.context() as m:
        m.setattr(table, "replace", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.step(1, table.read([3]).withColumn("v", F.lit(1)))
    assert table.read().agg(F.sum("v")).first()[0] == 0
    assert PartitionedTable(spark, root, "part", "k").resume() == 1
    assert table.read().agg(F.sum("v"), F.count("k")).first()[:] == (5, 20)


def test_create_or_replace_table(spark, root):
    schema = StructType([StructField("id", LongType(), False), StructField("name", StringType(), True)])
    spark.createDataFrame([(1, "a")], schema).write.parquet(f"{root}/tbl")
    create_or_replace_table(spark, "dimhistory_test.people", schema, f"{root}/tbl", {"purpose": "test"})
    create_or_replace_table(spark, "dimhistory_test.people", schema, f"{root}/tbl")
    assert _rows(spark.read.table("dimhistory_test.people")) == [(1, "a")]
    assert [f.name for f in spark.table("dimhistory_test.people").schema.fields] == ["id", "name"]
