"""Writes that the employee tables must refuse or replace."""

import datetime as dt
import uuid

from dimhistory.plans import employees
from dimhistory.plans.dimension import month_end_headcount
from dimhistory.sources.tables import AppendLog
from support import data_dir, spark_rows

VERSION = "id long, name string, dept string, valid_from date, valid_to date"


def test_rows_without_name_leave_the_dimension_unchanged(spark):
    table = AppendLog(spark, f"{spark.conf.get('spark.checkpoint.dir')}/tests/{uuid.uuid4().hex}")
    assert employees.append_versions(table, spark.createDataFrame([(1, "Ann")], "id long, name string"), "good")
    mixed = spark.createDataFrame([(2, "Bo"), (3, None)], "id long, name string")
    assert not employees.append_versions(table, mixed, "bad")
    assert spark_rows(AppendLog(spark, table.root).read()) == [(1, "Ann")]


def test_source_table_replaces_an_earlier_one(spark):
    before = spark.catalog.currentDatabase()
    try:
        spark.sql("CREATE DATABASE IF NOT EXISTS source_test")
        spark.sql("DROP TABLE IF EXISTS source_test.employees")
        spark.sql("CREATE TABLE source_test.employees USING parquet AS SELECT 'old' AS other")
        first = spark_rows(employees.employee_source_table(spark, data_dir("sf0.001"), "source_test"))
        again = employees.employee_source_table(spark, data_dir("sf0.001"), "source_test")
        assert again.columns == ["id", "name", "age", "sys_edit_dt"]
        assert sorted(map(str, spark_rows(again))) == sorted(map(str, first))
        properties = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES source_test.employees").collect()}
        assert properties["delta.enableChangeDataFeed"] == "true"
    finally:
        spark.catalog.setCurrentDatabase(before)


def test_headcount_counts_overlapping_versions_once(spark):
    day = dt.date
    dim = spark.createDataFrame([
        (1, "a", "X", day(2024, 1, 31), day(2024, 3, 31)),
        (1, "b", "X", day(2024, 2, 10), None),
        (2, "c", "X", day(2024, 2, 1), day(2024, 2, 29)),  # gone on the month's last day
        (3, "d", None, day(2024, 3, 5), day(2024, 3, 5)),
        (4, "e", None, day(2024, 3, 5), day(2024, 4, 1)),
    ], VERSION)
    got = spark_rows(month_end_headcount(dim, day(2024, 4, 10)))
    assert sorted(got, key=str) == sorted(
        [(day(2024, m, 1), "X", 1) for m in (1, 2, 3, 4)] + [(day(2024, 3, 1), None, 1)], key=str)
