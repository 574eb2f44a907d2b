"""Snapshot jobs that are run again after a snapshot was added, and days outside UTC sessions."""

import uuid

from support import data_dir, duck, duck_rows, assert_same_rows, spark_rows

from dimhistory.plans import snapshots, users


def test_resumed_runs_take_in_added_snapshots(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/emp_snapshots.parquet")
    for name, part in (("before", rows.where("snapshot_id < 108")), ("after", rows)):
        part.write.parquet(f"{tmp_path}/{name}/emp_snapshots.parquet")
    for job in (snapshots.employee_snapshot_history, snapshots.employee_snapshot_change_feed):
        run = uuid.uuid4().hex
        job(spark, f"{tmp_path}/before", run_id=run).count()
        resumed = spark_rows(job(spark, f"{tmp_path}/after", run_id=run))
        assert_same_rows(resumed, spark_rows(job(spark, f"{tmp_path}/after")), job.__name__)
        assert_same_rows(spark_rows(job(spark, f"{tmp_path}/after", run_id=run)), resumed, job.__name__)


def test_days_are_utc_in_any_session(spark):
    folder = data_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark_rows(users.cdc_daily_volume(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, duck_rows(duck(folder), users.CDC_DAILY_VOLUME_SQL), "daily volume")
