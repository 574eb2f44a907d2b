"""Streamed tables equal the batch result for any split into micro-batches and across restarts."""

import uuid

import pytest
from pyspark.sql import functions as F

from dimhistory.plans import batches, employees, feeds, streams, users
from dimhistory.sources.tables import VersionedTable, read_table
from dimhistory.streaming.apply import ChangeApplier
from support import assert_same_rows, data_dir, spark_rows


def _split_table(spark, source_dir, name, order_col, parts, folder):
    """Copy a table into ``folder/<name>.parquet/`` as ``parts`` files written one after another."""
    df = read_table(spark, source_dir, name)
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    target = f"{folder}/{name}.parquet"
    files = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        files.append(df.where(cond))
    return target, files


def _write_parts(files, target, which):
    for i in which:
        files[i].coalesce(1).write.mode("append").parquet(target)


@pytest.fixture
def run_root(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    return f"{base}/tests/{uuid.uuid4().hex}"


def test_user_history_stream_with_restart(spark, run_root, tmp_path):
    source = data_dir("sf0.001")
    target, files = _split_table(spark, source, "user_cdc", "event_id", 4, str(tmp_path))
    _write_parts(files, target, [0, 1])
    first = users.history(read_table(spark, str(tmp_path), "user_cdc"))
    got = streams.user_changes_applied(spark, str(tmp_path), run_root, 2, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), spark_rows(first), "after two files")
    _write_parts(files, target, [2, 3])
    got = streams.user_changes_applied(spark, str(tmp_path), run_root, 2, max_files_per_trigger=1)
    expected = users.history(read_table(spark, source, "user_cdc"))
    assert_same_rows(spark_rows(got), spark_rows(expected), "after restart")


def test_user_state_stream_in_micro_batches(spark, run_root, tmp_path):
    source = data_dir("sf0.001")
    target, files = _split_table(spark, source, "user_cdc", "event_id", 3, str(tmp_path))
    _write_parts(files, target, [0, 1, 2])
    got = streams.user_changes_applied(spark, str(tmp_path), run_root, 1, max_files_per_trigger=1)
    expected = users.current_state(read_table(spark, source, "user_cdc"))
    assert_same_rows(spark_rows(got), spark_rows(expected), "state")


def test_replayed_micro_batch_is_applied_once(spark, run_root):
    events = read_table(spark, data_dir("sf0.001"), "user_cdc").select(*users.CDC_COLUMNS)
    applier = ChangeApplier(spark, run_root, [users.KEY], [users.SEQUENCE],
                            {"payload": users.PAYLOAD, "apply_as_deletes": users.is_delete(),
                             "tie_breaker": users.TIE_BREAKER}, None, {})
    applier(events, 0)
    once = spark_rows(applier.target.rows())
    applier(events, 0)
    assert_same_rows(spark_rows(applier.target.rows()), once, "replay")
    assert spark.read.parquet(f"{run_root}/events").count() == events.where("userId is not null and sequenceNum is not null").count()


def test_employee_feed_stream_and_derived_table(spark, run_root, tmp_path):
    source = data_dir("sf0.001")
    target, files = _split_table(spark, source, "emp_changes", "_commit_version", 3, str(tmp_path))
    _write_parts(files, target, [2, 0, 1])  # later commits arrive first
    dim, derived = streams.employee_feed_applied(spark, str(tmp_path), run_root, max_files_per_trigger=1)
    expected = feeds.dim_by_edit_time(read_table(spark, source, "emp_changes"))
    assert_same_rows(spark_rows(dim, expected.columns), spark_rows(expected), "feed dimension")
    pairs = derived.select("surrogate_id1", "surrogate_id2").collect()
    assert pairs and all(r.surrogate_id1 == r.surrogate_id2 for r in pairs)


def test_raw_ingest_keeps_every_delivered_row_once(spark, run_root, tmp_path):
    source = data_dir("sf0.001")
    target, files = _split_table(spark, source, "user_cdc", "event_id", 2, str(tmp_path))
    _write_parts(files, target, [0])
    streams.ingest_user_changes(spark, str(tmp_path), run_root)
    _write_parts(files, target, [1])
    got = streams.ingest_user_changes(spark, str(tmp_path), run_root)
    assert_same_rows(spark_rows(got, users.CDC_COLUMNS),
                     spark_rows(read_table(spark, source, "user_cdc"), users.CDC_COLUMNS), "raw")


def test_batch_replay_resumes_without_reapplying(spark, run_root):
    folder = data_dir("sf0.001")
    dim = read_table(spark, folder, "dim_employee")
    upd = read_table(spark, folder, "emp_updates")
    employees.load_batches(spark, dim, upd, run_root, [1, 2])
    resumed = employees.load_batches(spark, dim, upd, run_root)
    straight = employees.load_batches(spark, dim, upd, run_root + "-straight")
    assert [e["label"] for e in resumed.ledger()] == [f"batch-{b}" for b in range(1, 6)]
    assert_same_rows(spark_rows(resumed.read()), spark_rows(straight.read()), "resumed")
    again = employees.load_batches(spark, dim, upd, run_root)
    assert len(again.ledger()) == 5


def test_batch_load_reports_set_aside_rows_and_is_idempotent(spark, run_root):
    folder = data_dir("odd")
    dim = read_table(spark, folder, "dim_employee")
    upd = read_table(spark, folder, "emp_updates")
    table = employees.load_batches(spark, dim, upd, run_root, [1])
    quarantine = spark.read.parquet(*[r["path"] for r in
                                      VersionedTable(spark, f"{run_root}/quarantine/_commits").ledger()])
    assert quarantine.where(F.col("reason").isin("null_id", "null_name", "conflicting_id")).count() > 0
    before = spark_rows(table.read())
    rerun = employees.load_batches(spark, dim, upd, run_root, [1])
    assert_same_rows(spark_rows(rerun.read()), before, "rerun")
    current = table.read().where("is_current").groupBy("id").count().where("count > 1").count()
    assert current == 0
    kept, _ = batches.split_batch(batches.batch_rows(upd, 1))
    assert kept.groupBy("id").count().where("count > 1").count() == 0


def test_master_change_feed_resumes_without_repeating_a_commit(spark, run_root):
    folder = data_dir("sf0.001")
    master = read_table(spark, folder, "emp_master")
    upd = read_table(spark, folder, "emp_updates")
    employees.load_master(spark, master, upd.where("batch_id <= 2"), run_root, with_feed=True)
    _, feed = employees.load_master(spark, master, upd, run_root, with_feed=True)
    _, straight = employees.load_master(spark, master, upd, run_root + "-straight", with_feed=True)
    assert_same_rows(spark_rows(feed.read()), spark_rows(straight.read()), "feed")
