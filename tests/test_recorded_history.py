"""Histories that depend on what was delivered when, and the feed a table writes itself."""

import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dimhistory.operators.changes import versions_sql
from dimhistory.plans import employees, streams, users
from dimhistory.sources.tables import read_table
from dimhistory.streaming.deliveries import DeliveryRecorder
from support import assert_same_rows, data_dir, duck, duck_rows, spark_rows


@pytest.fixture
def run_root(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/tests/{uuid.uuid4().hex}"


def _history(rows):
    """All versions by the rows delivered so far, one user after another."""
    by_user, out = defaultdict(dict), set()
    for r in rows:
        if r.userId is not None and r.sequenceNum is not None:
            old = by_user[r.userId].get(r.sequenceNum)
            if old is None or old.event_id < r.event_id:
                by_user[r.userId][r.sequenceNum] = r
    for user, events in by_user.items():
        kept = []
        for s in sorted(events):
            state = None if events[s].operation == "DELETE" else (events[s].city, events[s].plan)
            if not kept or state is None or kept[-1][1] != state:
                kept.append((s, state))
        ends = [s for s, _ in kept[1:]] + [None]
        out |= {(user, *state, s, end) for (s, state), end in zip(kept, ends, strict=True) if state is not None}
    return out


def test_versions_say_which_delivery_wrote_and_corrected_them(spark, run_root, tmp_path):
    table = read_table(spark, data_dir("odd"), "user_deliveries")
    rows = table.collect()
    want, open_since, before = [], {}, set()
    for number in sorted({r.arrival_batch for r in rows}):
        now = _history([r for r in rows if r.arrival_batch <= number])
        want += [(*v, open_since.pop(v), number) for v in before - now]
        open_since |= {v: number for v in now - before}
        before = now
    want += [(*v, since, None) for v, since in open_since.items()]

    def deliver(low, high):
        part = table.where(F.col("arrival_batch").between(low, high))
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/user_deliveries.parquet")
        return streams.deliveries_recorded(spark, str(tmp_path), run_root, max_files_per_trigger=1)

    deliver(1, 5)
    assert_same_rows(spark_rows(deliver(6, 12)), want, "after a restart")


def test_micro_batch_is_read_as_often_for_many_deliveries_as_for_few(spark, run_root):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(i, i % 4 + 1, i % 3 or None, i, "DELETE" if i > 9 else None, "x", None) for i in range(12)]
    schema = "event_id long, arrival_batch long, userId long, sequenceNum long, operation string, city string, plan string"
    recorder = DeliveryRecorder(spark, run_root, users.KEY, users.SEQUENCE, users.DELIVERY, users.DELIVERY_PAYLOAD,
                                {"apply_as_deletes": users.is_delete(), "tie_breaker": users.TIE_BREAKER})
    recorder(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema), 0)
    assert read.value == 2 * len(rows)
    assert spark.read.parquet(f"{run_root}/quarantine").count() == 4
    known = recorder.history().where("replaced_in IS NULL")
    assert_same_rows(spark_rows(known), [(1, "x", None, 1, 10, 3, None), (2, "x", None, 2, 11, 4, None)])


def test_the_tables_own_feed_builds_its_history(spark, run_root):
    folder = data_dir("odd")
    master, updates = read_table(spark, folder, "emp_master"), read_table(spark, folder, "emp_updates")
    streams.employee_history_from_table(spark, master, updates.where("batch_id <= 2"), run_root, after_each_commit=True)
    got = streams.employee_history_from_table(spark, master, updates, run_root)
    feed = spark.read.option("recursiveFileLookup", "true").parquet(f"{run_root}/feed")
    assert feed.where("_commit_version = 0 and _change_type = 'insert'").count() == master.count()
    con = duck(folder)
    parts = ["SELECT *, 0 AS v FROM s0"]
    columns = ["name", "age", "dept", "email", "sys_edit_dt"]
    for i in range(1, 6):
        same = " AND ".join(f"p.{c} IS NOT DISTINCT FROM a.{c}" for c in columns)
        parts.append(f"SELECT a.*, {i} FROM s{i} a WHERE NOT EXISTS (SELECT 1 FROM s{i - 1} p WHERE p.id = a.id AND {same})")
    events = ("WITH " + ",".join(employees.master_chain_sql([1, 2, 3, 4, 5]))
              + f" SELECT *, false AS is_delete FROM ({' UNION ALL '.join(parts)}) WHERE sys_edit_dt IS NOT NULL")
    # The key of a version follows from its edit time, so an event opens a version unless all else is equal, too.
    sql = versions_sql(events, "id", ["sys_edit_dt", "v"], ["name", "age", "dept", "email", "sys_edit_dt"])
    expected = duck_rows(con, f"SELECT id, name, age, dept, email, __START_AT, __END_AT FROM ({sql})")
    assert_same_rows(spark_rows(got, ["id", "name", "age", "dept", "email", "__START_AT", "__END_AT"]), expected)
