"""Users' latest state, its change feed, and erasure, against plain versions."""

import uuid

import pytest
from pyspark.sql import functions as F

from dimhistory.plans import streams, users
from dimhistory.sources.tables import read_table
from support import assert_same_rows, data_dir, spark_rows


@pytest.fixture
def run_root(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/tests/{uuid.uuid4().hex}"


def _states(rows):
    """Latest state by user after each delivery."""
    last, out = {}, {}
    for number in sorted({r.arrival_batch for r in rows}):
        for r in rows:
            if r.arrival_batch == number and r.userId is not None and r.sequenceNum is not None:
                old = last.get(r.userId)
                if old is None or (old.sequenceNum, old.event_id) < (r.sequenceNum, r.event_id):
                    last[r.userId] = r
        out[number] = {u: (r.city, r.plan) for u, r in last.items() if r.operation != "DELETE"}
    return out


def test_feed_says_what_each_delivery_changed(spark, run_root, tmp_path):
    table = read_table(spark, data_dir("odd"), "user_deliveries")
    states, want, before = _states(table.collect()), [], {}
    for number, now in states.items():
        for user in before.keys() | now.keys():
            old, new = before.get(user), now.get(user)
            if old is None or new is None:
                want.append((user, *(new or old), "insert" if new else "delete", number))
            elif old != new:
                want += [(user, *old, "update_preimage", number), (user, *new, "update_postimage", number)]
        before = now

    def deliver(low, high):
        part = table.where(F.col("arrival_batch").between(low, high))
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/user_deliveries.parquet")
        return streams.user_state_kept(spark, str(tmp_path), run_root, "user_deliveries", users.DELIVERY_PAYLOAD, users.DELIVERY)

    deliver(1, 5)
    keeper = deliver(6, 12)
    assert_same_rows(spark_rows(keeper.feed()), want, "after a restart")
    assert_same_rows(spark_rows(keeper.state()), [(u, *v) for u, v in before.items()], "state")


def test_small_delivery_rewrites_only_the_partition_of_its_user(spark, run_root):
    schema = "event_id long, userId long, sequenceNum long, operation string, city string, plan string, arrival_batch long"
    keeper = streams.StateKeeper(spark, run_root, users.KEY, users.SEQUENCE, ["city", "plan"], users.TIE_BREAKER, users.is_delete(), users.DELIVERY)
    keeper(spark.createDataFrame([(i, i, 5, "INSERT", "x", None, 1) for i in range(500)], schema), 0)
    files = set(keeper.table.read().inputFiles())
    late, newer = (9001, 7, 4, "DELETE", None, None, 2), (9002, 7, 6, "UPDATE", "y", None, 3)
    for number, row in enumerate([late, newer, newer], start=1):
        keeper(spark.createDataFrame([row], schema), min(number, 2))
    assert len(files - set(keeper.table.read().inputFiles())) == 1
    assert_same_rows(spark_rows(keeper.feed().where("_commit_version > 1")),
                     [(7, "x", None, "update_preimage", 3), (7, "y", None, "update_postimage", 3)])


def test_empty_stream_gives_empty_state_and_feed(spark, run_root):
    events = read_table(spark, data_dir("odd"), "user_deliveries").limit(0)
    keeper = streams.StateKeeper(spark, run_root, users.KEY, users.SEQUENCE, ["city", "plan"], users.TIE_BREAKER, users.is_delete(), users.DELIVERY)
    keeper(events, 0)
    assert keeper.state().count() == keeper.feed().count() == 0


def test_erasure_keeps_everybody_elses_data(spark, run_root):
    events = read_table(spark, data_dir("odd"), "user_cdc").select(*users.CDC_COLUMNS)
    tables = users.erase_deleted_users(spark, events, run_root)
    clean = tables["events"].read()
    gone = {r.userId for r in users.last_deletes(events).collect()}
    assert gone and gone == {r.userId for r in users.last_deletes(clean).collect()}
    assert_same_rows(spark_rows(users.current_state(clean)), spark_rows(users.current_state(events)), "state")
    for name, whole in {"history": users.history(events), "quarantine": users.quarantine(events)}.items():
        columns = whole.columns
        at = {columns.index(c) for c in users.PAYLOAD}
        user = columns.index(users.KEY)
        want = [tuple(None if i in at and r[user] in gone else v for i, v in enumerate(r)) for r in spark_rows(whole)]
        assert_same_rows(spark_rows(tables[name].read(), columns), want, name)
    again = users.erase_deleted_users(spark, clean, f"{run_root}/again")
    assert_same_rows(spark_rows(again["events"].read()), spark_rows(clean), "erased twice")


def test_erasure_shuffles_no_table_for_a_few_deleted_users(spark, run_root):
    events = spark.createDataFrame([(1, 1, 1, "INSERT", "x"), (2, 1, 2, "DELETE", "y"), (3, 2, 1, "INSERT", "x"), (4, None, 3, None, "z"), (5, 1, None, None, "w")],
                                   "event_id long, userId long, sequenceNum long, operation string, city string")
    events = events.selectExpr("*", "city AS email", "city AS plan", "city AS address", "timestamp '2024-01-01' AS ingested_at")
    tables = users.erase_deleted_users(spark, events, run_root)
    assert_same_rows(spark_rows(tables["events"].read(), ["event_id", "city"]), [(1, None), (2, None), (3, "x"), (4, "z"), (5, None)])
    gone = spark.read.parquet(*[e["path"] for e in users.VersionedTable(spark, f"{run_root}/gone").ledger()])
    plan = users.erase(tables["events"].read(), gone)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    again = users.erase_deleted_users(spark, events, run_root)
    assert all(len(t.ledger()) == 2 for t in again.values())
