"""Streaming jobs: raw ingest, streamed history and state, and derived tables.

Every job reads its input table incrementally with a checkpoint, drains
what is available (``availableNow``) and returns the table it maintains.
Calling a job again with the same ``run_id`` resumes from its checkpoint
and commits, adding only what arrived since.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.config import job_root
from dimhistory.functions.hashing import version_key
from dimhistory.operators.diff import change_feed
from dimhistory.plans import batches, employees, feeds, users
from dimhistory.sources.tables import AppendLog, VersionedTable, path_exists, publish_folder, read_table
from dimhistory.streaming.apply import (append_stream, read_table_stream, run_to_end,
                                        stream_apply_changes, streaming_view)
from dimhistory.streaming.deliveries import DeliveryRecorder
from dimhistory.streaming.state import StateKeeper

SURROGATE_TABLE = "employee_dim_surrogate_table"


def ingest_user_changes(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Append every delivered CDC row, copies included, to a raw table exactly once."""
    stream = read_table_stream(spark, data_dir, "user_cdc").select(*users.CDC_COLUMNS)
    run_to_end(append_stream(stream, f"{root}/raw", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/raw")


def user_changes_applied(spark: SparkSession, data_dir: str, root: str, scd_type: int,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_table_stream(spark, data_dir, "user_cdc", max_files_per_trigger).select(*users.CDC_COLUMNS)
    query, applier = stream_apply_changes(
        stream, root, users.KEY, users.SEQUENCE, payload=users.PAYLOAD,
        apply_as_deletes=users.is_delete(), tie_breaker=users.TIE_BREAKER, scd_type=scd_type)
    run_to_end(query)
    return applier.target.rows()


def deliveries_recorded(spark: SparkSession, data_dir: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """User history from numbered deliveries, with the delivery that wrote and corrected each version."""
    recorder = DeliveryRecorder(spark, root, users.KEY, users.SEQUENCE, users.DELIVERY, users.DELIVERY_PAYLOAD,
                                {"apply_as_deletes": users.is_delete(), "tie_breaker": users.TIE_BREAKER})
    run_to_end(read_table_stream(spark, data_dir, "user_deliveries", max_files_per_trigger).writeStream
               .foreachBatch(recorder).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return recorder.history()


def user_state_kept(spark: SparkSession, data_dir: str, root: str, table: str = "user_cdc", payload: list[str] = users.PAYLOAD,
                    delivery: str | None = None, max_files_per_trigger: int | None = None) -> StateKeeper:
    """Latest state of each user from a stream of events; with ``delivery``, also the feed of its changes."""
    keeper = StateKeeper(spark, root, users.KEY, users.SEQUENCE, payload, users.TIE_BREAKER, users.is_delete(), delivery)
    run_to_end(read_table_stream(spark, data_dir, table, max_files_per_trigger).writeStream.foreachBatch(keeper)
               .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return keeper


def with_second_key(target: DataFrame) -> DataFrame:
    """The feed-built dimension plus ``surrogate_id2`` from id and version start."""
    return target.withColumn("surrogate_id2", version_key("id", "__START_AT"))


def employee_feed_applied(spark: SparkSession, data_dir: str, root: str,
                          max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(dimension keyed by id, sequenced by edit time then commit; derived table)."""
    stream = read_table_stream(spark, data_dir, "emp_changes", max_files_per_trigger)
    query, applier = stream_apply_changes(
        stream, root, [feeds.KEY], feeds.EDIT_SEQUENCE, payload=[*feeds.PAYLOAD, feeds.SURROGATE],
        prepare=lambda batch: feeds.with_version_key(batch.select(*feeds.FEED_COLUMNS)),
        derived={SURROGATE_TABLE: with_second_key})
    run_to_end(query)
    return applier.target.rows(), applier.derived_tables[SURROGATE_TABLE].rows()


def record_employee_commits(spark: SparkSession, master: DataFrame, updates: DataFrame, root: str) -> Iterator[int]:
    """Fill the employee table, apply the update batches, and append each commit's changes to a stored feed.

    Yields the number of every commit that is in the feed: 0 for the first rows,
    then one per batch. A commit's rows enter the feed folder in one rename, so a
    stream that follows the folder sees all of them or none, and a restart writes
    no commit twice.
    """
    table = VersionedTable(spark, f"{root}/employees")
    quarantine = AppendLog(spark, f"{root}/quarantine")
    for number, batch_id in enumerate([None, *batches.batch_ids(updates)]):
        before = table.read() if number and len(table.ledger()) == number else None
        if len(table.ledger()) <= number:
            after = master.select(*employees.MASTER_COLUMNS)
            if batch_id is not None:
                after, rejected = employees.apply_master_batch(before, batches.batch_rows(updates, batch_id))
                quarantine.append(rejected, f"commit-{number}")
            table.write(after, f"commit-{number}")
        commit = f"{root}/feed/commit-{number}"
        if not path_exists(spark, commit):
            after = spark.read.parquet(table.ledger()[number]["path"])
            before = spark.read.parquet(table.ledger()[number - 1]["path"]) if number else after.limit(0)
            time = (batches.as_of(batches.batch_rows(updates, batch_id))[1] if batch_id is not None
                    else after.agg(F.max("sys_edit_dt")).first()[0])
            staged = f"{root}/feed_staged/{uuid.uuid4().hex}"
            change_feed(before, after, ["id"], employees.MASTER_COLUMNS[1:], number, F.lit(time)).write.parquet(staged)
            publish_folder(spark, staged, commit)
        yield number


def employee_history_from_table(spark: SparkSession, master: DataFrame, updates: DataFrame, root: str,
                                after_each_commit: bool = False) -> DataFrame:
    """Type 2 history of the employee table, streamed from the feed its own commits write."""
    def follow() -> DataFrame:
        schema = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/feed").schema
        feed = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/feed")
        query, applier = stream_apply_changes(feed, f"{root}/dimension", [feeds.KEY], feeds.EDIT_SEQUENCE,
                                              payload=[*feeds.PAYLOAD, "email", feeds.SURROGATE], prepare=feeds.with_version_key)
        run_to_end(query)
        return applier.target.rows()

    for _ in record_employee_commits(spark, master, updates, root):
        if after_each_commit:
            follow()
    return follow()


FEED_VIEW = "employee_feed_with_version_key"


def materialize_feed(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Store the feed, read as a stream through a named view that adds the version key."""
    streaming_view(read_table_stream(spark, data_dir, "emp_changes").select(*feeds.FEED_COLUMNS),
                   FEED_VIEW, feeds.with_version_key)
    run_to_end(append_stream(spark.table(FEED_VIEW), f"{root}/feed", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/feed")


# Queries over a data folder.

def user_cdc_raw_ingest(spark, data_dir, run_id=None):
    return ingest_user_changes(spark, data_dir, job_root(spark, "user_cdc_raw_ingest", run_id))


def user_history_stream_scd2(spark, data_dir, run_id=None):
    return user_changes_applied(spark, data_dir, job_root(spark, "user_history_stream_scd2", run_id), 2)


def stream_out_of_order_batches(spark, data_dir, run_id=None):
    return deliveries_recorded(spark, data_dir, job_root(spark, "stream_out_of_order_batches", run_id))


def employee_table_history_stream(spark, data_dir, run_id=None):
    return employee_history_from_table(spark, read_table(spark, data_dir, "emp_master"), read_table(spark, data_dir, "emp_updates"),
                                       job_root(spark, "employee_table_history_stream", run_id))


def user_state_stream_scd1(spark, data_dir, run_id=None):
    return user_state_kept(spark, data_dir, job_root(spark, "user_state_stream_scd1", run_id)).state()


def user_state_feed_stream(spark, data_dir, run_id=None):
    """What each delivery changed in the latest state of the users."""
    return user_state_kept(spark, data_dir, job_root(spark, "user_state_feed_stream", run_id), "user_deliveries",
                           users.DELIVERY_PAYLOAD, users.DELIVERY).feed()


def employee_feed_dim_stream(spark, data_dir, run_id=None):
    target, _ = employee_feed_applied(spark, data_dir, job_root(spark, "employee_feed_dim_stream", run_id))
    return target.select("id", "name", "age", "dept", "surrogate_id1", "__START_AT", "__END_AT")


def employee_dim_surrogate_table(spark, data_dir, run_id=None):
    _, derived = employee_feed_applied(spark, data_dir, job_root(spark, "employee_dim_surrogate_table", run_id))
    return derived.select("id", "name", "age", "dept", "surrogate_id1", "__START_AT", "__END_AT",
                          "surrogate_id2")


def employee_feed_materialized(spark, data_dir, run_id=None):
    return materialize_feed(spark, data_dir, job_root(spark, "employee_feed_materialized", run_id))
