"""Activity history of users from the shared ``events`` table.

Which activity state (the type of the user's latest event) was each user in,
and from when to when? Each event is a change of the user's state, keyed by
``user_id`` and sequenced by ``ts``; consecutive events of the same type
extend one version. Events without a user or a time are set aside, and of
distinct events at the same user and time the largest ``event_id`` counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.dates import day_column
from dimhistory.config import job_root
from dimhistory.functions.hashing import version_key
from dimhistory.operators import changes
from dimhistory.sources.tables import read_table
from dimhistory.streaming.apply import (append_stream, read_table_stream, run_to_end, stream_apply_changes,
                                        streaming_view)


def activity_versions(events: DataFrame) -> DataFrame:
    return changes.apply_changes(events.select("event_id", "user_id", "ts", "event_type"), "user_id", "ts",
                                 payload=["event_type"], tie_breaker="event_id")


def activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_versions(read_table(spark, data_dir, "events"))


# The same result in SQL (DuckDB dialect), used to check the job above.
ACTIVITY_HISTORY_SQL = changes.versions_sql("""
SELECT user_id, ts, event_type, false AS is_delete
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC) AS rn
      FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
WHERE rn = 1
""", "user_id", ["ts"], ["event_type"])


def is_error():
    """Activity jobs that treat an error event as the end of the user's state."""
    return F.col("event_type") == F.lit("error")


def activity_versions_with_deletes(events: DataFrame) -> DataFrame:
    """Versions where an 'error' event closes the user's state until the next event."""
    return changes.apply_changes(events.select("event_id", "user_id", "ts", "event_type"), "user_id", "ts",
                                 payload=["event_type"], tie_breaker="event_id", apply_as_deletes=is_error())


def activity_state(events: DataFrame) -> DataFrame:
    """Type 1: each user's latest activity type, unless the latest event is an error."""
    return changes.apply_changes(events.select("event_id", "user_id", "ts", "event_type"), "user_id", "ts",
                                 payload=["event_type"], tie_breaker="event_id", apply_as_deletes=is_error(),
                                 scd_type=1)


def with_version_key(versions: DataFrame) -> DataFrame:
    """Downstream copy of the activity history with a key from user and version start."""
    return versions.withColumn("version_key", version_key("user_id", "__START_AT"))


def activity_stream_applied(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """(activity history kept by a stream, its derived copy with version keys)."""
    stream = read_table_stream(spark, data_dir, "events").select("event_id", "user_id", "ts", "event_type")
    query, applier = stream_apply_changes(stream, root, "user_id", "ts", payload=["event_type"],
                                          tie_breaker="event_id", derived={"keyed": with_version_key})
    run_to_end(query)
    return applier.target.rows(), applier.derived_tables["keyed"].rows()


def activity_history_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_versions_with_deletes(read_table(spark, data_dir, "events"))


def activity_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_state(read_table(spark, data_dir, "events"))


def activity_history_stream(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    target, _ = activity_stream_applied(spark, data_dir, job_root(spark, "activity_history_stream", run_id))
    return target


def activity_history_keyed(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    _, derived = activity_stream_applied(spark, data_dir, job_root(spark, "activity_history_keyed", run_id))
    return derived


def events_raw_stream(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The events table read incrementally and appended exactly once to a raw table."""
    root = job_root(spark, "events_raw_stream", run_id)
    run_to_end(append_stream(read_table_stream(spark, data_dir, "events"), f"{root}/raw", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/raw")


def events_enriched_stream(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Events named as a streaming view that adds the event day, stored as a table."""
    root = job_root(spark, "events_enriched_stream", run_id)
    streaming_view(read_table_stream(spark, data_dir, "events"), "events_enriched",
                   lambda s: s.withColumn("day", day_column(s, "ts")))
    run_to_end(append_stream(spark.table("events_enriched"), f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def events_enriched_table(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The streaming view of events with their day, stored as a table that the catalog knows by name."""
    root = job_root(spark, "events_enriched_table", run_id)
    view = "events_enriched"
    streaming_view(read_table_stream(spark, data_dir, "events"), view, lambda s: s.withColumn("day", day_column(s, "ts")))
    table = f"`{view}_{root.rsplit('/', 1)[1]}`"
    run_to_end(spark.table(view).writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint")
               .option("path", f"{root}/table").trigger(availableNow=True).toTable(table))
    spark.catalog.refreshTable(table)
    return spark.table(table)


ACTIVITY_EVENTS_WITH_DELETES_SQL = """
SELECT user_id, ts, event_type, coalesce(event_type = 'error', false) AS is_delete
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC) AS rn
      FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
WHERE rn = 1
"""

ACTIVITY_HISTORY_WITH_DELETES_SQL = changes.versions_sql(ACTIVITY_EVENTS_WITH_DELETES_SQL, "user_id", ["ts"],
                                                         ["event_type"])

ACTIVITY_CURRENT_STATE_SQL = f"""
SELECT user_id, event_type FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC) AS r FROM ({ACTIVITY_EVENTS_WITH_DELETES_SQL}))
WHERE r = 1 AND NOT is_delete
"""

EVENTS_RAW_SQL = "SELECT * FROM events"

EVENTS_ENRICHED_SQL = "SELECT *, CAST(ts AS DATE) AS day FROM events"
