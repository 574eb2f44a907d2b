"""Jobs over the user-account change stream (``user_cdc``).

Event rules shared by these jobs: rows with a NULL ``userId`` or
``sequenceNum`` are set aside; rows with equal ``event_id`` are
redeliveries of one event; of distinct events sharing user and sequence the
largest ``event_id`` wins; a delete is ``operation = 'DELETE'`` exactly
(``'delete'`` and NULL are upserts); the payload is city, email, plan and
address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.config import job_root
from dimhistory.functions.dates import utc_date
from dimhistory.operators import changes
from dimhistory.operators.dominance import count_overtaking
from dimhistory.sources.tables import VersionedTable, read_table

KEY = "userId"
SEQUENCE = "sequenceNum"
TIE_BREAKER = "event_id"
PAYLOAD = ["city", "email", "plan", "address"]
CDC_COLUMNS = ["event_id", "userId", "sequenceNum", "operation", "city", "email",
               "plan", "address", "ingested_at"]
DELETE_CODE = "DELETE"
DELIVERY, DELIVERY_PAYLOAD = "arrival_batch", ["city", "plan"]


def is_delete():
    """A delete is the operation code 'DELETE' exactly."""
    return F.col("operation") == F.lit(DELETE_CODE)


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_cdc")


def dedup_events(events: DataFrame) -> DataFrame:
    """Each delivered event once; copies of an event_id are identical rows."""
    return events.dropDuplicates(["event_id"])


def quarantine(events: DataFrame) -> DataFrame:
    """Events that cannot be applied (NULL key or sequence), once per event_id."""
    # Copies of an event are identical, so filtering first lets the scan skip valid rows.
    return dedup_events(changes.invalid_events(events, KEY, SEQUENCE)).select(*CDC_COLUMNS, "reason")


def history(events: DataFrame) -> DataFrame:
    """Type 2 history: one row per version with ``__START_AT``/``__END_AT`` sequences."""
    return changes.apply_changes(events.select(*CDC_COLUMNS), KEY, SEQUENCE, payload=PAYLOAD,
                                 apply_as_deletes=is_delete(), tie_breaker=TIE_BREAKER)


def current_state(events: DataFrame) -> DataFrame:
    """Type 1 state: each user's last event, unless that event is a delete."""
    return changes.apply_changes(events.select(*CDC_COLUMNS), KEY, SEQUENCE, payload=PAYLOAD,
                                 apply_as_deletes=is_delete(), tie_breaker=TIE_BREAKER, scd_type=1)


def state_at_sequence(events: DataFrame, at: int) -> DataFrame:
    """Each user's version valid at sequence ``at`` (half-open intervals)."""
    versions = history(events)
    valid = (F.col(changes.START_AT) <= F.lit(at)) & (
        F.col(changes.END_AT).isNull() | (F.lit(at) < F.col(changes.END_AT)))
    return versions.where(valid).select(KEY, *PAYLOAD, changes.START_AT)


def last_deletes(events: DataFrame) -> DataFrame:
    """Users whose last event is a delete, and its sequence."""
    valid = changes.valid_events(events.select(*CDC_COLUMNS), KEY, SEQUENCE)
    last = (valid.groupBy(KEY)
            .agg(F.max_by(F.struct(SEQUENCE, TIE_BREAKER, is_delete().alias("d")),
                          F.struct(SEQUENCE, TIE_BREAKER)).alias("last")))
    return last.where(F.coalesce(F.col("last.d"), F.lit(False))).select(
        KEY, F.col(f"last.{SEQUENCE}").alias("deleted_at"))


def deleted(events: DataFrame) -> DataFrame:
    """Users whose last event is a delete, with the start of their last version."""
    gone = last_deletes(events)
    starts = history(events).groupBy(KEY).agg(F.max(changes.START_AT).alias("last_start"))
    return gone.join(starts, KEY, "left").select(KEY, "deleted_at", "last_start")


def key_conflicts(events: DataFrame) -> DataFrame:
    """Distinct events sharing user and sequence; the largest event_id wins."""
    valid = changes.valid_events(dedup_events(events), KEY, SEQUENCE)
    groups = (valid.groupBy(KEY, SEQUENCE)
              .agg(F.count(F.lit(1)).alias("n"), F.max(TIE_BREAKER).alias("winner"))
              .where(F.col("n") >= 2))
    return (valid.join(groups, [KEY, SEQUENCE])
            .select("event_id", KEY, SEQUENCE, "operation", "city",
                    (F.col("event_id") == F.col("winner")).alias("wins")))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Events that arrived after a later change of the same user had arrived.

    ``overtaken_by`` counts the user's events with a larger sequence and a
    strictly earlier arrival; heavy users are split so no task holds one whole.
    """
    valid = changes.valid_events(dedup_events(events.select("event_id", KEY, SEQUENCE, "ingested_at")),
                                 KEY, SEQUENCE)
    raw = changes.valid_events(events, KEY, SEQUENCE)
    return count_overtaking(valid, [KEY], "ingested_at", SEQUENCE, "event_id", sample_from=raw)


def erase(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` without the personal data of the users in ``gone``; no row and no other column changes."""
    marked = rows.join(gone.select(KEY, F.lit(True).alias("__gone")), KEY, "left")
    return marked.select(*[F.when(F.col("__gone").isNull(), F.col(c)).alias(c) if c in PAYLOAD else F.col(c)
                           for c in rows.columns])


def erase_deleted_users(spark: SparkSession, events: DataFrame, root: str) -> dict[str, VersionedTable]:
    """Erase deleted users from the stored events, their history and the events set aside.

    A table keeps its old version until the new one is complete, and a run that
    was stopped goes on with the tables not yet cleaned. Old versions still hold
    the data: delete their folders once no reader needs them. The ids of the
    deleted users are kept in a table of their own.
    """
    tables = {name: VersionedTable(spark, f"{root}/{name}") for name in ("events", "history", "quarantine")}
    stored = {"events": lambda: events, "history": lambda: history(events), "quarantine": lambda: quarantine(events)}
    for name, table in tables.items():
        if not table.exists():
            table.write(stored[name](), "stored")
    # Spark knows the size of a stored table, so while these ids are few it shuffles none of the tables to be cleaned.
    gone = VersionedTable(spark, f"{root}/gone")
    if not gone.exists():
        gone.write(last_deletes(tables["events"].read()).select(KEY))
    for table in tables.values():
        if "erased" not in table.labels():
            table.write(erase(table.read(), gone.read()), "erased")
    return tables


def daily_volume(events: DataFrame) -> DataFrame:
    """Events and distinct users per arrival day (UTC) and operation code."""
    day = utc_date("ingested_at")
    return (dedup_events(events.select("event_id", KEY, "operation", "ingested_at"))
            .groupBy(day.alias("day"), "operation")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct(KEY).alias("users")))


def daily_distinct_users_approx(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate of distinct users per arrival day, within 5% on every day.

    One sketch per day merges map-side, so a day dominated by one user or by
    redeliveries costs no more than any other. A sketch of ``2 ** sketch_bits``
    registers is off by about 0.7% on large days and counts small ones exactly.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(KEY, F.lit(sketch_bits)))
    return (events.groupBy(utc_date("ingested_at").alias("day"))
            .agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("users_estimate")))


def top_users(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with most events (ties by smaller id), ranked 1..n."""
    counts = (dedup_events(events.select("event_id", KEY)).where(F.col(KEY).isNotNull())
              .groupBy(KEY).agg(F.count(F.lit(1)).alias("events")))
    top = counts.orderBy(F.desc("events"), F.asc(KEY)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc(KEY)))
    return top.select(KEY, "events", rank.cast("int").alias("rank"))


# Queries over a data folder.

def user_cdc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine(user_events(spark, data_dir))


def user_cdc_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_events(user_events(spark, data_dir)).select(*CDC_COLUMNS)


def user_cdc_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_conflicts(user_events(spark, data_dir))


def user_cdc_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(user_events(spark, data_dir))


def user_history_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(user_events(spark, data_dir))


def user_state_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state(user_events(spark, data_dir))


def user_state_at_sequence(spark: SparkSession, data_dir: str,
                           at: int = 170_000_000_000_000) -> DataFrame:
    return state_at_sequence(user_events(spark, data_dir), at)


def deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return deleted(user_events(spark, data_dir))


def user_erasure(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """All delivered events, without the personal data of deleted users."""
    events = user_events(spark, data_dir).select(*CDC_COLUMNS)
    return erase_deleted_users(spark, events, job_root(spark, "user_erasure", run_id))["events"].read()


def cdc_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_volume(user_events(spark, data_dir))


def cdc_daily_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_distinct_users_approx(user_events(spark, data_dir))


def cdc_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users(user_events(spark, data_dir))


# The same results in SQL (DuckDB dialect), used to check the jobs above.

USER_EVENTS_SQL = """
SELECT userId, sequenceNum, city, email, plan, address, coalesce(operation = 'DELETE', false) AS is_delete
FROM (SELECT *, row_number() OVER (PARTITION BY userId, sequenceNum ORDER BY event_id DESC) AS rn
      FROM user_cdc WHERE userId IS NOT NULL AND sequenceNum IS NOT NULL)
WHERE rn = 1
"""

USER_HISTORY_SQL = changes.versions_sql(USER_EVENTS_SQL, KEY, [SEQUENCE], PAYLOAD)

USER_STATE_SQL = f"""
SELECT userId, city, email, plan, address
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY sequenceNum DESC) AS r
      FROM ({USER_EVENTS_SQL}))
WHERE r = 1 AND NOT is_delete
"""

USER_STATE_AT_SEQUENCE_SQL = f"""
SELECT userId, city, email, plan, address, __START_AT FROM ({USER_HISTORY_SQL})
WHERE __START_AT <= 170000000000000 AND (__END_AT IS NULL OR 170000000000000 < __END_AT)
"""

DELETED_USERS_SQL = f"""
WITH h AS ({USER_HISTORY_SQL}),
last AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY sequenceNum DESC) AS r
         FROM ({USER_EVENTS_SQL}))
SELECT l.userId, l.sequenceNum AS deleted_at,
       (SELECT max(h.__START_AT) FROM h WHERE h.userId = l.userId) AS last_start
FROM last l WHERE r = 1 AND is_delete
"""

USER_ERASURE_SQL = f"""
WITH gone AS (SELECT userId FROM ({DELETED_USERS_SQL}))
SELECT event_id, userId, sequenceNum, operation,
       {", ".join(f"CASE WHEN gone THEN NULL ELSE {c} END AS {c}" for c in PAYLOAD)}, ingested_at
FROM (SELECT *, coalesce(userId IN (SELECT userId FROM gone), false) AS gone FROM user_cdc)
"""

USER_CDC_QUARANTINE_SQL = """
SELECT DISTINCT *, CASE WHEN userId IS NULL THEN 'null_key' ELSE 'null_sequence' END AS reason
FROM user_cdc WHERE userId IS NULL OR sequenceNum IS NULL
"""

USER_CDC_DEDUP_SQL = "SELECT DISTINCT * FROM user_cdc"

USER_CDC_RAW_SQL = "SELECT * FROM user_cdc"

USER_KEY_CONFLICTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_cdc WHERE userId IS NOT NULL AND sequenceNum IS NOT NULL),
g AS (SELECT userId, sequenceNum, max(event_id) AS w FROM e GROUP BY ALL HAVING count(*) >= 2)
SELECT e.event_id, e.userId, e.sequenceNum, e.operation, e.city, e.event_id = g.w AS wins
FROM e JOIN g USING (userId, sequenceNum)
"""

USER_LATE_ARRIVALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_cdc WHERE userId IS NOT NULL AND sequenceNum IS NOT NULL)
SELECT a.event_id, a.userId, a.sequenceNum, a.ingested_at, count(*) AS overtaken_by
FROM e a JOIN e b ON a.userId = b.userId AND b.sequenceNum > a.sequenceNum AND b.ingested_at < a.ingested_at
GROUP BY ALL
"""

CDC_DAILY_VOLUME_SQL = """
SELECT ingested_at::date AS day, operation, count(*) AS events, count(DISTINCT userId) AS users
FROM (SELECT DISTINCT event_id, userId, operation, ingested_at FROM user_cdc)
GROUP BY ALL
"""

CDC_TOP_USERS_SQL = """
WITH c AS (SELECT userId, count(DISTINCT event_id) AS events FROM user_cdc WHERE userId IS NOT NULL GROUP BY 1)
SELECT userId, events, CAST(row_number() OVER (ORDER BY events DESC, userId) AS INTEGER) AS rank
FROM c QUALIFY rank <= 20
"""

CDC_DAILY_DISTINCT_USERS_EXACT_SQL = """
SELECT ingested_at::date AS day, count(DISTINCT userId) AS users FROM user_cdc GROUP BY 1
"""
