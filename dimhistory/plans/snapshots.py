"""Jobs over the monthly full extracts of the HR system (``emp_snapshots``).

Key ``id``, snapshots ordered by ``snapshot_id``, payload name, age, dept and
location (compared exactly and null-safely); ``snapshot_date`` dates each
snapshot. The work is done by ``operators.snapshots``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.config import job_root
from dimhistory.operators import snapshots as ops
from dimhistory.sources.tables import AppendLog, VersionedTable, read_table

KEY = "id"
ORDER = "snapshot_id"
DATE = "snapshot_date"
PAYLOAD = ["name", "age", "dept", "location"]


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_snapshots")


def history(rows: DataFrame) -> DataFrame:
    return ops.snapshot_history(rows, [KEY], ORDER, PAYLOAD, date=DATE)


def feed(rows: DataFrame) -> DataFrame:
    return ops.snapshot_feed(rows, [KEY], ORDER, PAYLOAD, DATE)


def latest_state(rows: DataFrame) -> DataFrame:
    return ops.snapshot_state(rows, [KEY], ORDER, PAYLOAD, DATE)


def diff(rows: DataFrame, before_id: int, after_id: int) -> DataFrame:
    return ops.snapshot_diff(rows, [KEY], ORDER, PAYLOAD, DATE, before_id, after_id)


def lifecycle(rows: DataFrame) -> DataFrame:
    return ops.key_lifecycle(rows, [KEY], ORDER)


def _covered(rows: DataFrame) -> str:
    """Names the snapshots in ``rows`` (one value per snapshot, so short)."""
    return "snapshots " + ",".join(str(r[0]) for r in rows.select(ORDER).distinct().orderBy(ORDER).collect())


def employee_snapshot_history(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """History over all snapshots; a resumed run builds it anew when snapshots were added."""
    rows = snapshot_rows(spark, data_dir)
    label = _covered(rows)
    table = VersionedTable(spark, f"{job_root(spark, 'employee_snapshot_history', run_id)}/history")
    if label != (table.ledger() or [{"label": None}])[-1]["label"]:
        table.write(history(rows), label)
    return table.read()


def employee_snapshot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_state(snapshot_rows(spark, data_dir))


def employee_snapshot_change_feed(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Append the feed to a change-feed table, one idempotent commit per snapshot.

    A resumed run appends the changes of snapshots that have no commit yet.
    """
    rows = snapshot_rows(spark, data_dir)
    log = AppendLog(spark, f"{job_root(spark, 'employee_snapshot_change_feed', run_id)}/feed")
    ids = [r[0] for r in rows.select(ORDER).distinct().orderBy(ORDER).collect()]
    if not ids:
        return feed(rows)
    staged = VersionedTable(spark, f"{log.root}/_staged")
    if _covered(rows) not in staged.labels():
        staged.write(feed(rows), _covered(rows))
    written = staged.read()
    for s in ids:
        log.append(written.where(F.col("_commit_version") == F.lit(s)), f"snapshot-{s}")
    return log.read()


def change_feed_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff(snapshot_rows(spark, data_dir), 101, 108)


def snapshot_key_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle(snapshot_rows(spark, data_dir))


# The same results in SQL (DuckDB dialect), used to check the jobs above.

SNAPSHOT_SCAN_SQL = """
snap AS (SELECT DISTINCT snapshot_id, id, name, age, dept, location FROM emp_snapshots WHERE id IS NOT NULL),
list AS (SELECT snapshot_id, min(snapshot_date) AS d,
                lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev_s,
                lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_s,
                lead(min(snapshot_date)) OVER (ORDER BY snapshot_id) AS next_d
         FROM emp_snapshots GROUP BY snapshot_id),
x AS (SELECT s.*, l.d, l.prev_s, l.next_s, l.next_d,
             lag(s.snapshot_id) OVER w AS pp, lead(s.snapshot_id) OVER w AS np,
             lag(name) OVER w AS p_name, lag(age) OVER w AS p_age, lag(dept) OVER w AS p_dept,
             lag(location) OVER w AS p_location
      FROM snap s JOIN list l USING (snapshot_id)
      WINDOW w AS (PARTITION BY id ORDER BY s.snapshot_id)),
y AS (SELECT *, coalesce(pp = prev_s, false) AS continued,
             coalesce(pp = prev_s AND name IS NOT DISTINCT FROM p_name AND age IS NOT DISTINCT FROM p_age
                      AND dept IS NOT DISTINCT FROM p_dept AND location IS NOT DISTINCT FROM p_location, false)
               AS same_as_prev
      FROM x)
"""

SNAPSHOT_HISTORY_SQL = f"""
WITH {SNAPSHOT_SCAN_SQL},
runs AS (SELECT *, sum(CASE WHEN same_as_prev THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY snapshot_id) AS run
         FROM y)
SELECT id, min(name) AS name, min(age) AS age, min(dept) AS dept, min(location) AS location,
       min(snapshot_id) AS __START_AT, first(next_s ORDER BY snapshot_id DESC) AS __END_AT
FROM runs GROUP BY id, run
"""

SNAPSHOT_STATE_SQL = """
SELECT DISTINCT id, name, age, dept, location FROM emp_snapshots
WHERE id IS NOT NULL AND snapshot_id = (SELECT max(snapshot_id) FROM emp_snapshots)
"""

SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH {SNAPSHOT_SCAN_SQL}
SELECT id, name, age, dept, location, 'insert' AS _change_type, snapshot_id AS _commit_version,
       d::TIMESTAMPTZ AS _commit_timestamp FROM y WHERE NOT continued
UNION ALL SELECT id, p_name, p_age, p_dept, p_location, 'update_preimage', snapshot_id, d::TIMESTAMPTZ
FROM y WHERE continued AND NOT same_as_prev
UNION ALL SELECT id, name, age, dept, location, 'update_postimage', snapshot_id, d::TIMESTAMPTZ
FROM y WHERE continued AND NOT same_as_prev
UNION ALL SELECT id, name, age, dept, location, 'delete', next_s, next_d::TIMESTAMPTZ
FROM y WHERE next_s IS NOT NULL AND (np IS NULL OR np <> next_s)
"""

CHANGE_FEED_BETWEEN_SQL = """
WITH b AS (SELECT DISTINCT id, name, age, dept, location FROM emp_snapshots WHERE snapshot_id = 101 AND id IS NOT NULL),
a AS (SELECT DISTINCT id, name, age, dept, location FROM emp_snapshots WHERE snapshot_id = 108 AND id IS NOT NULL),
t AS (SELECT min(snapshot_date)::TIMESTAMPTZ AS ts FROM emp_snapshots WHERE snapshot_id = 108),
j AS (SELECT b.id AS bid, a.id AS aid, b.name AS bn, b.age AS ba, b.dept AS bd, b.location AS bl,
             a.name AS an, a.age AS aa, a.dept AS ad, a.location AS al
      FROM b FULL OUTER JOIN a ON b.id = a.id)
SELECT aid, an, aa, ad, al, 'insert', 108::BIGINT, (SELECT ts FROM t) FROM j WHERE bid IS NULL
UNION ALL SELECT bid, bn, ba, bd, bl, 'delete', 108, (SELECT ts FROM t) FROM j WHERE aid IS NULL
UNION ALL SELECT bid, bn, ba, bd, bl, 'update_preimage', 108, (SELECT ts FROM t) FROM j
  WHERE aid IS NOT NULL AND bid IS NOT NULL AND (bn IS DISTINCT FROM an OR ba IS DISTINCT FROM aa
        OR bd IS DISTINCT FROM ad OR bl IS DISTINCT FROM al)
UNION ALL SELECT aid, an, aa, ad, al, 'update_postimage', 108, (SELECT ts FROM t) FROM j
  WHERE aid IS NOT NULL AND bid IS NOT NULL AND (bn IS DISTINCT FROM an OR ba IS DISTINCT FROM aa
        OR bd IS DISTINCT FROM ad OR bl IS DISTINCT FROM al)
"""

SNAPSHOT_KEY_LIFECYCLE_SQL = """
WITH pos AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS p
             FROM (SELECT DISTINCT snapshot_id FROM emp_snapshots)),
pr AS (SELECT DISTINCT id, snapshot_id FROM emp_snapshots WHERE id IS NOT NULL)
SELECT id, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot, count(*) AS present_count,
       max(p) - min(p) + 1 - count(*) AS gaps,
       max(snapshot_id) = (SELECT max(snapshot_id) FROM emp_snapshots) AS active
FROM pr JOIN pos USING (snapshot_id) GROUP BY id
"""
