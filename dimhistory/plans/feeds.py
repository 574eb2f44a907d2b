"""Jobs over the employee table's change feed (``emp_changes``).

The feed has one row per changed row: the table's columns plus
``_change_type`` (insert, update_preimage, update_postimage, delete),
``_commit_version`` and ``_commit_timestamp``. Event rules used below:
``update_preimage`` rows are not events; rows equal in every column count
once; a delete is ``_change_type = 'delete'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.dates import utc_date
from dimhistory.config import job_root
from dimhistory.functions.compare import same_values
from dimhistory.functions.hashing import version_key
from dimhistory.operators import changes
from dimhistory.operators.ordered import assign_chunks, drop_chunks, with_prev
from dimhistory.sources.tables import AppendLog, VersionedTable, read_table

KEY = "id"
PAYLOAD = ["name", "age", "dept"]
FEED_COLUMNS = ["id", "name", "age", "dept", "sys_edit_dt", "_change_type", "_commit_version",
                "_commit_timestamp"]
EDIT_SEQUENCE = ["sys_edit_dt", "_commit_version"]
SURROGATE = "surrogate_id1"


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_changes")


def events(feed: DataFrame) -> DataFrame:
    """Rows that are events: everything but before-images."""
    return feed.where(F.col("_change_type") != F.lit("update_preimage"))


def with_version_key(feed: DataFrame) -> DataFrame:
    """Add ``surrogate_id1``: a hash of the typed id and edit time of the row."""
    return feed.withColumn(SURROGATE, version_key("id", "sys_edit_dt"))


def target_rows(feed: DataFrame) -> DataFrame:
    """Event rows bound for a target: metadata used to mark deletes, then dropped."""
    return (events(feed)
            .withColumn("is_delete", F.col("_change_type") == F.lit("delete"))
            .drop("sys_edit_dt", "_change_type", "_commit_version", "_commit_timestamp")
            .select(KEY, *PAYLOAD, "is_delete"))


def dim_by_commit(feed: DataFrame) -> DataFrame:
    """Type 2 dimension sequenced by commit version.

    Edit times are not payload, so stale or unchanged edit times and no-op
    edits collapse into one version; distinct events of one id in one commit
    fail the job.
    """
    return changes.apply_changes(feed.select(*FEED_COLUMNS), [KEY], ["_commit_version"],
                                 payload=PAYLOAD)


def dim_by_edit_time(feed: DataFrame) -> DataFrame:
    """Type 2 dimension sequenced by edit time, then commit version.

    The payload includes ``surrogate_id1`` (hash of id and edit time), so
    every edit with a new edit time opens a version.
    """
    keyed = with_version_key(feed.select(*FEED_COLUMNS))
    return changes.apply_changes(keyed, [KEY], EDIT_SEQUENCE, payload=[*PAYLOAD, SURROGATE])


def current_by_edit_time(feed: DataFrame) -> DataFrame:
    """Type 1: each id's last event by edit time, unless it is a delete."""
    return changes.latest_state(feed.select(*FEED_COLUMNS), [KEY], EDIT_SEQUENCE,
                                columns=[*PAYLOAD, "sys_edit_dt"])


def state_at(feed: DataFrame, version: int) -> DataFrame:
    """The source table as it stood after commit ``version``.

    Per id, the event row of the largest commit not above ``version``; ids
    whose row so taken is a delete are absent; two different rows of an id
    in that commit fail the job.
    """
    row = F.struct(*PAYLOAD, "sys_edit_dt", "_change_type")
    per_commit = (events(feed).where((F.col("_commit_version") <= F.lit(version)) & F.col(KEY).isNotNull())
                  .groupBy(KEY, "_commit_version")
                  .agg(F.min(row).alias("lo"), F.max(row).alias("hi")))
    last = per_commit.groupBy(KEY).agg(
        F.max_by(F.struct("lo", "hi"), F.col("_commit_version")).alias("pick"))
    chosen = F.when(F.col("pick.lo").eqNullSafe(F.col("pick.hi")), F.col("pick.lo")).otherwise(
        F.raise_error(F.lit("an id has two different rows in one commit")))
    return (last.select(KEY, chosen.alias("r"))
            .where(F.col("r._change_type") != F.lit("delete"))
            .select(KEY, *[F.col(f"r.{c}").alias(c) for c in [*PAYLOAD, "sys_edit_dt"]]))


def net_changes(feed: DataFrame, from_version: int, to_version: int) -> DataFrame:
    """One net change per id between the states at two commit versions."""
    cols = [*PAYLOAD, "sys_edit_dt"]
    before = state_at(feed, from_version).select(KEY, *cols, F.lit(True).alias("in_b")).alias("b")
    after = state_at(feed, to_version).select(KEY, *cols, F.lit(True).alias("in_a")).alias("a")
    j = before.join(after, F.col("b.id") == F.col("a.id"), "full_outer")
    in_b, in_a = F.col("b.in_b").isNotNull(), F.col("a.in_a").isNotNull()
    same = same_values([F.col(f"b.{c}") for c in cols], [F.col(f"a.{c}") for c in cols])
    change = (F.when(in_a & ~in_b, F.lit("insert")).when(in_b & ~in_a, F.lit("delete"))
              .when(~same, F.lit("update")))

    def side(c: str):
        return F.when(in_a, F.col(f"a.{c}")).otherwise(F.col(f"b.{c}"))

    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select(side(KEY).alias(KEY), *[side(c).alias(c) for c in cols], "change"))


def consistency_problems(feed: DataFrame) -> DataFrame:
    """Rows that break the feed's structure (per id, in commit order).

    'preimage_mismatch': a before-image unlike the row image before it;
    'no_prior_image': a before-image or delete with no live row before it;
    'missing_postimage': a before-image without an after-image in its commit.
    """
    rows = feed.select(*FEED_COLUMNS).dropDuplicates()
    rank = F.when(F.col("_change_type") == "update_preimage", F.lit(0)).otherwise(F.lit(1))
    ordered = rows.withColumn("__rank", rank)
    order = ["_commit_version", "__rank", "_change_type", "sys_edit_dt", "name", "age", "dept"]
    chunked = assign_chunks(ordered, [KEY], "_commit_version", sample_from=feed)
    prev = {"p_type": F.col("_change_type"), **{f"p_{c}": F.col(c) for c in [*PAYLOAD, "sys_edit_dt"]}}
    scanned = drop_chunks(with_prev(chunked, [KEY], order, prev))
    posts = (rows.where(F.col("_change_type") == "update_postimage")
             .select(KEY, "_commit_version").distinct().withColumn("has_post", F.lit(True)))
    kind = F.col("_change_type")
    live_prev = F.col("p_type").isin("insert", "update_postimage")
    differs = ~same_values([F.col(c) for c in [*PAYLOAD, "sys_edit_dt"]],
                           [F.col(f"p_{c}") for c in [*PAYLOAD, "sys_edit_dt"]])
    # NULL ids form one group in the scan, so they match null-safely here too.
    checked = scanned.alias("r").join(
        posts.alias("q"),
        F.col(f"r.{KEY}").eqNullSafe(F.col(f"q.{KEY}"))
        & (F.col("r._commit_version") == F.col("q._commit_version")), "left"
    ).select("r.*", "q.has_post")
    problems = F.array_compact(F.array(
        F.when((kind == "update_preimage") & live_prev & differs, F.lit("preimage_mismatch")),
        F.when(kind.isin("update_preimage", "delete")
               & (F.col("p_type").isNull() | F.col("p_type").isin("delete", "update_preimage")),
               F.lit("no_prior_image")),
        F.when((kind == "update_preimage") & F.col("has_post").isNull(), F.lit("missing_postimage")),
    ))
    return (checked.select(KEY, "_commit_version", "_change_type", F.explode(problems).alias("problem")))


# Queries over a data folder.

def except_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_rows(feed_rows(spark, data_dir))


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feed_rows(spark, data_dir)
    return f.select(F.col("id").cast("bigint").alias("id"), F.col("name").cast("string").alias("name"),
                    F.col("age").cast("bigint").alias("age"), utc_date("sys_edit_dt").alias("valid_from"),
                    F.col("_commit_version").cast("bigint").alias("_commit_version"))


def hash_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_version_key(feed_rows(spark, data_dir)).select(
        "id", "sys_edit_dt", "_change_type", "_commit_version", SURROGATE)


def employee_feed_dim_by_commit(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    feed = feed_rows(spark, data_dir)
    root = job_root(spark, "employee_feed_dim_by_commit", run_id)
    AppendLog(spark, f"{root}/quarantine").append(
        events(feed).where(F.col(KEY).isNull()).withColumn("reason", F.lit("null_key")), "feed")
    table = VersionedTable(spark, f"{root}/dimension")
    table.write(dim_by_commit(feed), "feed")
    return table.read()


def employee_feed_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_by_edit_time(feed_rows(spark, data_dir))


def source_state_at_version(spark: SparkSession, data_dir: str, version: int = 200) -> DataFrame:
    return state_at(feed_rows(spark, data_dir), version)


def feed_net_changes(spark: SparkSession, data_dir: str, from_version: int = 100,
                     to_version: int = 300) -> DataFrame:
    return net_changes(feed_rows(spark, data_dir), from_version, to_version)


def feed_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency_problems(feed_rows(spark, data_dir))


# The same results in SQL (DuckDB dialect), used to check the jobs above.

EXCEPT_COLUMNS_SQL = """
SELECT id, name, age, dept, _change_type = 'delete' AS is_delete FROM emp_changes
WHERE _change_type <> 'update_preimage'
"""

CAST_TO_SCHEMA_SQL = """
SELECT id::BIGINT, name, age::BIGINT, sys_edit_dt::DATE AS valid_from, _commit_version::BIGINT FROM emp_changes
"""

FEED_DIM_BY_COMMIT_SQL = changes.versions_sql("""
SELECT DISTINCT id, _commit_version, name, age, dept, _change_type = 'delete' AS is_delete
FROM emp_changes WHERE _change_type <> 'update_preimage' AND id IS NOT NULL
""", "id", ["_commit_version"], ["name", "age", "dept"])

# The edit-time dimension without its hash column: the version key follows
# the edit time, so comparing the edit time stands in for comparing the key.
FEED_DIM_BY_EDIT_TIME_WITHOUT_KEY_SQL = changes.versions_sql("""
SELECT DISTINCT id, sys_edit_dt, _commit_version, name, age, dept, sys_edit_dt AS edit_time,
       _change_type = 'delete' AS is_delete
FROM emp_changes WHERE _change_type <> 'update_preimage' AND id IS NOT NULL AND sys_edit_dt IS NOT NULL
""", "id", ["sys_edit_dt", "_commit_version"], ["name", "age", "dept", "edit_time"])

FEED_CURRENT_SQL = """
SELECT id, name, age, dept, sys_edit_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY sys_edit_dt DESC, _commit_version DESC) AS r
  FROM (SELECT DISTINCT * FROM emp_changes
        WHERE _change_type <> 'update_preimage' AND id IS NOT NULL AND sys_edit_dt IS NOT NULL))
WHERE r = 1 AND _change_type <> 'delete'
"""


def state_at_sql(version: int) -> str:
    return f"""
SELECT id, name, age, dept, sys_edit_dt FROM (
  SELECT *, rank() OVER (PARTITION BY id ORDER BY _commit_version DESC) AS r
  FROM (SELECT DISTINCT id, name, age, dept, sys_edit_dt, _change_type, _commit_version FROM emp_changes
        WHERE _change_type <> 'update_preimage' AND id IS NOT NULL AND _commit_version <= {version}))
WHERE r = 1 AND _change_type <> 'delete'
"""


SOURCE_STATE_AT_VERSION_SQL = state_at_sql(200)

FEED_NET_CHANGES_SQL = f"""
WITH b AS ({state_at_sql(100)}), a AS ({state_at_sql(300)})
SELECT a.*, 'insert' AS change FROM a WHERE id NOT IN (SELECT id FROM b)
UNION ALL SELECT b.*, 'delete' FROM b WHERE id NOT IN (SELECT id FROM a)
UNION ALL SELECT a.*, 'update' FROM a JOIN b USING (id)
WHERE a.name IS DISTINCT FROM b.name OR a.age IS DISTINCT FROM b.age OR a.dept IS DISTINCT FROM b.dept
   OR a.sys_edit_dt IS DISTINCT FROM b.sys_edit_dt
"""

FEED_CONSISTENCY_CHECK_SQL = """
WITH r AS (SELECT DISTINCT * FROM emp_changes),
x AS (SELECT *, lag(_change_type) OVER w AS pt, lag(name) OVER w AS pn, lag(age) OVER w AS pa,
             lag(dept) OVER w AS pd, lag(sys_edit_dt) OVER w AS ps
      FROM r WINDOW w AS (PARTITION BY id ORDER BY _commit_version,
                          CASE WHEN _change_type = 'update_preimage' THEN 0 ELSE 1 END,
                          _change_type NULLS FIRST, sys_edit_dt NULLS FIRST, name NULLS FIRST,
                          age NULLS FIRST, dept NULLS FIRST)),
posts AS (SELECT DISTINCT id, _commit_version FROM r WHERE _change_type = 'update_postimage')
SELECT id, _commit_version, _change_type, 'preimage_mismatch' AS problem FROM x
WHERE _change_type = 'update_preimage' AND pt IN ('insert', 'update_postimage')
  AND (name IS DISTINCT FROM pn OR age IS DISTINCT FROM pa OR dept IS DISTINCT FROM pd
       OR sys_edit_dt IS DISTINCT FROM ps)
UNION ALL SELECT id, _commit_version, _change_type, 'no_prior_image' FROM x
WHERE _change_type IN ('update_preimage', 'delete') AND (pt IS NULL OR pt IN ('delete', 'update_preimage'))
UNION ALL SELECT id, _commit_version, _change_type, 'missing_postimage' FROM x
WHERE _change_type = 'update_preimage'
  AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.id IS NOT DISTINCT FROM x.id
                  AND p._commit_version = x._commit_version)
"""
