"""Jobs that keep the employee dimension and the current employee table.

Inputs: ``dim_employee`` (an existing Type 2 dimension), ``emp_master``
(the current employee table) and ``emp_updates`` (update batches). Jobs that
write keep their state under a run folder (see ``config.job_root``): each
write publishes a new directory and commits it in a ledger, so a failed run
leaves the previous table readable and a resumed run skips batches already
committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.dates import utc_date, utc_midnight
from dimhistory.config import job_root
from dimhistory.functions import hashing, schema
from dimhistory.functions.compare import same_values
from dimhistory.functions.keys import assign_identity, max_key
from dimhistory.operators import changes
from dimhistory.operators import merge as m
from dimhistory.operators import scd2
from dimhistory.operators.diff import change_feed
from dimhistory.plans import batches
from dimhistory.sources.tables import (AppendLog, VersionedTable, create_or_replace_table, read_table,
                                       register_tables)

DIM_COLUMNS = ["surrogate_id", "id", "name", "age", "dept", "valid_from", "valid_to", "is_current"]
MASTER_COLUMNS = ["id", "name", "age", "dept", "email", "sys_edit_dt"]
SEED_DATE = dt.date(2023, 1, 1)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    register_tables(spark, data_dir, names)
    return [spark.read.table(n) for n in names]


# ---------------------------------------------------------------- dimension

def load_batch(dim: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame, dt.date]:
    """(new dimension with hashes, rejected rows, as_of) for one update batch."""
    as_of, _ = batches.as_of(batch)
    kept, rejected = batches.split_batch(batch)
    new_dim = scd2.scd2_merge(dim.select(*DIM_COLUMNS), kept.select(*batches.KEYS, *batches.TRACKED),
                              batches.KEYS, batches.TRACKED, as_of)
    checked = schema.enforce_not_null(new_dim, ["surrogate_id", "id", "name", "valid_from", "is_current"],
                                      "dimension")
    return checked.select(*DIM_COLUMNS, "hash"), rejected, as_of


def load_batches(spark: SparkSession, dim: DataFrame, all_updates: DataFrame, root: str,
                 batch_ids: list[int] | None = None) -> VersionedTable:
    """Apply update batches in order to a dimension, resumably.

    The dimension after each batch is published as a new version labelled
    ``batch-<id>``; rejected rows of each batch are appended to
    ``root/quarantine``. A batch already in the ledger is skipped, so a run
    stopped between batches resumes at the first batch not applied and
    never applies one twice.
    """
    table = VersionedTable(spark, f"{root}/dimension")
    quarantine = AppendLog(spark, f"{root}/quarantine")
    done = table.labels()
    for b in batch_ids if batch_ids is not None else batches.batch_ids(all_updates):
        label = f"batch-{b}"
        if label in done:
            continue
        current = table.read() if table.exists() else dim
        new_dim, rejected, _ = load_batch(current, batches.batch_rows(all_updates, b))
        quarantine.append(rejected, label)
        table.write(new_dim, label)
    return table


def employee_dim_batch_load(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    dim, upd = _tables(spark, data_dir, "dim_employee", "emp_updates")
    root = job_root(spark, "employee_dim_batch_load", run_id)
    return load_batches(spark, dim, upd, root, [1]).read()


def employee_dim_batch_replay(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    dim, upd = _tables(spark, data_dir, "dim_employee", "emp_updates")
    root = job_root(spark, "employee_dim_batch_replay", run_id)
    return load_batches(spark, dim, upd, root).read()


def load_with_name_corrections(spark: SparkSession, dim: DataFrame, all_updates: DataFrame, root: str) -> VersionedTable:
    """Apply update batches in order, resumably; a new name corrects all versions of its employee."""
    table = VersionedTable(spark, f"{root}/dimension")
    quarantine = AppendLog(spark, f"{root}/quarantine")
    for b in batches.batch_ids(all_updates):
        label = f"batch-{b}"
        if label in table.labels():
            continue
        batch = batches.batch_rows(all_updates, b)
        kept, rejected = batches.split_batch(batch)
        quarantine.append(rejected, label)
        current = table.read() if table.exists() else dim.select(*DIM_COLUMNS)
        table.write(scd2.merge_with_corrections(current, kept, batches.KEYS, ["name"], ["age", "dept"],
                                                batches.as_of(batch)[0]), label)
    return table


def employee_dim_name_correction_load(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The dimension after all batches: names are corrected in place, age and department have history."""
    dim, upd = _tables(spark, data_dir, "dim_employee", "emp_updates")
    return load_with_name_corrections(spark, dim, upd, job_root(spark, "employee_dim_name_correction_load", run_id)).read()


def scd2_initial_load(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Seed a dimension from the current employee table, one version per employee."""
    (master,) = _tables(spark, data_dir, "emp_master")
    root = job_root(spark, "scd2_initial_load", run_id)
    left_out = master.where(F.col("name").isNull())
    AppendLog(spark, f"{root}/left_out").append(left_out, "seed")
    seeded = scd2.initial_load(master.where(F.col("name").isNotNull()), batches.KEYS, batches.TRACKED,
                               SEED_DATE)
    table = VersionedTable(spark, f"{root}/dimension")
    path = table.write(schema.enforce_not_null(schema.cast_to_schema(seeded, schema.DIMENSION_SCHEMA),
                                               schema.required_columns(schema.DIMENSION_SCHEMA), "dimension"),
                       "seed")
    create_or_replace_table(spark, "dim_employee_seeded", schema.DIMENSION_SCHEMA, path)
    return spark.read.table("dim_employee_seeded")


def _batch_one(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, dt.date]:
    dim, upd = _tables(spark, data_dir, "dim_employee", "emp_updates")
    batch = batches.batch_rows(upd, 1)
    as_of, _ = batches.as_of(batch)
    kept, _ = batches.split_batch(batch)
    return dim.select(*DIM_COLUMNS), kept.select(*batches.KEYS, *batches.TRACKED), as_of


def scd2_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    dim, kept, as_of = _batch_one(spark, data_dir)
    return scd2.expire_changed(kept, dim, batches.KEYS, batches.TRACKED, as_of)


def scd2_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    dim, kept, as_of = _batch_one(spark, data_dir)
    return scd2.new_versions(kept, dim, batches.KEYS, batches.TRACKED, as_of).select(*DIM_COLUMNS, "hash")


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    dim, upd = _tables(spark, data_dir, "dim_employee", "emp_updates")
    batch = batches.batch_rows(upd, 1).select(*batches.KEYS, *batches.TRACKED)
    return scd2.changed_rows(batch, dim, batches.KEYS, batches.TRACKED).dropDuplicates()


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    upd = batches.updates(spark, data_dir)
    return upd.select("batch_id", "id", "name", "age", "dept",
                      hashing.row_hash(batches.TRACKED).alias("hash"))


def validity_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.stamps(batches.updates(spark, data_dir))


def batch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.quarantine_rows(batches.updates(spark, data_dir))


def hash_rule_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows whose change verdict under the legacy hash differs from a value compare."""
    dim, kept, _ = _batch_one(spark, data_dir)
    cur = scd2.current_versions(dim).select(
        "id", *[F.col(c).alias(f"dim_{c}") for c in batches.TRACKED])
    pairs = kept.select("id", *[F.col(c).alias(f"batch_{c}") for c in batches.TRACKED]).join(cur, "id")
    legacy_changed = (hashing.legacy_row_hash([f"batch_{c}" for c in batches.TRACKED])
                      != hashing.legacy_row_hash([f"dim_{c}" for c in batches.TRACKED]))
    changed = ~same_values([F.col(f"batch_{c}") for c in batches.TRACKED],
                                [F.col(f"dim_{c}") for c in batches.TRACKED])
    return (pairs.withColumns({"legacy_changed": legacy_changed, "changed": changed})
            .where(F.col("legacy_changed") != F.col("changed"))
            .select("id", "batch_name", "batch_age", "batch_dept", "dim_name", "dim_age", "dim_dept",
                    "legacy_changed", "changed"))


def append_versions(table: AppendLog, rows: DataFrame, label: str) -> bool:
    """Append rows to a dimension; False, and nothing written, if one lacks an id or a name."""
    try:
        table.append(schema.enforce_not_null(rows, ["id", "name"], "dimension"), label)
    except PySparkException as error:
        if "NULL in NOT NULL column" not in str(error):
            raise
        return False
    return True


def not_null_check(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Update rows without an id or a name, after the dimension has refused them."""
    dim, upd = _tables(spark, data_dir, "dim_employee", "emp_updates")
    offenders = schema.null_offenders(upd, ["id", "name"])
    table = AppendLog(spark, f"{job_root(spark, 'not_null_check', run_id)}/dimension")
    table.append(dim.select(*DIM_COLUMNS), "stored")
    versions = schema.derive_version_columns(offenders, utc_date("extracted_at"))
    if append_versions(table, versions.select(*DIM_COLUMNS[1:]), "offenders") and not offenders.isEmpty():
        raise RuntimeError("the dimension accepted rows without an id or a name")
    return offenders.select("batch_id", "id", "name", "age", "dept", "null_column")


def identity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    dim, master = _tables(spark, data_dir, "dim_employee", "emp_master")
    new_ids = master.select("id").join(dim.select("id"), "id", "left_anti")
    return assign_identity(new_ids, ["id"], "surrogate_id", max_key(dim, "surrogate_id"))


def insert_columns(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Append open versions for new employees, generating their surrogate ids."""
    dim, master = _tables(spark, data_dir, "dim_employee", "emp_master")
    rows = (master.join(dim.select("id"), "id", "left_anti").where(F.col("name").isNotNull())
            .select("id", "name", "age", "dept"))
    versions = schema.derive_version_columns(rows, F.lit(dt.date(2025, 12, 31)))
    numbered = assign_identity(versions, ["id"], "surrogate_id", max_key(dim, "surrogate_id"))
    table = VersionedTable(spark, f"{job_root(spark, 'insert_columns', run_id)}/dimension")
    table.write(dim.select(*DIM_COLUMNS).unionByName(numbered.select(*DIM_COLUMNS)), "insert")
    return table.read()


def dim_close_departed(spark: SparkSession, data_dir: str) -> DataFrame:
    dim, master = _tables(spark, data_dir, "dim_employee", "emp_master")
    return scd2.close_missing(dim.select(*DIM_COLUMNS), master, ["id"], dt.date(2025, 12, 31))


def dim_master_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every disagreement between current versions and the employee table."""
    dim, master = _tables(spark, data_dir, "dim_employee", "emp_master")
    d = scd2.current_versions(dim).select(
        "id", F.col("surrogate_id").alias("dim_surrogate_id"),
        *[F.col(c).alias(f"dim_{c}") for c in batches.TRACKED], F.lit(True).alias("__in_dim"))
    mm = master.select("id", *[F.col(c).alias(f"master_{c}") for c in batches.TRACKED],
                       F.lit(True).alias("__in_master"))
    j = d.join(mm, "id", "full_outer")
    in_d, in_m = F.col("__in_dim").isNotNull(), F.col("__in_master").isNotNull()
    same = same_values([F.col(f"dim_{c}") for c in batches.TRACKED],
                            [F.col(f"master_{c}") for c in batches.TRACKED])
    status = (F.when(in_d & ~in_m, F.lit("missing_in_master"))
              .when(~in_d & in_m, F.lit("missing_in_dim"))
              .when(~same, F.lit("different")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select("id", "status", "dim_surrogate_id", "dim_name", "dim_age", "dim_dept",
                    "master_name", "master_age", "master_dept"))


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ENG versions with age other than 30, through an aliased SQL predicate."""
    (dim,) = _tables(spark, data_dir, "dim_employee")
    return (dim.alias("d").where("d.is_current = true AND d.dept = 'ENG' AND d.age <> 30")
            .select(*DIM_COLUMNS))


# ------------------------------------------------------------ master table

def master_upsert_clauses() -> list[object]:
    values = {"name": "source.name", "age": "source.age", "dept": "source.dept",
              "sys_edit_dt": "source.extracted_at"}
    return [m.WhenMatchedUpdate(set=values),
            m.WhenNotMatchedInsert(values={"id": "source.id", "email": F.lit(None).cast("string"),
                                           **values})]


def apply_master_batch(master: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    kept, rejected = batches.split_batch(batch)
    merged = m.merge(master.select(*MASTER_COLUMNS), kept, ["id"], master_upsert_clauses())
    return merged, rejected


def load_master(spark: SparkSession, master: DataFrame, all_updates: DataFrame, root: str,
                with_feed: bool = False) -> tuple[VersionedTable, AppendLog]:
    """Upsert update batches in order into the employee table, resumably.

    With ``with_feed`` each batch also appends its row-level change feed
    (inserts and update pre/post images, version = batch id, time = the
    batch's earliest extraction) as one idempotent commit.
    """
    table = VersionedTable(spark, f"{root}/master")
    quarantine = AppendLog(spark, f"{root}/quarantine")
    feed = AppendLog(spark, f"{root}/change_feed")
    done = table.labels()
    for b in batches.batch_ids(all_updates):
        label = f"batch-{b}"
        if label in done:
            continue
        before = table.read() if table.exists() else master.select(*MASTER_COLUMNS)
        batch = batches.batch_rows(all_updates, b)
        after, rejected = apply_master_batch(before, batch)
        quarantine.append(rejected, label)
        path = table.write(after, label)
        if with_feed:
            _, ts = batches.as_of(batch)
            written = spark.read.parquet(path)
            feed.append(change_feed(before, written, ["id"], MASTER_COLUMNS[1:], b, ts), label)
    if with_feed:
        # Commits left by an earlier run that stopped after a write but before its feed.
        for entry in table.ledger():
            label = entry["label"]
            if label not in feed.labels():
                b = int(label.split("-")[1])
                prior = [e for e in table.ledger() if e["version"] < entry["version"]]
                before = (spark.read.parquet(prior[-1]["path"]) if prior
                          else master.select(*MASTER_COLUMNS))
                _, ts = batches.as_of(batches.batch_rows(all_updates, b))
                feed.append(change_feed(before, spark.read.parquet(entry["path"]), ["id"],
                                        MASTER_COLUMNS[1:], b, ts), label)
    return table, feed


def employee_master_load(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    master, upd = _tables(spark, data_dir, "emp_master", "emp_updates")
    table, _ = load_master(spark, master, upd, job_root(spark, "employee_master_load", run_id))
    return table.read()


def employee_master_change_feed(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    master, upd = _tables(spark, data_dir, "emp_master", "emp_updates")
    _, feed = load_master(spark, master, upd, job_root(spark, "employee_master_change_feed", run_id),
                          with_feed=True)
    return feed.read()


def update_where(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    (master,) = _tables(spark, data_dir, "emp_master")
    updated = m.update_where(master, "dept = 'LOGISTICS'", {"dept": F.lit("OPS"), "age": "age + 1"})
    table = VersionedTable(spark, f"{job_root(spark, 'update_where', run_id)}/master")
    table.write(updated, "update")
    return table.read()


def _merge_job(spark: SparkSession, data_dir: str, name: str, clauses: list[object],
               run_id: str | None) -> DataFrame:
    """Merge batch 1 into the employee table's id, name, age, dept columns.

    Source rows with a NULL id are left out, equal rows count once and an id
    given twice with different values is left out; the ids left out are
    reported under the run folder. The merged table replaces the target only
    once it is completely written.
    """
    master, upd = _tables(spark, data_dir, "emp_master", "emp_updates")
    batch = batches.batch_rows(upd, 1).select("id", "name", "age", "dept")
    with_id = batch.where(F.col("id").isNotNull())
    kept, rejected = scd2.clean_batch(with_id, ["id"], ["name", "age", "dept"], required=[])
    root = job_root(spark, name, run_id)
    left_out = batch.where(F.col("id").isNull()).withColumn("reason", F.lit("null_id")).unionByName(rejected)
    AppendLog(spark, f"{root}/left_out").append(left_out, "merge")
    merged = m.merge(master.select("id", "name", "age", "dept"), kept, ["id"], clauses)
    table = VersionedTable(spark, f"{root}/target")
    table.write(merged, "merge")
    return table.read()


def merge_conditional_update(spark, data_dir, run_id=None):
    return _merge_job(spark, data_dir, "merge_conditional_update",
                      [m.WhenMatchedUpdate(set={"age": "source.age"}, condition="target.age <> source.age")],
                      run_id)


def merge_update_all(spark, data_dir, run_id=None):
    return _merge_job(spark, data_dir, "merge_update_all", [m.WhenMatchedUpdate()], run_id)


def merge_insert_all(spark, data_dir, run_id=None):
    return _merge_job(spark, data_dir, "merge_insert_all", [m.WhenNotMatchedInsert()], run_id)


def merge_delete_missing(spark, data_dir, run_id=None):
    return _merge_job(spark, data_dir, "merge_delete_missing", [m.WhenNotMatchedBySourceDelete()], run_id)


def merge_delete_matched(spark, data_dir, run_id=None):
    return _merge_job(spark, data_dir, "merge_delete_matched", [m.WhenMatchedDelete()], run_id)


def merge_upsert(spark, data_dir, run_id=None):
    return _merge_job(spark, data_dir, "merge_upsert", [m.WhenMatchedUpdate(), m.WhenNotMatchedInsert()],
                      run_id)


def merge_sync(spark, data_dir, run_id=None):
    return _merge_job(spark, data_dir, "merge_sync",
                      [m.WhenMatchedUpdate(), m.WhenNotMatchedInsert(), m.WhenNotMatchedBySourceDelete()],
                      run_id)


# ------------------------------------------------------- tables and rows

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table addressed by name, through SQL text."""
    register_tables(spark, data_dir, ["emp_master"])
    return spark.sql("SELECT * FROM emp_master")


def employee_source_table(spark: SparkSession, data_dir: str, database: str = "employee_source") -> DataFrame:
    """The table ``employees``, created anew in its own schema and filled from the employee table.

    The schema is created if it is missing and stays the current one. The table
    is marked for a change feed; an earlier table of that name is replaced.
    """
    master = read_table(spark, data_dir, "emp_master")
    name = create_or_replace_table(spark, f"{database}.employees", schema.SOURCE_SCHEMA,
                                   job_root(spark, "employee_source_table"), {"delta.enableChangeDataFeed": "true"})
    spark.catalog.setCurrentDatabase(database)
    master.select(*schema.SOURCE_SCHEMA.names).write.insertInto(name)
    return spark.read.table(name)


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch 1 as a DataFrame of the declared batch schema (nullable id, name, age)."""
    upd = batches.updates(spark, data_dir)
    return schema.cast_to_schema(batches.batch_rows(upd, 1), schema.BATCH_SCHEMA)


def insert_values(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """INSERT INTO emp_master VALUES: batch-1 rows placed by position."""
    master, upd = _tables(spark, data_dir, "emp_master", "emp_updates")
    batch = batches.batch_rows(upd, 1).select("id", "name", "age", "dept", F.lit(None), "extracted_at")
    positional = batch.toDF(*master.columns)
    table = VersionedTable(spark, f"{job_root(spark, 'insert_values', run_id)}/master")
    table.write(master.unionByName(schema.cast_to_schema(positional, master.schema)), "insert")
    return table.read()


def append_by_name(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Append the last snapshot to the employee table, matching columns by name."""
    master, snaps = _tables(spark, data_dir, "emp_master", "emp_snapshots")
    rows = (snaps.where(F.col("snapshot_id") == 108)
            .withColumn("sys_edit_dt", utc_midnight("snapshot_date")))
    table = VersionedTable(spark, f"{job_root(spark, 'append_by_name', run_id)}/master")
    table.write(master.unionByName(schema.cast_to_schema(rows, schema.MASTER_SCHEMA)), "append")
    return table.read()


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    upd = batches.updates(spark, data_dir)
    return schema.derive_version_columns(upd.select("batch_id", "id", "name", "age", "dept", "extracted_at"),
                                         utc_date("extracted_at")).drop("extracted_at")


def batches_history(all_updates: DataFrame) -> DataFrame:
    """Type 2 history of the extracted values, treating the batches as a change stream.

    Each batch is cleaned under the loading rules, so an id has at most one
    row per batch; rows are sequenced by ``extracted_at`` and no-op repeats
    of the previous values are dropped. Batches never delete.
    """
    kept, _ = batches.split_batch(all_updates.select(*batches.BATCH_COLUMNS), group=["batch_id"])
    return changes.apply_changes(kept.select(*batches.KEYS, *batches.TRACKED, "extracted_at"),
                                 batches.KEYS, ["extracted_at"], payload=batches.TRACKED)


def update_batches_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches_history(batches.updates(spark, data_dir))


# The same results in SQL (DuckDB dialect), used to check the jobs above.
# Generated surrogate ids follow employee id order above the previous maximum.

BATCH_ONE_SQL = """
b1 AS (SELECT * FROM emp_updates WHERE batch_id = 1),
d1 AS (SELECT DISTINCT id, name, age, dept FROM b1 WHERE id IS NOT NULL AND name IS NOT NULL),
kept AS (SELECT * FROM d1 WHERE id IN (SELECT id FROM d1 GROUP BY id HAVING count(*) = 1)),
load_day AS (SELECT min(extracted_at)::date AS d FROM b1),
cur AS (SELECT * FROM dim_employee WHERE is_current),
chg AS (SELECT k.id FROM kept k JOIN cur c USING (id)
        WHERE c.name IS DISTINCT FROM k.name OR c.age IS DISTINCT FROM k.age OR c.dept IS DISTINCT FROM k.dept)
"""

SCD2_EXPIRE_SQL = f"""
WITH {BATCH_ONE_SQL}
SELECT surrogate_id, id, name, age, dept, valid_from,
       CASE WHEN is_current AND id IN (SELECT id FROM chg) THEN (SELECT d FROM load_day) ELSE valid_to END AS valid_to,
       CASE WHEN is_current AND id IN (SELECT id FROM chg) THEN false ELSE is_current END AS is_current
FROM dim_employee
"""

SCD2_NEW_VERSIONS_WITHOUT_HASH_SQL = f"""
WITH {BATCH_ONE_SQL},
opening AS (SELECT * FROM kept WHERE id IN (SELECT id FROM chg) OR id NOT IN (SELECT id FROM cur))
SELECT (SELECT max(surrogate_id) FROM dim_employee) + row_number() OVER (ORDER BY id) AS surrogate_id,
       id, name, age, dept, (SELECT d FROM load_day) AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM opening
"""

EMPLOYEE_DIM_BATCH_LOAD_WITHOUT_HASH_SQL = f"""
SELECT * FROM ({SCD2_EXPIRE_SQL}) UNION ALL SELECT * FROM ({SCD2_NEW_VERSIONS_WITHOUT_HASH_SQL})
"""

CHANGED_ROWS_SQL = """
SELECT DISTINCT id, name, age, dept FROM emp_updates b
WHERE batch_id = 1 AND NOT EXISTS (
  SELECT 1 FROM dim_employee c
  WHERE c.is_current AND c.id = b.id AND c.name IS NOT DISTINCT FROM b.name
    AND c.age IS NOT DISTINCT FROM b.age AND c.dept IS NOT DISTINCT FROM b.dept)
"""

VALIDITY_STAMPS_SQL = """
SELECT batch_id, min(extracted_at)::date AS as_of, min(extracted_at) AS as_of_ts, count(*) AS batch_rows
FROM emp_updates GROUP BY batch_id
"""

BATCH_QUARANTINE_SQL = """
WITH nn AS (SELECT DISTINCT batch_id, id, name, age, dept FROM emp_updates WHERE id IS NOT NULL AND name IS NOT NULL),
conf AS (SELECT batch_id, id FROM nn GROUP BY batch_id, id HAVING count(*) > 1)
SELECT DISTINCT batch_id, id, name, age, dept, extracted_at,
       CASE WHEN id IS NULL THEN 'null_id' WHEN name IS NULL THEN 'null_name' ELSE 'conflicting_id' END AS reason
FROM emp_updates u
WHERE id IS NULL OR name IS NULL
   OR EXISTS (SELECT 1 FROM conf c WHERE c.batch_id = u.batch_id AND c.id = u.id)
"""

HASH_RULE_MISMATCHES_SQL = f"""
WITH {BATCH_ONE_SQL},
pairs AS (
  SELECT k.id, k.name AS batch_name, k.age AS batch_age, k.dept AS batch_dept,
         c.name AS dim_name, c.age AS dim_age, c.dept AS dim_dept,
         concat_ws('~', k.name, k.age::VARCHAR, k.dept) <> concat_ws('~', c.name, c.age::VARCHAR, c.dept)
           AS legacy_changed,
         NOT (k.name IS NOT DISTINCT FROM c.name AND k.age IS NOT DISTINCT FROM c.age
              AND k.dept IS NOT DISTINCT FROM c.dept) AS changed
  FROM kept k JOIN cur c USING (id))
SELECT * FROM pairs WHERE legacy_changed <> changed
"""

EMPLOYEE_SOURCE_TABLE_SQL = "SELECT id, name, age, sys_edit_dt FROM emp_master"

NOT_NULL_CHECK_SQL = """
SELECT batch_id, id, name, age, dept, CASE WHEN id IS NULL THEN 'id' ELSE 'name' END AS null_column
FROM emp_updates WHERE id IS NULL OR name IS NULL
"""

IDENTITY_KEY_SQL = """
SELECT id, (SELECT max(surrogate_id) FROM dim_employee) + row_number() OVER (ORDER BY id) AS surrogate_id
FROM emp_master WHERE id NOT IN (SELECT id FROM dim_employee)
"""

INSERT_COLUMNS_SQL = """
SELECT surrogate_id, id, name, age, dept, valid_from, valid_to, is_current FROM dim_employee
UNION ALL
SELECT (SELECT max(surrogate_id) FROM dim_employee) + row_number() OVER (ORDER BY id), id, name, age, dept,
       DATE '2025-12-31', NULL::DATE, true
FROM emp_master WHERE id NOT IN (SELECT id FROM dim_employee) AND name IS NOT NULL
"""

DIM_CLOSE_DEPARTED_SQL = """
SELECT surrogate_id, id, name, age, dept, valid_from,
       CASE WHEN is_current AND id NOT IN (SELECT id FROM emp_master) THEN DATE '2025-12-31' ELSE valid_to END,
       CASE WHEN is_current AND id NOT IN (SELECT id FROM emp_master) THEN false ELSE is_current END
FROM dim_employee
"""

DIM_MASTER_RECONCILE_SQL = """
WITH d AS (SELECT * FROM dim_employee WHERE is_current)
SELECT coalesce(d.id, m.id) AS id,
       CASE WHEN m.id IS NULL THEN 'missing_in_master' WHEN d.id IS NULL THEN 'missing_in_dim'
            ELSE 'different' END AS status,
       d.surrogate_id, d.name, d.age, d.dept, m.name, m.age, m.dept
FROM d FULL OUTER JOIN emp_master m ON d.id = m.id
WHERE m.id IS NULL OR d.id IS NULL OR d.name IS DISTINCT FROM m.name
   OR d.age IS DISTINCT FROM m.age OR d.dept IS DISTINCT FROM m.dept
"""

FILTER_PREDICATES_SQL = """
SELECT surrogate_id, id, name, age, dept, valid_from, valid_to, is_current FROM dim_employee
WHERE is_current = true AND dept = 'ENG' AND age <> 30
"""

UPDATE_WHERE_SQL = """
SELECT id, name, CASE WHEN dept = 'LOGISTICS' THEN age + 1 ELSE age END,
       CASE WHEN dept = 'LOGISTICS' THEN 'OPS' ELSE dept END, email, sys_edit_dt
FROM emp_master
"""

MERGE_SOURCE_SQL = """
src_all AS (SELECT DISTINCT id, name, age, dept FROM emp_updates WHERE batch_id = 1 AND id IS NOT NULL),
src AS (SELECT * FROM src_all WHERE id IN (SELECT id FROM src_all GROUP BY id HAVING count(*) = 1)),
tgt AS (SELECT id, name, age, dept FROM emp_master)
"""

MERGE_CONDITIONAL_UPDATE_SQL = f"""
WITH {MERGE_SOURCE_SQL}
SELECT t.id, t.name, CASE WHEN s.id IS NOT NULL AND t.age <> s.age THEN s.age ELSE t.age END, t.dept
FROM tgt t LEFT JOIN src s USING (id)
"""

MERGE_UPDATE_ALL_SQL = f"""
WITH {MERGE_SOURCE_SQL}
SELECT t.id, CASE WHEN s.id IS NULL THEN t.name ELSE s.name END,
       CASE WHEN s.id IS NULL THEN t.age ELSE s.age END, CASE WHEN s.id IS NULL THEN t.dept ELSE s.dept END
FROM tgt t LEFT JOIN src s USING (id)
"""

MERGE_INSERT_ALL_SQL = f"""
WITH {MERGE_SOURCE_SQL}
SELECT * FROM tgt UNION ALL SELECT * FROM src WHERE id NOT IN (SELECT id FROM tgt)
"""

MERGE_DELETE_MISSING_SQL = f"WITH {MERGE_SOURCE_SQL} SELECT * FROM tgt WHERE id IN (SELECT id FROM src)"

MERGE_DELETE_MATCHED_SQL = f"WITH {MERGE_SOURCE_SQL} SELECT * FROM tgt WHERE id NOT IN (SELECT id FROM src)"

MERGE_UPSERT_SQL = f"""
WITH {MERGE_SOURCE_SQL}
SELECT * FROM src UNION ALL SELECT * FROM tgt WHERE id NOT IN (SELECT id FROM src)
"""

MERGE_SYNC_SQL = f"WITH {MERGE_SOURCE_SQL} SELECT * FROM src"

TABLE_SCAN_SQL = "SELECT * FROM emp_master"

TYPED_ROWS_SQL = "SELECT id, name, age FROM emp_updates WHERE batch_id = 1"

INSERT_VALUES_SQL = """
SELECT * FROM emp_master
UNION ALL SELECT id, name, age, dept, NULL, extracted_at FROM emp_updates WHERE batch_id = 1
"""

APPEND_BY_NAME_SQL = """
SELECT * FROM emp_master
UNION ALL SELECT id, name, age::BIGINT, dept, NULL, snapshot_date::TIMESTAMPTZ FROM emp_snapshots
WHERE snapshot_id = 108
"""

DERIVE_COLUMNS_SQL = """
SELECT batch_id, id, name, age, dept, extracted_at::date AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM emp_updates
"""

BATCHES_HISTORY_SQL = changes.versions_sql("""
WITH d AS (SELECT DISTINCT batch_id, id, name, age, dept FROM emp_updates WHERE id IS NOT NULL AND name IS NOT NULL),
ok AS (SELECT batch_id, id FROM d GROUP BY ALL HAVING count(*) = 1)
SELECT u.id, max(u.extracted_at) AS extracted_at, u.name, u.age, u.dept, false AS is_delete
FROM emp_updates u JOIN ok USING (batch_id, id) WHERE u.name IS NOT NULL
GROUP BY u.batch_id, u.id, u.name, u.age, u.dept
""", "id", ["extracted_at"], ["name", "age", "dept"])


def master_chain_sql(batch_ids: list[int]) -> list[str]:
    """CTEs s0..sN: the employee table before and after each batch, in SQL."""
    ctes = ["s0 AS (SELECT id, name, age, dept, email, sys_edit_dt FROM emp_master)"]
    for i, b in enumerate(batch_ids, start=1):
        ctes.append(f"""
d{i} AS (SELECT DISTINCT id, name, age, dept FROM emp_updates
         WHERE batch_id = {b} AND id IS NOT NULL AND name IS NOT NULL),
k{i} AS (SELECT id, name, age, dept, max(extracted_at) AS extracted_at FROM emp_updates
         WHERE batch_id = {b} AND name IS NOT NULL
           AND id IN (SELECT id FROM d{i} GROUP BY id HAVING count(*) = 1)
         GROUP BY id, name, age, dept),
s{i} AS (SELECT t.id,
                CASE WHEN k.id IS NULL THEN t.name ELSE k.name END AS name,
                CASE WHEN k.id IS NULL THEN t.age ELSE k.age END AS age,
                CASE WHEN k.id IS NULL THEN t.dept ELSE k.dept END AS dept,
                t.email,
                CASE WHEN k.id IS NULL THEN t.sys_edit_dt ELSE k.extracted_at END AS sys_edit_dt
         FROM s{i - 1} t LEFT JOIN k{i} k USING (id)
         UNION ALL
         SELECT id, name, age, dept, NULL, extracted_at FROM k{i} WHERE id NOT IN (SELECT id FROM s{i - 1}))""")
    return ctes


EMPLOYEE_MASTER_LOAD_SQL = "WITH " + ",".join(master_chain_sql([1, 2, 3, 4, 5])) + " SELECT * FROM s5"


def _master_feed_sql(batch_ids: list[int]) -> str:
    parts = []
    cols = "id, name, age, dept, email, sys_edit_dt"
    for i, b in enumerate(batch_ids, start=1):
        ts = f"(SELECT min(extracted_at) FROM emp_updates WHERE batch_id = {b})"
        differs = " OR ".join(f"a.{c} IS DISTINCT FROM p.{c}" for c in ["name", "age", "dept", "email", "sys_edit_dt"])
        parts.append(f"""
SELECT {cols}, 'insert', {b}::BIGINT, {ts} FROM s{i} WHERE id NOT IN (SELECT id FROM s{i - 1})
UNION ALL SELECT p.*, 'update_preimage', {b}::BIGINT, {ts} FROM s{i - 1} p JOIN s{i} a USING (id) WHERE {differs}
UNION ALL SELECT a.*, 'update_postimage', {b}::BIGINT, {ts} FROM s{i - 1} p JOIN s{i} a USING (id) WHERE {differs}""")
    return "WITH " + ",".join(master_chain_sql(batch_ids)) + " " + " UNION ALL ".join(parts)


EMPLOYEE_MASTER_CHANGE_FEED_SQL = _master_feed_sql([1, 2, 3, 4, 5])
