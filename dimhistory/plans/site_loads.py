"""Small loads of employee data from single sites (``emp_site_loads``) into the employee dimension.

Employees of a site have neighbouring ids, so a load touches a small part of the
dimension. Rows are cleaned as in ``plans.batches``. Both jobs keep their state in a
run folder and resume at the first load not applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.config import job_root
from dimhistory.functions.keys import max_key
from dimhistory.operators import scd2
from dimhistory.plans import batches
from dimhistory.plans.dimension import attach_versions
from dimhistory.plans.employees import DIM_COLUMNS
from dimhistory.sources.partitions import PartitionedTable
from dimhistory.sources.tables import AppendLog, VersionedTable, read_table

BUCKET_IDS = 10_000


def id_bucket() -> Column:
    """Employees by ranges of 10,000 ids, so that those of a site share few buckets."""
    return ((F.col("id") - F.pmod("id", F.lit(BUCKET_IDS))) / BUCKET_IDS).cast("bigint")


def site_rows(loads: DataFrame) -> DataFrame:
    """The loads with the dimension's column names."""
    return loads.withColumnsRenamed({"load_id": "batch_id", "employee_id": "id", "full_name": "name"})


def load_into_buckets(spark: SparkSession, dim: DataFrame, loads: DataFrame, root: str) -> PartitionedTable:
    """Apply loads in order, rewriting only the id buckets in which one closes or adds a version.

    ``last_load`` is the last load that rewrote a row's bucket. Rows set aside are
    written to ``root/quarantine``. A load fails before it writes anything if an id
    has two current versions or a version would end before it starts.
    """
    table = PartitionedTable(spark, root, "bucket", "id")
    done = table.resume()
    if done is None:
        stored = dim.select(*DIM_COLUMNS, id_bucket().alias("bucket"), F.lit(None).cast("bigint").alias("last_load"))
        scd2.require_single_current(stored, batches.KEYS)
        table.step(0, stored)
    top = max_key(table.read(), scd2.SURROGATE)
    for number, load in enumerate(batches.batch_ids(loads), start=1):
        if number <= (done or 0):
            continue
        batch = batches.batch_rows(loads, load)
        as_of, _ = batches.as_of(batch)
        kept, rejected = batches.split_batch(batch)
        rejected.write.mode("overwrite").parquet(f"{root}/quarantine/load={load}")
        kept = kept.select(*batches.KEYS, *batches.TRACKED)
        current = table.read(_buckets(kept))
        changes = scd2.batch_changes(kept, current, batches.KEYS, batches.TRACKED)
        new = scd2.apply_batch_changes(current.where(F.col("bucket").isin(_buckets(changes))), changes, batches.KEYS,
                                       batches.TRACKED, as_of, top)
        written = table.step(number, new.withColumns({"bucket": id_bucket(), "last_load": F.lit(load).cast("bigint")}))
        top = max(top, max_key(written, scd2.SURROGATE))
    return table


def _buckets(rows: DataFrame) -> list[int]:
    """Buckets of the rows: at most as many as the table has folders, which Spark lists on the driver anyway."""
    return [r[0] for r in rows.select(id_bucket()).distinct().collect()]


def load_backdated(spark: SparkSession, dim: DataFrame, loads: DataFrame, root: str) -> VersionedTable:
    """Apply loads in order, each row from the day it took effect, splitting the version valid then."""
    table = VersionedTable(spark, f"{root}/dimension")
    quarantine = AppendLog(spark, f"{root}/quarantine")
    for load in batches.batch_ids(loads):
        label = f"load-{load}"
        if label in table.labels():
            continue
        current = table.read() if table.exists() else dim.select(*DIM_COLUMNS)
        # Rows for different days differ, so an id given for two days is set aside.
        kept, rejected = scd2.clean_batch(batches.batch_rows(loads, load), batches.KEYS,
                                          [*batches.TRACKED, "effective_on"], batches.REQUIRED)
        quarantine.append(rejected, label)
        table.write(scd2.merge_backdated(current, kept, batches.KEYS, batches.TRACKED, "effective_on"), label)
    return table


def rekey_timesheets(spark: SparkSession, sheets: DataFrame, dim: DataFrame, loads: DataFrame, root: str) -> VersionedTable:
    """Attach timesheets to employee versions, then again where backdated loads may have changed these.

    The stored facts stay readable until their new version is complete. Entries of
    employees in no load keep their version and aren't looked up again.
    """
    facts = VersionedTable(spark, f"{root}/facts")
    if not facts.exists():
        facts.write(attach_versions(sheets, dim).withColumn("old_surrogate_id", F.col("surrogate_id")), "attached")
    if "rekeyed" not in facts.labels():
        changed = load_backdated(spark, dim, loads, root).read()
        stored, loaded = facts.read(), loads.select("id").distinct()
        again = attach_versions(stored.join(loaded, "id", "left_semi"), changed.join(loaded, "id", "left_semi"), ["old_surrogate_id"])
        facts.write(stored.join(loaded, "id", "left_anti").unionByName(again), "rekeyed")
    return facts


# Queries over a data folder.

def dim_scd2_bucketed_rewrite(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The employee dimension after all site loads, with the last load that rewrote each bucket."""
    table = load_into_buckets(spark, read_table(spark, data_dir, "dim_employee"),
                              site_rows(read_table(spark, data_dir, "emp_site_loads")),
                              job_root(spark, "dim_scd2_bucketed_rewrite", run_id))
    return table.read().select(*DIM_COLUMNS, "bucket", "last_load")


def dim_backdated_load(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The employee dimension after all site loads, each row applied from the day it took effect."""
    return load_backdated(spark, read_table(spark, data_dir, "dim_employee"),
                          site_rows(read_table(spark, data_dir, "emp_site_loads")),
                          job_root(spark, "dim_backdated_load", run_id)).read()


def timesheet_fact_rekey(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Every timesheet entry with its employee version before and after the backdated site loads."""
    facts = rekey_timesheets(spark, read_table(spark, data_dir, "emp_timesheets"), read_table(spark, data_dir, "dim_employee"),
                             site_rows(read_table(spark, data_dir, "emp_site_loads")),
                             job_root(spark, "timesheet_fact_rekey", run_id)).read()
    return facts.select("entry_id", "id", "work_date", "hours", "old_surrogate_id", "surrogate_id", "version_from", "dept",
                        (~F.col("old_surrogate_id").eqNullSafe(F.col("surrogate_id"))).alias("moved"))
