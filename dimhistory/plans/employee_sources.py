"""One employee history from the systems that know an employee.

The employee table, the update batches and the site loads name and date their rows
differently. Each row becomes an event at the time its source gives; rows that the
loading rules set aside stay out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.config import job_root
from dimhistory.functions.dates import utc_midnight
from dimhistory.operators import changes, scd2
from dimhistory.plans import batches
from dimhistory.plans.site_loads import site_rows
from dimhistory.sources.tables import AppendLog, VersionedTable, read_table

COLUMNS = [*batches.KEYS, *batches.TRACKED]


def employee_events(master: DataFrame, updates: DataFrame, loads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events with source, load and time; rows set aside, with source and reason).

    ``loads`` has the column names of ``site_rows``. Of equal rows in an update
    batch the earliest extraction counts.
    """
    whole = master.withColumns({"batch_id": F.lit(0).cast("bigint"), "at": F.col("sys_edit_dt"), "reason": F.when(
        F.col("id").isNull(), "null_id").when(F.col("name").isNull(), "null_name").when(F.col("sys_edit_dt").isNull(), "null_sys_edit_dt")})
    first = updates.groupBy("batch_id", *COLUMNS).agg(F.min("extracted_at").alias("at"))
    extracted, bad_updates = scd2.clean_batch(first, batches.KEYS, batches.TRACKED, batches.REQUIRED, ["batch_id"], carry=["at"])
    effective, bad_loads = scd2.clean_batch(loads, batches.KEYS, [*batches.TRACKED, "effective_on"], batches.REQUIRED, ["batch_id"])
    day = utc_midnight("effective_on")
    events = {"emp_master": whole.where("reason is null"), "emp_updates": extracted, "emp_site_loads": effective.withColumn("at", day)}
    aside = {"emp_master": whole.where("reason is not null"), "emp_updates": bad_updates, "emp_site_loads": bad_loads.withColumn("at", day)}

    def together(tables: dict[str, DataFrame], *more: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            t.select(*COLUMNS, F.lit(name).alias("source"), F.lit(-rank).alias("rank"), F.col("batch_id").alias("load"), "at", *more)
            for rank, (name, t) in enumerate(tables.items())])

    return together(events), together(aside, "reason").drop("rank")


def merged_history(events: DataFrame) -> DataFrame:
    """Type 2 history of each employee with the source of every version.

    Of events at one instant the employee table's counts before an update batch's
    and that before a site load's, then the latest load's.
    """
    order = F.struct("rank", "load", *batches.TRACKED)
    return changes.apply_changes(events.withColumn("order", order), batches.KEYS, "at", payload=batches.TRACKED,
                                 carry=["source"], tie_breaker="order")


def employee_multi_source_history(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Employee history over all sources, stored with the rows set aside."""
    root = job_root(spark, "employee_multi_source_history", run_id)
    table = VersionedTable(spark, f"{root}/history")
    if not table.exists():
        events, aside = employee_events(read_table(spark, data_dir, "emp_master"), read_table(spark, data_dir, "emp_updates"),
                                        site_rows(read_table(spark, data_dir, "emp_site_loads")))
        AppendLog(spark, f"{root}/quarantine").append(aside, "all")
        table.write(merged_history(events), "all")
    return table.read()
