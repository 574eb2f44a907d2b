"""Reading, checking and using a Type 2 dimension (``dim_employee``).

Versions are half-open ``[valid_from, valid_to)`` intervals, NULL
``valid_to`` while open. Per-employee sequences (attribute changes,
collapsing runs, integrity checks) use the skew-balanced ordered scans of
``operators.ordered``. Fact lookups (timesheets) are as-of joins: the
latest started version is carried forward through a merged, skew-split scan
of version starts and fact days, so no employee's facts meet all its
versions; each fact gets the valid version with the latest start.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.functions.dates import utc_date
from dimhistory.functions.compare import same_values
from dimhistory.operators.ordered import assign_chunks, drop_chunks, with_last, with_next, with_prev
from dimhistory.sources.tables import read_table

KEY = "id"
TRACKED = ["name", "age", "dept"]
DIM_COLUMNS = ["surrogate_id", "id", "name", "age", "dept", "valid_from", "valid_to", "is_current"]
VERSION_ORDER = ["valid_from", "surrogate_id"]


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_employee").select(*DIM_COLUMNS)


def valid_on(day: Column) -> Column:
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))


def as_of(dim: DataFrame, day: dt.date) -> DataFrame:
    """Every version valid on ``day`` (zero-length versions never are)."""
    return dim.where(valid_on(F.lit(day))).select("surrogate_id", KEY, *TRACKED)


def current(dim: DataFrame) -> DataFrame:
    """One row per employee with a current version; the latest start wins."""
    pick = F.max_by(F.struct(*TRACKED, "valid_from"), F.struct("valid_from", "surrogate_id"))
    return (dim.where(F.col("is_current")).groupBy(KEY).agg(pick.alias("v"))
            .select(KEY, *[F.col(f"v.{c}").alias(c) for c in TRACKED], F.col("v.valid_from").alias("since")))


def ordered(dim: DataFrame) -> DataFrame:
    """All versions sorted by employee, then start, then surrogate id."""
    return dim.orderBy(KEY, "valid_from", "surrogate_id")


def integrity_problems(dim: DataFrame) -> DataFrame:
    """Broken history: one row per (version, problem).

    Flags on a single row: 'open_not_current', 'closed_current',
    'negative_interval'. Against the previous version of the employee (by
    start, open versions last among equal starts, then surrogate id;
    zero-length versions are skipped): 'overlap' when it starts before the
    previous one ends or the previous one is open, 'gap' when it starts
    after the previous one ended. 'multiple_current' marks each current
    version of an employee that has several.
    """
    rows = dim.select("surrogate_id", KEY, "valid_from", "valid_to", "is_current")
    per_id_current = (rows.where(F.col("is_current")).groupBy(KEY).count()
                      .where(F.col("count") > 1).select(KEY, F.lit(True).alias("__multi")))
    flagged = rows.join(per_id_current, KEY, "left")
    single = flagged.select(KEY, "surrogate_id", F.explode(F.array_compact(F.array(
        F.when(F.col("is_current") & F.col("__multi").isNotNull(), F.lit("multiple_current")),
        F.when(F.col("valid_to").isNull() & ~F.col("is_current"), F.lit("open_not_current")),
        F.when(F.col("valid_to").isNotNull() & F.col("is_current"), F.lit("closed_current")),
        F.when(F.col("valid_to") < F.col("valid_from"), F.lit("negative_interval")),
    ))).alias("problem"))

    spans = rows.where(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("valid_from")))
    chunked = assign_chunks(spans.withColumn("__open", F.col("valid_to").isNull()), [KEY], "valid_from")
    order = ["valid_from", "__open", "valid_to", "surrogate_id"]
    scanned = drop_chunks(with_prev(chunked, [KEY], order,
                                    {"__has_prev": F.lit(True), "__prev_to": F.col("valid_to")}))
    has_prev = F.col("__has_prev").isNotNull()
    sequence = scanned.select(KEY, "surrogate_id", F.explode(F.array_compact(F.array(
        F.when(has_prev & (F.col("__prev_to").isNull() | (F.col("valid_from") < F.col("__prev_to"))),
               F.lit("overlap")),
        F.when(has_prev & (F.col("valid_from") > F.col("__prev_to")), F.lit("gap")),
    ))).alias("problem"))
    return single.unionByName(sequence)


def monthly_changes(dim: DataFrame) -> DataFrame:
    """Versions opened and closed per calendar month (months with either)."""
    opened = dim.select(F.trunc("valid_from", "month").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c"))
    closed = (dim.where(F.col("valid_to").isNotNull())
              .select(F.trunc("valid_to", "month").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c")))
    return (opened.unionByName(closed).groupBy("month")
            .agg(F.sum("o").cast("bigint").alias("opened"), F.sum("c").cast("bigint").alias("closed")))


def month_end_headcount(dim: DataFrame, last_day: dt.date) -> DataFrame:
    """Employees of each department at the end of every month up to that of ``last_day``.

    A version counts from the month it starts in up to, but not including, the
    month it ends in. Only these changes are shuffled, never a row for each
    month a version lasts. No window sees more rows than there are months, even
    for an employee with very many versions.
    """
    last = F.trunc(F.lit(last_day), "month")
    start, end = F.trunc("valid_from", "month"), F.trunc("valid_to", "month")
    steps = (dim.where((start <= last) & (end.isNull() | (start < end)))
             .select(KEY, "dept", F.explode(F.array(F.struct(start.alias("month"), F.lit(1).alias("step")),
                                                    F.struct(end.alias("month"), F.lit(-1).alias("step")))).alias("s"))
             .select(KEY, "dept", "s.*").where(F.col("month") <= last)
             .groupBy(KEY, "dept", "month").agg(F.sum("step").alias("step")))
    # Versions of one employee may overlap; the employee still counts once.
    valid = F.sum("step").over(Window.partitionBy(KEY, "dept").orderBy("month"))
    joined = (steps.withColumn("valid", valid)
              .withColumn("change", (F.col("valid") > 0).cast("int") - (F.col("valid") > F.col("step")).cast("int"))
              .groupBy("dept", "month").agg(F.sum("change").alias("change")))
    by_month = Window.partitionBy("dept").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last)
    return (joined.select("dept", "month", F.sum("change").over(by_month).alias("headcount"), until.alias("until"))
            .where("headcount > 0")
            .select(F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"), "dept", "headcount"))


def _scan_versions(dim: DataFrame, prev: dict | None = None, nxt: dict | None = None) -> DataFrame:
    chunked = assign_chunks(dim, [KEY], "valid_from")
    out = chunked
    if prev:
        out = with_prev(out, [KEY], VERSION_ORDER, prev)
    if nxt:
        out = with_next(out, [KEY], VERSION_ORDER, nxt)
    return out


def attribute_changes(dim: DataFrame) -> DataFrame:
    """One row per tracked attribute that changed between consecutive versions."""
    prev = {"__has_prev": F.lit(True), **{f"__prev_{c}": F.col(c) for c in TRACKED}}
    scanned = drop_chunks(_scan_versions(dim, prev=prev))
    items = F.array(*[
        F.when(F.col("__has_prev").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"__prev_{c}")),
               F.struct(F.lit(c).alias("attribute"), F.col(f"__prev_{c}").cast("string").alias("old_value"),
                        F.col(c).cast("string").alias("new_value")))
        for c in TRACKED])
    return (scanned.select(KEY, F.col("valid_from").alias("changed_on"),
                           F.explode(F.array_compact(items)).alias("ch"))
            .select(KEY, "changed_on", "ch.attribute", "ch.old_value", "ch.new_value"))


def collapse_noop_versions(dim: DataFrame) -> DataFrame:
    """Merge runs of adjacent versions with equal tracked values into one."""
    prev = {"__prev_to": F.col("valid_to"), **{f"__prev_{c}": F.col(c) for c in TRACKED}}
    nxt = {"__next_from": F.col("valid_from"), **{f"__next_{c}": F.col(c) for c in TRACKED}}
    scanned = _scan_versions(dim, prev=prev, nxt=nxt)
    joins_prev = ((F.col("__prev_to") == F.col("valid_from"))
                  & same_values([F.col(c) for c in TRACKED], [F.col(f"__prev_{c}") for c in TRACKED]))
    joins_next = ((F.col("__next_from") == F.col("valid_to"))
                  & same_values([F.col(c) for c in TRACKED], [F.col(f"__next_{c}") for c in TRACKED]))
    marked = scanned.withColumns({"__starts": ~F.coalesce(joins_prev, F.lit(False)),
                                  "__ends": ~F.coalesce(joins_next, F.lit(False))})
    bounds = marked.where(F.col("__starts") | F.col("__ends"))
    carried = with_next(bounds, [KEY], VERSION_ORDER,
                        {"__run_to": F.col("valid_to"), "__run_current": F.col("is_current")})
    merged = carried.where(F.col("__starts")).withColumns({
        "valid_to": F.when(F.col("__ends"), F.col("valid_to")).otherwise(F.col("__run_to")),
        "is_current": F.when(F.col("__ends"), F.col("is_current")).otherwise(F.col("__run_current")),
    })
    return drop_chunks(merged).select(*DIM_COLUMNS)


def to_change_events(dim: DataFrame) -> DataFrame:
    """Upserts at each version start, deletes where a version ends without a successor."""
    upserts = dim.select(KEY, F.lit("upsert").alias("op"), *TRACKED, F.col("valid_from").alias("at"))
    starts = dim.select(KEY, F.col("valid_from").alias("valid_to"))
    ends = dim.where(F.col("valid_to").isNotNull()).join(starts, [KEY, "valid_to"], "left_anti")
    deletes = ends.select(KEY, F.lit("delete").alias("op"), F.lit(None).cast("string").alias("name"),
                          F.lit(None).cast("bigint").alias("age"), F.lit(None).cast("string").alias("dept"),
                          F.col("valid_to").alias("at"))
    return upserts.unionByName(deletes).distinct()


def duration_quantiles(dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per department: closed versions and approximate quartiles of their length in days."""
    closed = dim.where(F.col("valid_to").isNotNull()).select(
        "dept", F.datediff("valid_to", "valid_from").alias("days"))
    q = F.percentile_approx("days", [0.25, 0.5, 0.75], accuracy)
    return (closed.groupBy("dept").agg(F.count(F.lit(1)).alias("versions"), q.alias("q"))
            .select("dept", "versions", *[F.col("q")[i].cast("int").alias(n)
                                          for i, n in enumerate(["p25", "p50", "p75"])]))


def _versions_valid_somewhere(dim: DataFrame) -> DataFrame:
    """Versions that are valid on at least one day (not zero-length or reversed)."""
    return (dim.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
            .select(KEY, "valid_from", "valid_to", "surrogate_id", "dept"))


def _overlapping_employees(spans: DataFrame) -> DataFrame:
    """Ids of employees with two versions valid on a common day.

    Sorted by start, versions are disjoint exactly when none starts before
    its predecessor ends, so comparing each version with the previous one is
    enough. Only the dimension is scanned.
    """
    chunked = assign_chunks(spans.select(KEY, "valid_from", "valid_to", "surrogate_id"), [KEY], "valid_from")
    paired = with_prev(chunked, [KEY], ["valid_from", "surrogate_id"],
                       {"__prev": F.struct(F.col("valid_to").alias("valid_to"))})
    starts_early = F.col("__prev.valid_to").isNull() | (F.col("valid_from") < F.col("__prev.valid_to"))
    return paired.where(F.col("__prev").isNotNull() & starts_early).select(KEY).distinct()


def _carry_versions(queries: DataFrame, spans: DataFrame) -> DataFrame:
    """Each query row with ``__c``: the latest version started on or before its day.

    Versions sort before queries on the same day, then by surrogate id.
    """
    version_rows = spans.select(KEY, F.col("valid_from").alias("__day"), F.lit(0).alias("__kind"),
                                F.struct("valid_from", "valid_to", "surrogate_id", "dept").alias("__v"))
    merged = version_rows.unionByName(queries.withColumn("__kind", F.lit(1)), allowMissingColumns=True)
    carried = with_last(assign_chunks(merged, [KEY], "__day"), [KEY],
                        ["__day", "__kind", F.col("__v.surrogate_id")],
                        F.col("__kind") == 0, {"__c": F.col("__v")})
    return drop_chunks(carried.where(F.col("__kind") == 1)).drop("__kind", "__v")


def _lookup(facts: DataFrame, dim: DataFrame, days: dict[str, Column], fact_key: str,
            keep: list[str]) -> DataFrame:
    """Per fact and per named day, the version valid that day: an as-of join.

    Version starts and fact days of each employee are merged in day order
    and the latest started version is carried forward to every fact with the
    skew-split scan of ``operators.ordered``; it is the answer when still
    valid on the fact's day. When an employee's versions never overlap that
    is exact: a closed carried version means no version is valid. Employees
    with overlapping versions (a broken dimension) are found from the
    dimension alone; only their facts are scanned a second time, and of
    those only the ones whose carried version has closed are matched with a
    band join against those employees' versions, so no employee's facts are
    paired with all of its versions. The full fact scan runs once; when the
    dimension has no overlaps there is no second
    pass, otherwise its answers are joined back by fact.

    For each name in ``days`` the result has ``<name>`` = struct(surrogate_id,
    dept, valid_from) of the valid version with the latest start (then largest surrogate
    id), or NULL if none.
    """
    named = F.array(*[F.struct(F.lit(n).alias("name"), c.cast("date").alias("day")) for n, c in days.items()])
    queries = (facts.select(*keep, F.explode(named).alias("__q"))
               .select(*keep, F.col("__q.name").alias("__name"), F.col("__q.day").alias("__day")))
    spans = _versions_valid_somewhere(dim)
    still_valid = F.col("__c").isNotNull() & (F.col("__c.valid_to").isNull()
                                              | (F.col("__day") < F.col("__c.valid_to")))
    pick = F.struct(*[F.col(f"__c.{c}").alias(c) for c in ("surrogate_id", "dept", "valid_from")])
    answered = _carry_versions(queries, spans).withColumn("__pick", F.when(still_valid, pick)).drop("__c")
    overlapping = _overlapping_employees(spans)
    # One small job over the dimension: a well-formed one has no overlaps and
    # needs no second pass at all.
    if overlapping.isEmpty():
        resolved = answered
    else:
        # The carry is per employee, so restricting it to overlapping
        # employees leaves their carried versions unchanged.
        their_spans = spans.join(overlapping, KEY, "left_semi")
        asked_again = queries.select(fact_key, KEY, "__name", "__day").join(overlapping, KEY, "left_semi")
        match = [fact_key, KEY, "__name", "__day"]
        rematched = (_carry_versions(asked_again, their_spans).where(~still_valid).select(*match)
                     .join(their_spans.withColumnRenamed(KEY, "__vid"),
                           (F.col(KEY) == F.col("__vid")) & valid_on(F.col("__day")))
                     .groupBy(*match)
                     .agg(F.max_by(F.struct("surrogate_id", "dept", "valid_from"), F.struct("valid_from", "surrogate_id"))
                          .alias("__again")))
        resolved = (answered.join(rematched, match, "left")
                    .withColumn("__pick", F.coalesce("__pick", "__again")))
    if len(days) == 1:
        (name,) = days
        return resolved.select(*keep, F.col("__pick").alias(name))
    picks = [F.first(F.when(F.col("__name") == F.lit(n), F.col("__pick")), ignorenulls=True).alias(n)
             for n in days]
    return resolved.groupBy(fact_key).agg(*[F.first(c).alias(c) for c in keep if c != fact_key], *picks)


def attach_versions(sheets: DataFrame, dim: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each timesheet entry with surrogate_id, dept and start of the employee's version valid on its day.

    ``keep`` names further columns of the entries to return.
    """
    looked = _lookup(sheets, dim, {"at_work": F.col("work_date")}, "entry_id",
                     ["entry_id", KEY, "work_date", "hours", *keep])
    return looked.select("entry_id", KEY, "work_date", "hours", *keep,
                         F.col("at_work.surrogate_id").alias("surrogate_id"),
                         F.col("at_work.dept").alias("dept"), F.col("at_work.valid_from").alias("version_from"))


def timesheet_versions(sheets: DataFrame, dim: DataFrame) -> DataFrame:
    return attach_versions(sheets, dim).drop("version_from")


def hours_by_dept(sheets: DataFrame, dim: DataFrame) -> DataFrame:
    attached = timesheet_versions(sheets, dim)
    return (attached.groupBy("dept", F.year("work_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("hours").alias("hours")))


def late_restatements(sheets: DataFrame, dim: DataFrame) -> DataFrame:
    """Entries whose department on the work date differs from that on the entry date."""
    entered_on = utc_date("entered_at")
    looked = _lookup(sheets.withColumn("entered_on", entered_on), dim,
                     {"at_work": F.col("work_date"), "at_entry": F.col("entered_on")}, "entry_id",
                     ["entry_id", KEY, "work_date", "entered_on"])
    return (looked.where(F.col("at_work").isNotNull() & F.col("at_entry").isNotNull()
                         & ~F.col("at_work.dept").eqNullSafe(F.col("at_entry.dept")))
            .select("entry_id", KEY, "work_date", "entered_on",
                    F.col("at_work.dept").alias("dept_at_work"), F.col("at_entry.dept").alias("dept_at_entry")))


# Queries over a data folder.

def timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_timesheets")


def ordered_history(spark, data_dir):
    return ordered(dimension(spark, data_dir))


def dim_as_of_view(spark, data_dir, day: dt.date = dt.date(2022, 6, 30)):
    return as_of(dimension(spark, data_dir), day)


def dim_current_view(spark, data_dir):
    return current(dimension(spark, data_dir))


def dim_integrity_report(spark, data_dir):
    return integrity_problems(dimension(spark, data_dir))


def dim_monthly_changes(spark, data_dir):
    return monthly_changes(dimension(spark, data_dir))


def dept_monthly_headcount(spark, data_dir, last_day: dt.date = dt.date(2025, 12, 31)):
    return month_end_headcount(dimension(spark, data_dir), last_day)


def dim_attribute_changes(spark, data_dir):
    return attribute_changes(dimension(spark, data_dir))


def dim_collapse_noop_versions(spark, data_dir):
    return collapse_noop_versions(dimension(spark, data_dir))


def dim_to_change_events(spark, data_dir):
    return to_change_events(dimension(spark, data_dir))


def dim_version_duration_quantiles(spark, data_dir):
    return duration_quantiles(dimension(spark, data_dir))


def timesheet_version_lookup(spark, data_dir):
    return timesheet_versions(timesheets(spark, data_dir), dimension(spark, data_dir))


def hours_by_dept_as_of(spark, data_dir):
    return hours_by_dept(timesheets(spark, data_dir), dimension(spark, data_dir))


def late_fact_restatement(spark, data_dir):
    return late_restatements(timesheets(spark, data_dir), dimension(spark, data_dir))


# The same results in SQL (DuckDB dialect), used to check the jobs above.

ORDERED_HISTORY_SQL = "SELECT * FROM dim_employee ORDER BY id, valid_from, surrogate_id"

DIM_AS_OF_VIEW_SQL = """
SELECT surrogate_id, id, name, age, dept FROM dim_employee
WHERE valid_from <= DATE '2022-06-30' AND (valid_to IS NULL OR DATE '2022-06-30' < valid_to)
"""

DIM_CURRENT_VIEW_SQL = """
SELECT id, name, age, dept, valid_from AS since FROM dim_employee WHERE is_current
QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, surrogate_id DESC) = 1
"""

DIM_INTEGRITY_REPORT_SQL = """
WITH multi AS (SELECT id FROM dim_employee WHERE is_current GROUP BY id HAVING count(*) > 1),
spans AS (SELECT *, lag(valid_to) OVER w AS prev_to, lag(true) OVER w AS has_prev
          FROM dim_employee WHERE valid_to IS NULL OR valid_to <> valid_from
          WINDOW w AS (PARTITION BY id ORDER BY valid_from, valid_to IS NULL, valid_to, surrogate_id))
SELECT id, surrogate_id, 'multiple_current' AS problem FROM dim_employee WHERE is_current AND id IN (SELECT id FROM multi)
UNION ALL SELECT id, surrogate_id, 'open_not_current' FROM dim_employee WHERE valid_to IS NULL AND NOT is_current
UNION ALL SELECT id, surrogate_id, 'closed_current' FROM dim_employee WHERE valid_to IS NOT NULL AND is_current
UNION ALL SELECT id, surrogate_id, 'negative_interval' FROM dim_employee WHERE valid_to < valid_from
UNION ALL SELECT id, surrogate_id, 'overlap' FROM spans WHERE has_prev AND (prev_to IS NULL OR valid_from < prev_to)
UNION ALL SELECT id, surrogate_id, 'gap' FROM spans WHERE has_prev AND valid_from > prev_to
"""

DIM_MONTHLY_CHANGES_SQL = """
WITH e AS (SELECT date_trunc('month', valid_from)::DATE AS month, 1 AS o, 0 AS c FROM dim_employee
           UNION ALL SELECT date_trunc('month', valid_to)::DATE, 0, 1 FROM dim_employee WHERE valid_to IS NOT NULL)
SELECT month, sum(o) AS opened, sum(c) AS closed FROM e GROUP BY month
"""

DEPT_MONTHLY_HEADCOUNT_SQL = """
WITH m AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(valid_from)) FROM dim_employee),
                                         TIMESTAMP '2025-12-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT month, dept, count(DISTINCT id) AS headcount
FROM m JOIN dim_employee ON valid_from <= last_day(month) AND (valid_to IS NULL OR last_day(month) < valid_to)
GROUP BY month, dept
"""

DIM_ATTRIBUTE_CHANGES_SQL = """
WITH x AS (SELECT *, lag(name) OVER w AS pn, lag(age) OVER w AS pa, lag(dept) OVER w AS pd,
                  lag(true) OVER w AS has_prev
           FROM dim_employee WINDOW w AS (PARTITION BY id ORDER BY valid_from, surrogate_id))
SELECT id, valid_from, 'name', pn, name FROM x WHERE has_prev AND name IS DISTINCT FROM pn
UNION ALL SELECT id, valid_from, 'age', pa::VARCHAR, age::VARCHAR FROM x WHERE has_prev AND age IS DISTINCT FROM pa
UNION ALL SELECT id, valid_from, 'dept', pd, dept FROM x WHERE has_prev AND dept IS DISTINCT FROM pd
"""

DIM_COLLAPSE_NOOP_VERSIONS_SQL = """
WITH x AS (SELECT *, coalesce(lag(valid_to) OVER w = valid_from AND lag(name) OVER w IS NOT DISTINCT FROM name
                              AND lag(age) OVER w IS NOT DISTINCT FROM age
                              AND lag(dept) OVER w IS NOT DISTINCT FROM dept, false) AS joins_prev
           FROM dim_employee WINDOW w AS (PARTITION BY id ORDER BY valid_from, surrogate_id)),
r AS (SELECT *, sum(CASE WHEN joins_prev THEN 0 ELSE 1 END)
                  OVER (PARTITION BY id ORDER BY valid_from, surrogate_id) AS run FROM x)
SELECT first(surrogate_id ORDER BY valid_from, surrogate_id) AS surrogate_id, id, min(name), min(age), min(dept),
       min(valid_from), first(valid_to ORDER BY valid_from DESC, surrogate_id DESC),
       first(is_current ORDER BY valid_from DESC, surrogate_id DESC)
FROM r GROUP BY id, run
"""

DIM_TO_CHANGE_EVENTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT id, 'upsert' AS op, name, age, dept, valid_from AS at FROM dim_employee
  UNION ALL
  SELECT id, 'delete', NULL, NULL, NULL, valid_to FROM dim_employee d
  WHERE valid_to IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_employee n WHERE n.id = d.id AND n.valid_from = d.valid_to))
"""

TIMESHEET_VERSION_LOOKUP_SQL = """
SELECT entry_id, id, work_date, hours, surrogate_id, dept FROM (
  SELECT t.entry_id, t.id, t.work_date, t.hours, d.surrogate_id, d.dept,
         row_number() OVER (PARTITION BY t.entry_id
                            ORDER BY d.valid_from DESC NULLS LAST, d.surrogate_id DESC NULLS LAST) AS r
  FROM emp_timesheets t LEFT JOIN dim_employee d
    ON d.id = t.id AND d.valid_from <= t.work_date AND (d.valid_to IS NULL OR t.work_date < d.valid_to))
WHERE r = 1
"""

HOURS_BY_DEPT_AS_OF_SQL = f"""
SELECT dept, year(work_date)::INTEGER AS year, count(*) AS entries, sum(hours) AS hours
FROM ({TIMESHEET_VERSION_LOOKUP_SQL}) GROUP BY ALL
"""

LATE_FACT_RESTATEMENT_SQL = """
WITH t AS (SELECT *, entered_at::DATE AS entered_on FROM emp_timesheets),
w AS (SELECT t.entry_id, d.dept, row_number() OVER (PARTITION BY t.entry_id
                                                    ORDER BY d.valid_from DESC, d.surrogate_id DESC) AS r
      FROM t JOIN dim_employee d ON d.id = t.id AND d.valid_from <= t.work_date
                                AND (d.valid_to IS NULL OR t.work_date < d.valid_to)),
e AS (SELECT t.entry_id, d.dept, row_number() OVER (PARTITION BY t.entry_id
                                                    ORDER BY d.valid_from DESC, d.surrogate_id DESC) AS r
      FROM t JOIN dim_employee d ON d.id = t.id AND d.valid_from <= t.entered_on
                                AND (d.valid_to IS NULL OR t.entered_on < d.valid_to))
SELECT t.entry_id, t.id, t.work_date, t.entered_on, w.dept AS dept_at_work, e.dept AS dept_at_entry
FROM t JOIN w ON w.entry_id = t.entry_id AND w.r = 1 JOIN e ON e.entry_id = t.entry_id AND e.r = 1
WHERE w.dept IS DISTINCT FROM e.dept
"""
