"""Employee history from several systems, and timesheets after backdated loads, against plain versions."""

import datetime as dt
from collections import defaultdict

import pytest

from dimhistory.operators.changes import apply_changes, invalid_events
from dimhistory.plans import employee_sources, site_loads
from dimhistory.sources.tables import read_table
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def _kept(rows, key, values):
    """Rows by load and id, without those that lack an id or name or differ within a load."""
    given = defaultdict(set)
    for r in rows:
        load, *value = values(r)
        if r[key] is not None and value[0] is not None:
            given[load, r[key]].add(tuple(value))
    return {k: next(iter(v)) for k, v in given.items() if len(v) == 1}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_history_over_all_sources(spark, scale):
    folder = data_dir(scale)
    master, updates, loads = [read_table(spark, folder, t).collect() for t in ("emp_master", "emp_updates", "emp_site_loads")]
    utc = dt.timezone.utc
    events = defaultdict(dict)

    def add(id, at, order, value, source):
        old = events[id].get(at)
        if old is None or old[0] < order:
            events[id][at] = (order, value, source)

    first = {}
    for r in updates:
        key = (r.batch_id, r.id)
        first[key] = min(first.get(key, r.extracted_at), r.extracted_at)
    for r in master:
        if None not in (r.id, r.name, r.sys_edit_dt):
            value = (r.name, r.age, r.dept)
            add(r.id, r.sys_edit_dt.astimezone(utc), (2, 0, tuple((v is not None, v) for v in value)), value, "emp_master")
    for (b, id), v in _kept(updates, "id", lambda r: (r.batch_id, r.name, r.age, r.dept)).items():
        add(id, first[b, id].astimezone(utc), (1, b), v, "emp_updates")
    for (b, id), v in _kept(loads, "employee_id", lambda r: (r.load_id, r.full_name, r.age, r.dept, r.effective_on)).items():
        add(id, dt.datetime.combine(v[3], dt.time(), utc), (0, b), v[:3], "emp_site_loads")
    want = []
    for id, of in events.items():
        kept = []
        for at in sorted(of):
            if not kept or kept[-1][1] != of[at][1]:
                kept.append((at, *of[at][1:]))
        ends = [k[0] for k in kept[1:]] + [None]
        want += [(id, *v, s, at.replace(tzinfo=None), end and end.replace(tzinfo=None)) for (at, v, s), end in zip(kept, ends, strict=True)]
    assert_same_rows(spark_rows(employee_sources.employee_multi_source_history(spark, folder)), want)


def test_sequence_can_be_an_expression(spark):
    rows = [(1, "2024-01-02", "a"), (1, "2023-05-01", "b"), (1, "no date", "c"), (2, "2024-01-01", None)]
    events = spark.createDataFrame(rows, "k long, written string, v string")
    at = F.try_to_timestamp("written", F.lit("yyyy-MM-dd")).cast("date")
    day = dt.date
    assert_same_rows(spark_rows(apply_changes(events, "k", at, payload=["v"])),
                     [(1, "b", day(2023, 5, 1), day(2024, 1, 2)), (1, "a", day(2024, 1, 2), None), (2, None, day(2024, 1, 1), None)])
    assert [(r.v, r.reason) for r in invalid_events(events, "k", at).collect()] == [("c", "null_sequence")]
    assert_same_rows(spark_rows(apply_changes(events, "k", at, payload=["v"], scd_type=1)), [(1, "a"), (2, None)])


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_timesheets_follow_backdated_changes(spark, scale):
    folder = data_dir(scale)
    got = site_loads.timesheet_fact_rekey(spark, folder)
    con = duck(folder)
    con.register("new_dim", site_loads.dim_backdated_load(spark, folder).toArrow())
    con.register("fact", got.select("entry_id", "id", "work_date", "hours").toArrow())

    def version(dim, value):
        return (f"(SELECT {value} FROM {dim} d WHERE d.id = t.id AND d.valid_from <= t.work_date AND "
                "(d.valid_to IS NULL OR t.work_date < d.valid_to))")

    latest = "max_by({0}, (d.valid_from, d.surrogate_id))"
    columns = ["entry_id", "work_date", "old_surrogate_id", "version_from", "dept"]
    expected = duck_rows(con, f"""
        SELECT entry_id, work_date, {version('dim_employee', latest.format('d.surrogate_id'))} AS old_surrogate_id,
               {version('new_dim', 'max(d.valid_from)')} AS version_from,
               {version('new_dim', "max_by(coalesce(d.dept, '-'), (d.valid_from, d.surrogate_id))")} AS dept
        FROM emp_timesheets t""")
    rows = [(e, w, o, v, d if d is not None or v is None else "-") for e, w, o, v, d in spark_rows(got, columns)]
    assert_same_rows(rows, expected)
    moved = got.where("moved")
    loaded = read_table(spark, folder, "emp_site_loads").select(F.col("employee_id").alias("id"))
    assert moved.count() > 0 and moved.join(loaded, "id", "left_anti").count() == 0
