"""Loads into a dimension against plain versions that go row by row."""

import datetime as dt
import uuid
from collections import defaultdict
from pathlib import Path

import pytest

from dimhistory.plans import batches, employees, site_loads
from dimhistory.sources.tables import read_table
from support import assert_same_rows, data_dir, spark_rows


@pytest.fixture
def run_root(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/tests/{uuid.uuid4().hex}"


def _clean(rows, extra=()):
    """Rows by id, without those that lack an id or name or differ in an id."""
    given = defaultdict(set)
    for r in rows:
        if r.id is not None and r.name is not None:
            given[r.id].add((r.name, r.age, r.dept, *[r[c] for c in extra]))
    return {i: next(iter(v)) for i, v in sorted(given.items()) if len(v) == 1}


def _utc_day(rows):
    return min(r.extracted_at for r in rows).astimezone(dt.timezone.utc).date()


class Plain:
    """A dimension as a list of rows [id, name, age, dept, valid_from, valid_to, is_current, old surrogate id]."""

    def __init__(self, dim):
        self.rows = [[r.id, r.name, r.age, r.dept, r.valid_from, r.valid_to, r.is_current, r.surrogate_id] for r in dim]

    def current(self, key):
        return next((r for r in self.rows if r[0] == key and r[6]), None)

    def open(self, key, values, day):
        old = self.current(key)
        if old:
            old[5], old[6] = day, False
        self.rows.append([key, *values, day, None, True, None])


def _compare(got, plain, extra=()):
    """Rows are equal but for new surrogate ids, which are unique and above all old ones."""
    old = {r[7] for r in plain if r[7] is not None}
    new = [r.surrogate_id for r in got if r.surrogate_id not in old]
    assert len(set(new)) == len(new) and min(new) > max(old)
    assert_same_rows([(r.id, r.name, r.age, r.dept, r.valid_from, r.valid_to, r.is_current,
                       r.surrogate_id if r.surrogate_id in old else None, *[r[c] for c in extra]) for r in got],
                     [tuple(r) for r in plain])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_backdated_rows_split_the_version_valid_then(spark, scale):
    folder = data_dir(scale)
    plain = Plain(read_table(spark, folder, "dim_employee").collect())
    loads = site_loads.site_rows(read_table(spark, folder, "emp_site_loads")).collect()
    old_top = max(r[7] for r in plain.rows)
    for load in sorted({r.batch_id for r in loads}):
        top = old_top + load * 10**6
        for n, (key, (*values, day)) in enumerate(_clean([r for r in loads if r.batch_id == load], ["effective_on"]).items()):
            mine = [r for r in plain.rows if r[0] == key]
            valid = [r for r in mine if r[4] <= day and (r[5] is None or r[5] > day)]
            if valid:
                hit = max(valid, key=lambda r: (r[4], r[7]))
                if hit[1:4] == values:
                    continue
                end, hit[5], hit[6] = hit[5], day, False
            else:
                end = min((r[4] for r in mine if r[4] > day), default=None)
            plain.rows.append([key, *values, day, end, end is None, top + n])
    for r in plain.rows:
        r[7] = None if r[7] > old_top else r[7]
    _compare(site_loads.dim_backdated_load(spark, folder).collect(), plain.rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_names_are_corrected_in_all_versions(spark, scale):
    folder = data_dir(scale)
    plain = Plain(read_table(spark, folder, "dim_employee").collect())
    updates = read_table(spark, folder, "emp_updates").collect()
    for b in sorted({r.batch_id for r in updates}):
        batch = [r for r in updates if r.batch_id == b]
        of = defaultdict(list)
        for r in plain.rows:
            of[r[0]].append(r)
        for key, (name, age, dept) in _clean(batch).items():
            for r in of[key]:
                r[1] = name
            old = next((r for r in of[key] if r[6]), None)
            if old is None or old[2:4] != [age, dept]:
                if old:
                    old[5], old[6] = _utc_day(batch), False
                plain.rows.append([key, name, age, dept, _utc_day(batch), None, True, None])
    _compare(employees.employee_dim_name_correction_load(spark, folder).collect(), plain.rows)


def test_loads_rewrite_only_their_buckets(spark, run_root):
    folder = data_dir("sf0.01")
    dim = read_table(spark, folder, "dim_employee")
    loads = site_loads.site_rows(read_table(spark, folder, "emp_site_loads"))
    rows = loads.collect()
    plain, last = Plain(dim.collect()), {}

    def files(table):
        return {(p.parent.name, p.name, p.stat().st_mtime_ns) for p in Path(table.path).glob("*/*.parquet")}

    first = site_loads.load_into_buckets(spark, dim, loads.where("batch_id <= 2"), run_root)
    before = files(first)
    table = site_loads.load_into_buckets(spark, dim, loads, run_root)
    for load in (1, 2, 3, 4):
        batch = [r for r in rows if r.batch_id == load]
        for key, values in _clean(batch).items():
            old = plain.current(key)
            if old is None or tuple(old[1:4]) != values:
                plain.open(key, values, _utc_day(batch))
                last[key // 10_000] = load
    want = [[*r, r[0] // 10_000, last.get(r[0] // 10_000)] for r in plain.rows]
    _compare(table.read().collect(), want, ["bucket", "last_load"])
    rewritten = {f"bucket={b}" for b, load in last.items() if load > 2}
    untouched = {f for f in before if f[0] not in rewritten}
    assert untouched and untouched <= files(table)
    again = files(table)
    repeated = loads.where("batch_id = 4").unionByName(loads)
    assert batches.batch_ids(repeated) == [1, 2, 3, 4]
    site_loads.load_into_buckets(spark, dim, repeated.unionByName(loads.where("batch_id = 4").selectExpr(
        "5L batch_id", *[c for c in loads.columns if c != "batch_id"])), run_root)
    assert files(table) == again
    assert table.read().where("last_load = 5").count() == 0
