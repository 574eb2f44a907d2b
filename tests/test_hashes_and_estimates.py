"""Hash columns against an independent XXH64, and estimates against their stated bounds."""

import math
import struct

import xxhash
from pyspark.sql import functions as F

from dimhistory.plans import dimension, employees, feeds, users
from support import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= (1 << 63) else value


def _escaped_text(values) -> str:
    parts = []
    for v in values:
        if v is None:
            parts.append("\\N")
        else:
            parts.append(str(v).replace("\\", "\\\\").replace("~", "\\~"))
    return "~".join(parts)


def _row_hash(values) -> int:
    return _signed(xxhash.xxh64_intdigest(_escaped_text(values).encode("utf-8"), seed=42))


def _version_key(key, micros) -> int:
    seed = 42
    for value in (key, micros):
        if value is not None:
            seed = xxhash.xxh64_intdigest(struct.pack("<q", value), seed=seed)
    return _signed(seed)


def test_row_hash_values(spark):
    rows = employees.row_hash(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        assert r.hash == _row_hash((r.name, r.age, r.dept))


def test_row_hash_example(spark):
    df = spark.createDataFrame([("Matt", 6, None)], "name string, age long, dept string")
    got = df.select(employees.hashing.row_hash(["name", "age", "dept"])).first()[0]
    assert got == _signed(xxhash.xxh64_intdigest(b"Matt~6~\\N", seed=42))


def test_version_key_values(spark):
    df = feeds.hash_surrogate_key(spark, data_dir("odd")).withColumn("micros", F.unix_micros("sys_edit_dt"))
    for r in df.collect():
        assert r.surrogate_id1 == _version_key(r.id, r.micros)


def test_batch_load_columns_and_hashes(spark):
    folder = data_dir("sf0.01")
    df = employees.employee_dim_batch_load(spark, folder)
    columns = [c for c in df.columns if c != "hash"]
    expected = duck_rows(duck(folder), employees.EMPLOYEE_DIM_BATCH_LOAD_WITHOUT_HASH_SQL)
    assert_same_rows(spark_rows(df, columns), expected, "batch load")
    for r in df.collect():
        assert r.hash == _row_hash((r.name, r.age, r.dept))


def test_new_versions_columns(spark):
    folder = data_dir("sf0.01")
    df = employees.scd2_new_versions(spark, folder)
    columns = [c for c in df.columns if c != "hash"]
    expected = duck_rows(duck(folder), employees.SCD2_NEW_VERSIONS_WITHOUT_HASH_SQL)
    assert_same_rows(spark_rows(df, columns), expected, "new versions")


def test_initial_load(spark):
    folder = data_dir("sf0.001")
    df = employees.scd2_initial_load(spark, folder)
    rows = df.collect()
    master = [r for r in spark.read.parquet(f"{folder}/emp_master.parquet").collect() if r.name is not None]
    assert sorted(r.id for r in rows) == sorted(r.id for r in master)
    assert len({r.surrogate_id for r in rows}) == len(rows)
    assert all(r.is_current and r.valid_to is None and str(r.valid_from) == "2023-01-01" for r in rows)
    assert all(r.hash == _row_hash((r.name, r.age, r.dept)) for r in rows)


def test_feed_stream_dimension_without_key_matches_sql(spark):
    from dimhistory.plans import streams

    folder = data_dir("sf0.01")
    df = streams.employee_feed_dim_stream(spark, folder)
    columns = ["id", "name", "age", "dept", "__START_AT", "__END_AT"]
    expected = [r[:4] + r[5:] for r in duck_rows(duck(folder), feeds.FEED_DIM_BY_EDIT_TIME_WITHOUT_KEY_SQL)]
    assert_same_rows(spark_rows(df, columns), expected, "feed dimension")
    with_micros = df.withColumn("m", F.unix_micros("__START_AT")).collect()
    assert all(r.surrogate_id1 == _version_key(r.id, r.m) for r in with_micros)


def test_distinct_users_estimate_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.day: r.users_estimate for r in users.cdc_daily_distinct_users_approx(spark, folder).collect()}
    exact = dict(duck(folder).sql(users.CDC_DAILY_DISTINCT_USERS_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert (got[day] == 0) if n == 0 else abs(got[day] - n) <= 0.05 * n


def test_duration_quantiles_ranks(spark):
    folder = data_dir("sf0.01")
    rows = dimension.dim_version_duration_quantiles(spark, folder).collect()
    dim = spark.read.parquet(f"{folder}/dim_employee.parquet").where("valid_to IS NOT NULL").collect()
    by_dept = {}
    for r in dim:
        by_dept.setdefault(r.dept, []).append((r.valid_to - r.valid_from).days)
    assert {r.dept for r in rows} == set(by_dept)
    for r in rows:
        lengths = sorted(by_dept[r.dept])
        n = len(lengths)
        assert r.versions == n
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert value in lengths
            lo = lengths.index(value) + 1
            hi = n - lengths[::-1].index(value)
            target = q * n
            nearest = min(abs(k - target) for k in range(lo, hi + 1))
            assert nearest <= max(1.0, math.ceil(0.01 * n))
