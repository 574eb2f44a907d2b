"""Small hand-built cases: batch loads, change streams with deletes, merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimhistory.functions.hashing import row_hash
from dimhistory.functions.schema import enforce_not_null
from dimhistory.operators import merge as m
from dimhistory.operators.changes import apply_changes, invalid_events
from dimhistory.operators.scd2 import initial_load, scd2_merge

D = dt.date


def _seed(spark):
    rows = spark.createDataFrame([(22, "Matt", 6), (33, "John", 10)], "id long, name string, age long")
    return initial_load(rows, ["id"], ["name", "age"], D(2023, 1, 1))


def _batch(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, age long")


def _dim_rows(df):
    return sorted((r.surrogate_id, r.id, r.name, r.age, r.valid_from, r.valid_to, r.is_current, r.hash)
                  for r in df.collect())


def test_batch_load(spark):
    dim = _seed(spark)
    out = scd2_merge(dim, _batch(spark, [(33, "John", 11), (44, "Mary", 20), (55, "Ben", 30)]),
                     ["id"], ["name", "age"], D(2024, 11, 15))
    assert _dim_rows(out) == [
        (1, 22, "Matt", 6, D(2023, 1, 1), None, True, 5033308936758553879),
        (2, 33, "John", 10, D(2023, 1, 1), D(2024, 11, 15), False, 5830304989413650720),
        (3, 33, "John", 11, D(2024, 11, 15), None, True, 8928100439212155674),
        (4, 44, "Mary", 20, D(2024, 11, 15), None, True, 3238042516230510087),
        (5, 55, "Ben", 30, D(2024, 11, 15), None, True, -8163180734891473079),
    ]


@pytest.fixture
def loaded(spark):
    return scd2_merge(_seed(spark), _batch(spark, [(33, "John", 11), (44, "Mary", 20), (55, "Ben", 30)]),
                      ["id"], ["name", "age"], D(2024, 11, 15)).checkpoint()


def test_reloading_a_batch_changes_nothing(spark, loaded):
    again = scd2_merge(loaded, _batch(spark, [(33, "John", 11), (44, "Mary", 20), (55, "Ben", 30)]),
                       ["id"], ["name", "age"], D(2024, 12, 1))
    assert _dim_rows(again) == _dim_rows(loaded)
    empty = scd2_merge(loaded, _batch(spark, []), ["id"], ["name", "age"], D(2024, 12, 1))
    assert _dim_rows(empty) == _dim_rows(loaded)


@pytest.mark.parametrize("row", [(33, "John", 10), (44, "Mary", None), (33, "John~11", None)])
def test_changes_open_new_versions(spark, loaded, row):
    out = scd2_merge(loaded, _batch(spark, [row]), ["id"], ["name", "age"], D(2025, 1, 1))
    versions = [r for r in out.collect() if r.id == row[0]]
    current = [r for r in versions if r.is_current]
    assert len(current) == 1 and (current[0].name, current[0].age) == row[1:]
    assert current[0].valid_from == D(2025, 1, 1)
    assert len(versions) == len([r for r in loaded.collect() if r.id == row[0]]) + 1


def test_same_day_change_leaves_zero_length_version(spark, loaded):
    out = scd2_merge(loaded, _batch(spark, [(55, "Ben", 31)]), ["id"], ["name", "age"], D(2024, 11, 15))
    ben = sorted(((r.valid_from, r.valid_to, r.age) for r in out.collect() if r.id == 55), key=lambda t: t[2])
    assert ben == [(D(2024, 11, 15), D(2024, 11, 15), 30), (D(2024, 11, 15), None, 31)]


def test_null_required_value_fails_the_write(spark, loaded, tmp_path):
    out = enforce_not_null(scd2_merge(loaded, _batch(spark, [(33, None, 12)]), ["id"], ["name", "age"],
                                      D(2025, 1, 1)), ["name"])
    with pytest.raises(Exception):
        out.write.parquet(str(tmp_path / "dim"))
    assert not (tmp_path / "dim" / "_SUCCESS").exists()


def test_duplicate_batch_key_is_rejected(spark, loaded):
    with pytest.raises(Exception):
        scd2_merge(loaded, _batch(spark, [(33, "John", 12), (33, "John", 13)]), ["id"], ["name", "age"],
                   D(2025, 1, 1)).collect()


def test_hash_escapes_separator_and_null(spark):
    df = spark.createDataFrame([("John~10", None), ("John", "10"), ("a\\", "~b"), ("a\\~", "b")],
                               "name string, age string")
    hashes = [r[0] for r in df.select(row_hash(["name", "age"])).collect()]
    assert len(set(hashes)) == 4


# Change events of user accounts arriving in three micro-batches, with late
# events, deletes before inserts, a returning value and a redelivery.
CDC_EVENTS = [
    (1, 1, 1, "INSERT", "Oslo"), (1, 1, 5, "UPDATE", "Oslo"), (1, 2, 1, "INSERT", "Lima"),
    (1, 3, 4, "DELETE", None), (2, 1, 3, "UPDATE", "Rome"), (2, 2, 2, "DELETE", None),
    (2, 3, 2, "INSERT", "Pune"), (3, 2, 6, "INSERT", "Lima"), (3, 1, 3, "UPDATE", "Rome"),
    (3, 4, 1, "INSERT", None),
]
CDC_SCHEMA = "batch int, userId long, sequenceNum long, operation string, city string"
TYPE2 = [(1, "Oslo", 1, 3), (1, "Rome", 3, 5), (1, "Oslo", 5, None), (2, "Lima", 1, 2),
         (2, "Lima", 6, None), (3, "Pune", 2, 4), (4, None, 1, None)]


def _by_start(row):
    return row[0], row[2]


def cdc(spark):
    return spark.createDataFrame(CDC_EVENTS, CDC_SCHEMA).drop("batch")


def test_cdc_type2(spark):
    out = apply_changes(cdc(spark), "userId", "sequenceNum", apply_as_deletes="operation = 'DELETE'",
                        except_columns=["operation"])
    assert sorted((tuple(r) for r in out.collect()), key=_by_start) == sorted(TYPE2, key=_by_start)


def test_cdc_type2_with_split_keys(spark, split_keys):
    test_cdc_type2(spark)


def test_cdc_type1(spark):
    out = apply_changes(cdc(spark), "userId", "sequenceNum", apply_as_deletes="operation = 'DELETE'",
                        except_columns=["operation"], scd_type=1)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "Oslo"), (2, "Lima"), (4, None)]


def test_cdc_tie_without_tie_breaker_fails(spark):
    events = cdc(spark).unionByName(spark.createDataFrame([(1, 3, "UPDATE", "Bern")],
                                                          "userId long, sequenceNum long, operation string, city string"))
    with pytest.raises(Exception):
        apply_changes(events, "userId", "sequenceNum", apply_as_deletes="operation = 'DELETE'",
                      except_columns=["operation"]).collect()


def test_cdc_null_key_is_set_aside(spark):
    events = cdc(spark).unionByName(spark.createDataFrame([(None, 9, "INSERT", "Kyiv")],
                                                          "userId long, sequenceNum long, operation string, city string"))
    bad = invalid_events(events, "userId", "sequenceNum").collect()
    assert [(r.city, r.reason) for r in bad] == [("Kyiv", "null_key")]


# The employee source table's change feed: three inserts, three updates.
FEED = [
    (33, "John", 10, "2023-01-01", "insert", 1), (33, "John", 10, "2023-01-01", "update_preimage", 2),
    (33, "John", 11, "2024-11-15", "update_postimage", 2), (44, "Mary", 20, "2024-11-15", "insert", 3),
    (55, "Ben", 30, "2024-11-15", "insert", 3), (33, "John", 11, "2024-11-15", "update_preimage", 4),
    (33, "John", 70, "2026-11-15", "update_postimage", 4), (66, "Mike", 40, "2028-11-15", "insert", 5),
    (44, "Mary", 20, "2024-11-15", "update_preimage", 6), (44, "Mary", 25, "2030-11-15", "update_postimage", 6),
]


def test_feed_dimension_with_version_keys(spark):
    feed = (spark.createDataFrame(FEED, "id int, name string, age int, d string, _change_type string, "
                                        "_commit_version long")
            .withColumn("sys_edit_dt", F.to_timestamp("d")).drop("d")
            .withColumn("surrogate_id1", F.xxhash64("id", "sys_edit_dt")))
    out = apply_changes(feed, "id", "sys_edit_dt", except_columns=["_commit_version"])
    got = sorted((r["id"], r["age"], r["surrogate_id1"], r["__START_AT"].date(),
                  r["__END_AT"] and r["__END_AT"].date()) for r in out.collect())
    assert got == [
        (33, 10, 8618599259774045279, D(2023, 1, 1), D(2024, 11, 15)),
        (33, 11, 6436927498517587990, D(2024, 11, 15), D(2026, 11, 15)),
        (33, 70, 7117575756516296377, D(2026, 11, 15), None),
        (44, 20, -5039156369326003900, D(2024, 11, 15), D(2030, 11, 15)),
        (44, 25, -1835864220309200049, D(2030, 11, 15), None),
        (55, 30, 1241188074366253644, D(2024, 11, 15), None),
        (66, 40, 6660638004357105037, D(2028, 11, 15), None),
    ]
    second = out.select(F.xxhash64("id", "__START_AT").alias("k2"), "surrogate_id1").collect()
    assert all(r.k2 == r.surrogate_id1 for r in second)


@pytest.fixture
def sides(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "key long, value string")
    source = spark.createDataFrame([(2, "B"), (3, None), (4, "d")], "key long, value string")
    return target, source


MERGES = [
    ([m.WhenMatchedUpdate(set={"value": "source.value"}, condition="target.value <> source.value")],
     [(1, "a"), (2, "B"), (3, "c")]),
    ([m.WhenMatchedUpdate()], [(1, "a"), (2, "B"), (3, None)]),
    ([m.WhenNotMatchedInsert()], [(1, "a"), (2, "b"), (3, "c"), (4, "d")]),
    ([m.WhenNotMatchedBySourceDelete()], [(2, "b"), (3, "c")]),
    ([m.WhenMatchedDelete()], [(1, "a")]),
    ([m.WhenMatchedUpdate(), m.WhenNotMatchedInsert()], [(1, "a"), (2, "B"), (3, None), (4, "d")]),
    ([m.WhenMatchedUpdate(), m.WhenNotMatchedInsert(), m.WhenNotMatchedBySourceDelete()],
     [(2, "B"), (3, None), (4, "d")]),
]


@pytest.mark.parametrize("clauses,expected", MERGES)
def test_merge_clauses(sides, clauses, expected):
    target, source = sides
    out = m.merge(target, source, ["key"], clauses)
    assert sorted(tuple(r) for r in out.collect()) == expected


def test_merge_duplicate_source_key_fails(spark, sides):
    target, source = sides
    doubled = source.unionByName(spark.createDataFrame([(2, "X")], "key long, value string"))
    with pytest.raises(Exception, match="several source rows"):
        m.merge(target, doubled, ["key"], [m.WhenMatchedUpdate()]).collect()


def test_first_applicable_clause_wins(sides):
    target, source = sides
    clauses = [m.WhenMatchedDelete(condition="source.value IS NULL"),
               m.WhenMatchedUpdate(set={"value": F.upper(F.col("target.value"))})]
    out = m.merge(target, source, ["key"], clauses)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "B")]


def test_update_where_reads_old_values(spark):
    df = spark.createDataFrame([(1, "LOGISTICS", 30), (2, None, 40), (3, "ENG", None)],
                               "id long, dept string, age long")
    out = m.update_where(df, "dept = 'LOGISTICS'", {"dept": F.lit("OPS"), "age": "age + 1"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "OPS", 31), (2, None, 40), (3, "ENG", None)]


def test_apply_snapshots_history_and_state(spark):
    from dimhistory.operators.snapshots import apply_snapshots

    schema = "k long, v string"
    snaps = [(1, spark.createDataFrame([(1, "a"), (2, "b")], schema)),
             (2, spark.createDataFrame([(1, "a"), (3, "c")], schema)),
             (3, spark.createDataFrame([(1, "x"), (2, "b")], schema))]
    history = sorted((tuple(r) for r in apply_snapshots(snaps, ["k"]).collect()), key=lambda t: (t[0], t[2]))
    assert history == [(1, "a", 1, 3), (1, "x", 3, None), (2, "b", 1, 2), (2, "b", 3, None), (3, "c", 2, 3)]
    state = sorted(tuple(r) for r in apply_snapshots(snaps, ["k"], scd_type=1).collect())
    assert state == [(1, "x"), (2, "b")]
    closed = apply_snapshots([*snaps, (4, spark.createDataFrame([], schema))], ["k"]).collect()
    assert all(r["__END_AT"] is not None for r in closed)


def test_batch_older_than_dimension_fails(spark, loaded):
    with pytest.raises(Exception):
        scd2_merge(loaded, _batch(spark, [(77, "Zoe", 5)]), ["id"], ["name", "age"], D(2024, 1, 1)).collect()
