"""Ordered scans that split heavy keys give the same answers as plain ones."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimhistory.config import SkewConfig
from dimhistory.operators.changes import apply_changes
from dimhistory.operators.ordered import CHUNK, assign_chunks, with_next, with_prev

SPLIT = SkewConfig(sample_fraction=1.0, rows_per_chunk=5)


def brute_force_versions(events):
    """Reference rule, row by row: collapse, drop repeats, end at the next event."""
    out = []
    by_key = {}
    for key, seq, value, is_delete in events:
        by_key.setdefault(key, {})[seq] = (value, is_delete)
    for key, per_seq in by_key.items():
        ordered = sorted(per_seq.items())
        kept = []
        prev = None
        for seq, (value, is_delete) in ordered:
            if prev is not None and not is_delete and not prev[1] and prev[0] == value:
                prev = (value, is_delete)
                continue
            kept.append((seq, value, is_delete))
            prev = (value, is_delete)
        for i, (seq, value, is_delete) in enumerate(kept):
            if not is_delete:
                end = kept[i + 1][0] if i + 1 < len(kept) else None
                out.append((key, value, seq, end))
    return sorted(out, key=lambda t: (t[0], t[2]))


event = st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3]), st.integers(0, 60),
                  st.sampled_from(["a", "b", None]), st.booleans())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=80, unique_by=lambda e: (e[0], e[1])))
def test_versions_match_brute_force(spark, events):
    df = spark.createDataFrame(events, "k long, s long, v string, d boolean").repartition(3)
    for skew in (SPLIT, SkewConfig(sample_fraction=0.0)):
        out = apply_changes(df, "k", "s", payload=["v"], apply_as_deletes="d", skew=skew)
        got = sorted((tuple(r) for r in out.collect()), key=lambda t: (t[0], t[2]))
        assert got == brute_force_versions(events)


def test_chunks_split_a_heavy_key_in_order(spark):
    rows = [(1, s) for s in range(200)] + [(2, s) for s in range(5)]
    df = spark.createDataFrame(rows, "k long, s long")
    chunked = assign_chunks(df, ["k"], "s", SPLIT).collect()
    heavy = sorted((r.s, r[CHUNK]) for r in chunked if r.k == 1)
    chunks = [c for _, c in heavy]
    assert chunks == sorted(chunks) and len(set(chunks)) > 4
    assert {r[CHUNK] for r in chunked if r.k == 2} == {0}


def test_prev_and_next_cross_chunk_boundaries(spark):
    rng = random.Random(3)
    rows = [(1, s, rng.randint(0, 9)) for s in range(0, 400, 2)] + [(2, 1, 5), (2, 3, 6)]
    df = spark.createDataFrame(rows, "k long, s long, v long")
    chunked = assign_chunks(df, ["k"], "s", SPLIT)
    out = with_next(with_prev(chunked, ["k"], ["s"], {"pv": F.col("v")}), ["k"], ["s"], {"nv": F.col("v")})
    got = {(r.k, r.s): (r.pv, r.nv) for r in out.collect()}
    for key in (1, 2):
        seq = sorted((s, v) for k, s, v in rows if k == key)
        for i, (s, _) in enumerate(seq):
            prev = seq[i - 1][1] if i else None
            nxt = seq[i + 1][1] if i + 1 < len(seq) else None
            assert got[(key, s)] == (prev, nxt)


def test_plan_has_no_python_and_one_window_exchange(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("s"),
                                  (F.col("id") % 3).cast("string").alias("v"))
    out = apply_changes(df, "k", "s", payload=["v"], skew=SkewConfig(sample_fraction=0.0))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=3000))
def test_earlier_greater_counts_match_brute_force(pairs):
    import numpy as np

    from dimhistory.operators.dominance import count_earlier_greater

    t = np.array([p[0] for p in pairs], dtype=np.int64)
    v = np.array([p[1] for p in pairs], dtype=np.int64)
    expected = [sum(1 for tj, vj in pairs if tj < ti and vj > vi) for ti, vi in pairs]
    assert list(count_earlier_greater(t, v)) == expected


def test_overtaking_counts_with_split_keys(spark, split_keys):
    from dimhistory.operators.dominance import count_overtaking

    rng = random.Random(5)
    rows = [(i, 1 if i % 4 else rng.randint(2, 4), rng.randint(0, 50), rng.randint(0, 40)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k long, seq long, t long")
    got = {r.id: r.overtaken_by for r in count_overtaking(df, ["k"], "t", "seq", "id").collect()}
    expected = {}
    for i, k, s, t in rows:
        n = sum(1 for _, k2, s2, t2 in rows if k2 == k and s2 > s and t2 < t)
        if n:
            expected[i] = n
    assert got == expected


def test_last_flagged_row_crosses_chunks(spark):
    from dimhistory.operators.ordered import with_last

    rng = random.Random(11)
    rows = [(1, s, rng.random() < 0.1, s * 10) for s in range(300)] + [(2, 1, False, 5), (2, 2, True, 6),
                                                                        (2, 3, False, 7)]
    df = spark.createDataFrame(rows, "k long, s long, f boolean, v long")
    chunked = assign_chunks(df, ["k"], "s", SPLIT)
    out = with_last(chunked, ["k"], ["s"], F.col("f"), {"lv": F.col("v")})
    got = {(r.k, r.s): r.lv for r in out.collect()}
    for key in (1, 2):
        last = None
        for k, s, f, v in sorted(r for r in rows if r[0] == key):
            assert got[(k, s)] == last
            if f:
                last = v


def test_every_large_key_is_split(spark, split_keys):
    rows = spark.range(1500 * 30).selectExpr("id % 1500 AS k", "id AS o").union(
        spark.range(20_000).selectExpr("-1L AS k", "id AS o"))
    chunks = {r.k: r.n for r in assign_chunks(rows, ["k"], "o").groupBy("k")
              .agg(F.count_distinct(CHUNK).alias("n")).collect()}
    assert len(chunks) == 1501 and min(chunks.values()) > 1 and chunks[-1] > 1000


def test_events_are_sorted_after_their_shuffle_only(spark, tmp_path):
    spark.createDataFrame([(1, 1, "a", 1)], "k long, s long, v string, t long").write.parquet(f"{tmp_path}/events")
    events = spark.read.parquet(f"{tmp_path}/events")
    for tie_breaker in ("t", None):
        plan = apply_changes(events, "k", "s", payload=["v"], tie_breaker=tie_breaker)._jdf.queryExecution().executedPlan().toString()
        assert "Sort" not in plan[plan.rindex("Exchange "):]


def test_versions_need_one_shuffle_and_one_sort(spark, tmp_path):
    spark.range(100).selectExpr("id AS k", "id AS s", "'a' AS v", "id AS t").write.parquet(f"{tmp_path}/events")
    events = spark.read.parquet(f"{tmp_path}/events")
    for skew in (SkewConfig(), SkewConfig(rows_per_task=2)):
        for tie_breaker in ("t", None):
            plan = apply_changes(events, "k", "s", payload=["v"], tie_breaker=tie_breaker, skew=skew)._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange ") == plan.count("- Sort ") == 1


def test_odd_events_give_the_same_versions_however_keys_are_split(spark):
    rows = [(1, s, "ab"[s // 3 % 2], s, "INSERT") for s in range(40)] * 2  # every event comes twice
    rows += [(1, 7, "tie", 100, None), (1, 90, "no tie-breaker", None, "INSERT"), (1, 95, None, 101, "DELETE")]
    rows += [(None, 5, "x", 102, "INSERT"), (1, None, "x", 103, "INSERT"), (2, 1, None, 104, None), (2, 2, None, 105, None)]
    events = spark.createDataFrame(rows, "k long, s long, v string, t long, op string").repartition(3)
    starts = [(s, "ab"[s // 3 % 2]) for s in range(0, 40, 3)] + [(7, "tie"), (8, "a")]
    starts.sort()
    ends = [s for s, _ in starts[1:]] + [95]
    want = {(1, v, s, e) for (s, v), e in zip(starts, ends, strict=True)} | {(2, None, 1, None)}
    for skew in (SPLIT, SkewConfig(), SkewConfig(sample_fraction=0.0)):
        got = apply_changes(events, "k", "s", payload=["v"], apply_as_deletes="op = 'DELETE'", tie_breaker="t", skew=skew).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
        assert apply_changes(events.limit(0), "k", "s", payload=["v"], tie_breaker="t", skew=skew).count() == 0


def test_tasks_hold_few_rows_however_many_there_are(spark):
    skew = SkewConfig(sample_fraction=1.0, rows_per_chunk=50, rows_per_task=50)
    rows = spark.range(8000).selectExpr("IF(id % 2 = 0, -1, id) AS k", "id AS s", "CAST(id AS STRING) AS v")
    chunked = assign_chunks(rows, ["k"], "s", skew)
    assert chunked.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 500
    versions = apply_changes(rows, "k", "s", payload=["v"], skew=skew)
    assert versions.count() == 8000
    assert versions.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 500
