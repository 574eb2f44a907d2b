"""MERGE clause semantics against a row-by-row version of the rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimhistory.operators import merge as m

value = st.one_of(st.none(), st.integers(0, 5))
table = st.dictionaries(st.integers(0, 8), value, max_size=8)

CLAUSES = {
    "update_if_greater": (m.WhenMatchedUpdate(set={"v": "source.v"}, condition="source.v > target.v"),
                          "matched", lambda t, s: t is not None and s is not None and s > t, "update"),
    "update_all": (m.WhenMatchedUpdate(), "matched", lambda t, s: True, "update"),
    "delete_if_null": (m.WhenMatchedDelete(condition="source.v IS NULL"), "matched",
                       lambda t, s: s is None, "delete"),
    "insert_if_small": (m.WhenNotMatchedInsert(condition="source.v < 3"), "insert",
                        lambda t, s: s is not None and s < 3, "insert"),
    "insert_all": (m.WhenNotMatchedInsert(), "insert", lambda t, s: True, "insert"),
    "delete_missing_if_big": (m.WhenNotMatchedBySourceDelete(condition="target.v >= 3"), "by_source",
                              lambda t, s: t is not None and t >= 3, "delete"),
    "bump_missing": (m.WhenNotMatchedBySourceUpdate(set={"v": "target.v + 10"}), "by_source",
                     lambda t, s: True, "bump"),
}


def expected(target, source, names):
    out = {}
    for key in set(target) | set(source):
        in_t, in_s = key in target, key in source
        group = "matched" if in_t and in_s else ("insert" if in_s else "by_source")
        t, s = target.get(key), source.get(key)
        action = None
        for name in names:
            _, kind, cond, act = CLAUSES[name]
            if kind == group and cond(t, s):
                action = act
                break
        if action == "update":
            out[key] = s
        elif action == "insert":
            out[key] = s
        elif action == "bump":
            out[key] = None if t is None else t + 10
        elif action == "delete":
            continue
        elif in_t:
            out[key] = t
    return sorted(out.items())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(table, table, st.lists(st.sampled_from(sorted(CLAUSES)), min_size=1, max_size=4, unique=True))
def test_merge_matches_row_rules(spark, target, source, names):
    schema = "k long, v long"
    tgt = spark.createDataFrame(sorted(target.items()), schema)
    src = spark.createDataFrame(sorted(source.items()), schema)
    out = m.merge(tgt, src, ["k"], [CLAUSES[n][0] for n in names])
    assert sorted(tuple(r) for r in out.collect()) == expected(target, source, names)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(table, st.lists(st.tuples(st.integers(0, 8), value), max_size=10),
       st.sampled_from(["insert_all", "insert_if_small", "delete_missing_if_big"]))
def test_repeated_source_keys_under_another_name(spark, target, source, name):
    tgt = spark.createDataFrame(sorted(target.items()), "k long, v long")
    src = spark.createDataFrame(source, "id long, v long")
    clause = {"insert_all": m.WhenNotMatchedInsert(values={"k": "source.id", "v": "source.v"}),
              "insert_if_small": m.WhenNotMatchedInsert(values={"k": "source.id"}, condition="source.v < 3")}
    keys = {k for k, _ in source}
    want = [(k, v) for k, v in target.items() if name[0] == "i" or k in keys or v is None or v < 3]
    want += [(k, v if name == "insert_all" else None) for k, v in source if k not in target
             and (name == "insert_all" or name == "insert_if_small" and v is not None and v < 3)]
    out = m.merge(tgt, src, {"k": "id"}, [clause.get(name, CLAUSES[name][0])])
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, want))


def test_upsert_accepts_a_repeated_key_without_a_target_row(spark):
    tgt, src = (spark.createDataFrame(rows, "k long, v long") for rows in ([(1, 1)], [(1, 5), (2, 6), (2, 7)]))
    out = m.merge(tgt, src, ["k"], [m.WhenMatchedUpdate(), m.WhenNotMatchedInsert()])
    assert sorted(map(tuple, out.collect())) == [(1, 5), (2, 6), (2, 7)]
