"""Merges whose rows match by a range or a free condition, against a nested loop."""

import datetime as dt
import random

import pytest

from dimhistory.operators.merge import (WhenMatchedDelete, WhenMatchedUpdate, WhenNotMatchedBySourceUpdate, WhenNotMatchedInsert,
                                        Within, merge)
from support import assert_same_rows, spark_rows

DAY = dt.date(2024, 1, 1)


def _day(n):
    return None if n is None else DAY + dt.timedelta(n)


CLAUSES = [WhenMatchedDelete("source.label = 'drop'"), WhenMatchedUpdate({"label": "source.label"}),
           WhenNotMatchedInsert({"k": "source.k", "day": "source.first", "label": "source.label"}),
           WhenNotMatchedBySourceUpdate({"label": "'none'"})]


@pytest.mark.parametrize("keyed", [False, True])
def test_value_within_a_range(spark, keyed):
    rng = random.Random(5)
    target = [(rng.randrange(3), _day(rng.choice([None, *range(-40, 400)])), "old") for _ in range(300)]
    target += target[:5]
    cuts = sorted(rng.sample(range(-20, 350), 24))
    ranges = [(k, _day(a), _day(b), f"{k}-{a}") for k in (range(3) if keyed else [1])
              for a, b in zip(cuts[k % 2::2], [*cuts[k % 2 + 1::2], None])]
    ranges += [(1, _day(50), _day(50), "empty"), (1, None, _day(9), "no start"), (2 if keyed else 1, _day(-30), _day(-25), "drop")]
    want, used = [], set()
    for k, day, _ in target:
        hits = [i for i, (rk, a, b, _) in enumerate(ranges)
                if (rk == k or not keyed) and day and a and a <= day and (b is None or day < b)]
        assert len(hits) <= 1
        used |= set(hits)
        label = ranges[hits[0]][3] if hits else "none"
        want += [(k, day, label)] if label != "drop" else []
    want += [(k, a, label) for i, (k, a, _, label) in enumerate(ranges) if i not in used]
    t = spark.createDataFrame(target, "k int, day date, label string")
    s = spark.createDataFrame(ranges, "k int, first date, end date, label string")
    got = merge(t, s, ["k"] if keyed else [], CLAUSES, within=Within("target.day", "source.first", "source.end"))
    assert_same_rows(spark_rows(got), want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_range_of_the_target_holds_a_source_value(spark):
    edge = 2 ** 62
    t = spark.createDataFrame([(-edge, -3, "a"), (-3, 5, "b"), (5, None, "c")], "low long, high long, label string")
    s = spark.createDataFrame([(-4, "x"), (edge, "y"), (None, "z")], "at long, label string")
    got = merge(t, s, [], [WhenMatchedUpdate({"label": "source.label"})], within=Within("source.at", "target.low", "target.high"))
    assert_same_rows(spark_rows(got), [(-edge, -3, "x"), (-3, 5, "b"), (5, None, "y")])
    twice = s.union(spark.createDataFrame([(7, "w")], "at long, label string"))
    with pytest.raises(Exception, match="several source rows"):
        merge(t, twice, [], [WhenMatchedDelete()], within=Within("source.at", "target.low", "target.high")).collect()


def test_keys_with_a_further_condition(spark):
    t = spark.createDataFrame([(1, 5), (2, 5), (None, 5)], "k long, v long")
    s = spark.createDataFrame([(1, 4), (1, 9), (2, 5), (None, 9)], "k long, v long")
    got = merge(t, s, ["k"], [WhenMatchedUpdate(), WhenNotMatchedInsert()], condition="source.v > target.v")
    assert_same_rows(spark_rows(got), [(1, 9), (2, 5), (None, 5), (1, 4), (2, 5), (None, 9)])
    with pytest.raises(ValueError, match="key columns or a range"):
        merge(t, s, [], [WhenMatchedUpdate()], condition="source.v > target.v")
