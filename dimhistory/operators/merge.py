"""MERGE and UPDATE on DataFrames.

``merge`` applies ordered clauses the way SQL MERGE does:

* the sides are aliased ``target`` and ``source``; conditions and
  assignments may use ``target.col`` and ``source.col`` (SQL text or Column);
* within each group of clauses (matched, not matched, not matched by
  source) the first clause whose condition is true wins; a NULL condition is
  not true; with no applicable clause a target row stays and a source row is
  ignored;
* keys match with ``=``, so NULL keys never match;
* assignments read the pre-merge values; a source NULL overwrites a value;
* several source rows matching one target row is an error when a matched
  clause exists.

Join choice: without insert clauses a left join is enough, which lets the
optimizer broadcast a small source; with inserts a full outer join keeps one
shuffle of each side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.config import pin
from dimhistory.operators.ranges import number_of, range_blocks, value_blocks

_T = "__dh_in_target"
_S = "__dh_in_source"
_N = "__dh_source_rows"
_ACTION = "__dh_action"
_ID = "__dh_row"
_BLOCK = "__dh_block"

Expr = Column | str


def _expr(e: Expr | None) -> Column | None:
    if e is None or isinstance(e, Column):
        return e
    return F.expr(e)


@dataclass(frozen=True)
class WhenMatchedUpdate:
    set: Mapping[str, Expr] | None = None  # None means every column from the source
    condition: Expr | None = None


@dataclass(frozen=True)
class WhenMatchedDelete:
    condition: Expr | None = None


@dataclass(frozen=True)
class WhenNotMatchedInsert:
    values: Mapping[str, Expr] | None = None  # None means every column from the source
    condition: Expr | None = None


@dataclass(frozen=True)
class WhenNotMatchedBySourceUpdate:
    set: Mapping[str, Expr] = field(default_factory=dict)
    condition: Expr | None = None


@dataclass(frozen=True)
class WhenNotMatchedBySourceDelete:
    condition: Expr | None = None


@dataclass(frozen=True)
class Within:
    """Rows match where ``value`` lies from ``start`` to before ``end``; a NULL ``end`` is open.

    ``value`` is a column of one side and the other two are of the other, as in
    ``Within("target.day", "source.first_day", "source.end_day")``.
    """

    value: str
    start: str
    end: str


MATCHED = (WhenMatchedUpdate, WhenMatchedDelete)
NOT_MATCHED = (WhenNotMatchedInsert,)
BY_SOURCE = (WhenNotMatchedBySourceUpdate, WhenNotMatchedBySourceDelete)


def _resolve(spark: SparkSession, side: DataFrame | str) -> DataFrame:
    return spark.read.table(side) if isinstance(side, str) else side


def merge(target: DataFrame | str, source: DataFrame | str, on: Sequence[str] | Mapping[str, str],
          clauses: Sequence[object], spark: SparkSession | None = None, within: Within | None = None,
          condition: Expr | None = None) -> DataFrame:
    """Return the target after applying MERGE ``clauses``; columns keep target order.

    ``on`` names the key columns, or maps target columns to source columns.
    ``within`` matches a value with a range, with or without keys, and
    ``condition`` is any further condition on a pair of rows; one of ``on`` and
    ``within`` is needed, as rows are never paired at random. A
    target row that several source rows match fails the job if a matched clause
    could change it; source keys without a target row may repeat, and each such
    row is inserted.
    """
    if isinstance(target, DataFrame):
        spark = spark or target.sparkSession
    elif isinstance(source, DataFrame):
        spark = spark or source.sparkSession
    tgt, src = _resolve(spark, target), _resolve(spark, source)
    keys = dict(on) if isinstance(on, Mapping) else {k: k for k in on}
    has_matched = any(isinstance(c, MATCHED) for c in clauses)
    if within is not None or condition is not None:
        return _merge_pairs(tgt, src, keys, clauses, has_matched, within, _expr(condition))

    def key_equal(left: str, right: str) -> Column:
        return reduce(lambda a, b: a & b, [F.col(f"{left}.{t}") == F.col(f"{right}.{s}") for t, s in keys.items()])

    # One source row per key, so that a target row is never repeated.
    grouped = (src.groupBy(*[F.col(s).alias(f"{_S}{i}") for i, s in enumerate(keys.values())])
               .agg(F.first(F.struct(*src.columns)).alias(_S), F.count(F.lit(1)).alias(_N)))
    single = F.col(_N) == 1
    flag = F.when(single, True).otherwise(
        F.raise_error(F.lit(f"several source rows match one target row on {list(keys)}")).cast("boolean")
        if has_matched else F.lit(True))
    one_each = grouped.select(*[F.col(f"{_S}.{c}").alias(c) for c in src.columns], F.col(_N)).alias("source")
    t = tgt.withColumn(_T, F.lit(True)).alias("target")
    matched = t.join(one_each, key_equal("target", "source"), "left").withColumn(
        _S, F.when(F.col(_N).isNotNull(), flag))
    result = _apply(matched, tgt, src, clauses)
    if any(isinstance(c, NOT_MATCHED) for c in clauses):
        present = tgt.select(*[F.col(k) for k in keys]).distinct().withColumn(_T, F.lit(True)).alias("present")
        new = (src.alias("source").join(present, key_equal("present", "source"), "left_anti").alias("source")
               .join(tgt.limit(0).withColumn(_T, F.lit(True)).alias("target"), F.lit(False), "left")
               .withColumn(_S, F.lit(True)))
        result = result.union(_apply(new, tgt, src, clauses))
    return result


def _with_blocks(sides: Mapping[str, DataFrame], within: Within) -> dict[str, DataFrame]:
    """Both sides repeated for each block of their range or value, so that matching rows share one block."""
    (one, value), (other, start), (also, end) = [c.split(".", 1) for c in (within.value, within.start, within.end)]
    if other != also or {one, other} != set(sides):
        raise ValueError("a range needs its value on one side and its start and end on the other")
    (first, largest), (last, _), (number, needed) = (
        number_of(sides[other], start), number_of(sides[other], end), number_of(sides[one], value))
    if needed != largest:
        raise TypeError(f"{within.value} and {within.start} differ in type")
    ranges = sides[other].withColumn(_BLOCK, F.explode(range_blocks(first, last, largest)))
    sizes = sorted(r[0] for r in ranges.select(f"{_BLOCK}.size").distinct().collect())  # 63 at most
    values = sides[one].where(F.col(value).isNotNull()).withColumn(_BLOCK, F.explode(value_blocks(number, sizes or [0])))
    return {other: ranges, one: values}


def _merge_pairs(tgt: DataFrame, src: DataFrame, keys: Mapping[str, str], clauses: Sequence[object], has_matched: bool,
                 within: Within | None, condition: Column | None) -> DataFrame:
    """``merge`` where equal keys alone do not say which rows match: finds the pairs first, by row number."""
    if not keys and within is None:
        raise ValueError("a merge needs key columns or a range")
    # Row numbers depend on the order of reading, so they are stored before they are used twice.
    sides = {"target": pin(tgt.withColumns({_T: F.lit(True), _ID: F.monotonically_increasing_id()})),
             "source": pin(src.withColumn(_ID, F.monotonically_increasing_id()))}
    both = _with_blocks(sides, within) if within else sides
    equal = [F.col(f"target.{t}") == F.col(f"source.{s}") for t, s in keys.items()]
    equal += [F.col(f"target.{_BLOCK}") == F.col(f"source.{_BLOCK}")] if within else []
    equal += [condition] if condition is not None else []
    pairs = pin(both["target"].alias("target").join(both["source"].alias("source"), reduce(lambda a, b: a & b, equal))
                .select(F.col(f"target.{_ID}").alias("t"), F.col(f"source.{_ID}").alias("s")))
    several = (F.raise_error(F.lit("several source rows match one target row")).cast("bigint") if has_matched else F.min("s"))
    single = pairs.groupBy("t").agg(F.when(F.count(F.lit(1)) == 1, F.min("s")).otherwise(several).alias("s")).alias("pair")
    target, source = sides["target"].alias("target"), sides["source"].alias("source")
    matched = (target.join(single, F.col(f"target.{_ID}") == F.col("pair.t"), "left")
               .join(source, F.col("pair.s") == F.col(f"source.{_ID}"), "left").withColumn(_S, F.col("pair.s").isNotNull()))
    result = _apply(matched, tgt, src, clauses)
    if any(isinstance(c, NOT_MATCHED) for c in clauses):
        new = (source.join(pairs.select("s").distinct().alias("pair"), F.col(f"source.{_ID}") == F.col("pair.s"), "left_anti")
               .alias("source").join(sides["target"].limit(0).alias("target"), F.lit(False), "left").withColumn(_S, F.lit(True)))
        result = result.union(_apply(new, tgt, src, clauses))
    return result


def _apply(joined: DataFrame, tgt: DataFrame, src: DataFrame, clauses: Sequence[object]) -> DataFrame:
    """Project joined target and source rows by the first clause that applies to each."""
    columns = tgt.columns
    in_t = F.coalesce(F.col(f"target.{_T}"), F.lit(False))
    in_s = F.coalesce(F.col(_S), F.lit(False))
    groups = [(in_t & in_s, MATCHED), (~in_t & in_s, NOT_MATCHED), (in_t & ~in_s, BY_SOURCE)]

    action = F.lit(None).cast("int")
    # Build in reverse so the first applicable clause ends up outermost.
    numbered = list(enumerate(clauses))
    for group_cond, kinds in groups:
        chain = F.lit(-1)
        for i, clause in reversed([(i, c) for i, c in numbered if isinstance(c, kinds)]):
            c = _expr(clause.condition)
            test = F.coalesce(c, F.lit(False)) if c is not None else F.lit(True)
            chain = F.when(test, F.lit(i)).otherwise(chain)
        action = F.when(group_cond, chain).otherwise(action)
    marked = joined.withColumn(_ACTION, action)

    outputs = {}
    for col in columns:
        value = F.when(in_t, F.col(f"target.{col}"))
        for i, clause in numbered:
            if isinstance(clause, (WhenMatchedUpdate, WhenNotMatchedBySourceUpdate)):
                assigned = clause.set
                if assigned is None:
                    new = F.col(f"source.{col}") if col in src.columns else F.col(f"target.{col}")
                elif col in assigned:
                    new = _expr(assigned[col])
                else:
                    continue
                value = F.when(F.col(_ACTION) == i, new).otherwise(value)
            elif isinstance(clause, WhenNotMatchedInsert):
                if clause.values is None:
                    new = F.col(f"source.{col}") if col in src.columns else F.lit(None)
                else:
                    new = _expr(clause.values.get(col, F.lit(None)))
                value = F.when(F.col(_ACTION) == i, new).otherwise(value)
        outputs[col] = value.cast(tgt.schema[col].dataType).alias(col)

    keep = (in_t & ~F.col(_ACTION).isin(
        [i for i, c in numbered if isinstance(c, (WhenMatchedDelete, WhenNotMatchedBySourceDelete))] or [-2])
    ) | (~in_t & (F.col(_ACTION) >= 0))
    return marked.where(keep).select(*outputs.values())


def update_where(df: DataFrame, condition: Expr, assignments: Mapping[str, Expr]) -> DataFrame:
    """UPDATE ... SET ... WHERE as one projection; values read the old row."""
    cond = F.coalesce(_expr(condition), F.lit(False))
    return df.select(*[
        (F.when(cond, _expr(assignments[c])).otherwise(F.col(c)).cast(df.schema[c].dataType)
         if c in assignments else F.col(c)).alias(c)
        for c in df.columns])
