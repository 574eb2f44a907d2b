"""Per-key counts of earlier rows with a larger value, without emitting pairs.

For each row ``e`` of a key, ``count_overtaking`` counts rows ``f`` of the same
key with ``time_f < time_e`` and ``value_f > value_e`` (an event overtaken by
later changes that arrived before it). A self-join would emit every pair of a
key's rows, which a key holding a third of the data makes impossible, so the
count is split three ways using two chunkings of each key (ranges of time,
ranges of value; see ``operators.ordered``):

* A: ``f`` in the same time chunk: counted inside that chunk;
* B: ``f`` in an earlier time chunk and the same value chunk: counted inside
  the value chunk, with the time chunk as the time;
* C: ``f`` in an earlier time chunk and a larger value chunk: read from a
  per-key grid of row counts per (time chunk, value chunk), whose size is
  bounded by the chunk limits, not by the data.

A and B run in pandas per chunk group (``applyInPandas``), so each Python
call holds one bounded chunk; a key that is not split is a single group.
Only rows that some earlier row overtakes (a running maximum tells) are
counted, with numpy searches over sorted blocks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dimhistory.config import SkewConfig
from dimhistory.operators.ordered import CHUNK, HOT, assign_chunks

# The per-group functions below travel with the tasks, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK = 1024
_TC = "__dh_tc"
_VC = "__dh_vc"
_HOT_T = "__dh_hot_t"
_HOT_V = "__dh_hot_v"


def count_earlier_greater(time: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each i, the number of j with time[j] < time[i] and value[j] > value[i]."""
    n = len(time)
    out = np.zeros(n, dtype=np.int64)
    if n < 2:
        return out
    order = np.argsort(time, kind="stable")
    t = time[order]
    v = value[order]
    before = np.searchsorted(t, t, side="left")
    prefix_max = np.maximum.accumulate(v)
    has_prior = before > 0
    prior_max = np.where(has_prior, prefix_max[np.maximum(before - 1, 0)], v)
    queries = np.nonzero(has_prior & (prior_max > v))[0]
    if len(queries) == 0:
        return out
    counts = np.zeros(len(queries), dtype=np.int64)
    q_before = before[queries]
    q_value = v[queries]
    full_blocks = q_before // _BLOCK
    for k in range(int(full_blocks.max()) if len(full_blocks) else 0):
        chosen = full_blocks > k
        block = np.sort(v[k * _BLOCK:(k + 1) * _BLOCK])
        counts[chosen] += len(block) - np.searchsorted(block, q_value[chosen], side="right")
    for i, (end, val) in enumerate(zip(q_before, q_value)):
        start = (end // _BLOCK) * _BLOCK
        counts[i] += int(np.count_nonzero(v[start:end] > val))
    result = np.zeros(n, dtype=np.int64)
    result[queries] = counts
    out[order] = result
    return out


def _count_in_groups(rows: DataFrame, group: list[str], time_col: str, value_col: str,
                     carry: list[str], name: str) -> DataFrame:
    """Counts per row inside each group, for groups where some row is overtaken.

    A strict running maximum of the value over earlier times (a window on the
    same partitioning as the grouping, so no extra shuffle) marks groups that
    have an overtaken row; only those reach Python.
    """
    earlier = (Window.partitionBy(*group).orderBy(F.col(time_col))
               .rangeBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumn("__dh_late", F.max(value_col).over(earlier) > F.col(value_col))
    flagged = marked.withColumn("__dh_any", F.max(F.col("__dh_late").cast("int"))
                                .over(Window.partitionBy(*group)))
    needed = list(dict.fromkeys([*group, *carry, time_col, value_col]))
    candidates = flagged.where(F.col("__dh_any") == 1).select(*needed)
    fields = [f for f in rows.schema.fields if f.name in carry]
    schema = StructType([*fields, StructField(name, LongType())])

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = count_earlier_greater(pdf[time_col].to_numpy(), pdf[value_col].to_numpy())
        keep = counts > 0
        out = pdf.loc[keep, carry].reset_index(drop=True)
        out[name] = counts[keep]
        return out

    return candidates.groupBy(*group).applyInPandas(per_group, schema)


def _grid_counts(hot_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per (key, time chunk, value chunk): rows in earlier time chunks and larger value chunks."""
    cells = hot_rows.groupBy(*keys, _TC, _VC).agg(F.count(F.lit(1)).alias("__n"))
    key_fields = [f for f in cells.schema.fields if f.name in keys]
    schema = StructType([*key_fields, StructField(_TC, LongType()), StructField(_VC, LongType()),
                         StructField("__dh_c", LongType())])

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        tc = pdf[_TC].to_numpy().astype(np.int64)
        vc = pdf[_VC].to_numpy().astype(np.int64)
        grid = np.zeros((tc.max() + 2, vc.max() + 2), dtype=np.int64)
        np.add.at(grid, (tc + 1, vc), pdf["__n"].to_numpy())
        # earlier[t, v]: rows with time chunk < t and value chunk > v.
        by_time = np.cumsum(grid, axis=0)
        above = np.cumsum(by_time[:, ::-1], axis=1)[:, ::-1]
        shifted = np.zeros_like(above)
        shifted[:, :-1] = above[:, 1:]
        out = pdf[keys].copy()
        out[_TC] = tc
        out[_VC] = vc
        out["__dh_c"] = shifted[tc, vc]
        return out

    return cells.groupBy(*keys).applyInPandas(per_key, schema)


def count_overtaking(rows: DataFrame, keys: list[str], time_col: str, value_col: str, id_col: str,
                     skew: SkewConfig | None = None, sample_from: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``overtaken_by`` > 0: earlier-arriving rows of the key with a larger value.

    ``id_col`` must identify rows; ``time_col`` and ``value_col`` must be
    orderable numbers or timestamps and not NULL. Chunk boundaries are
    pinned inside ``assign_chunks``, so every branch below sees the same
    chunk of each row. ``sample_from`` (default ``rows``) is what the chunk
    boundaries are estimated from; pass the raw input when ``rows`` comes out
    of a shuffle.
    """
    base = rows.select(*keys, id_col, time_col, value_col)
    as_number = F.unix_micros(F.col(time_col)) if _is_time(base, time_col) else F.col(time_col)
    raw = (sample_from if sample_from is not None else rows).withColumn("__dh_t", as_number)
    by_time = (assign_chunks(base.withColumn("__dh_t", as_number), keys, "__dh_t", skew, sample_from=raw)
               .withColumnsRenamed({CHUNK: _TC, HOT: _HOT_T}))
    both = (assign_chunks(by_time, keys, value_col, skew, sample_from=raw)
            .withColumnsRenamed({CHUNK: _VC, HOT: _HOT_V})
            .withColumns({_TC: F.col(_TC).cast("long"), _VC: F.col(_VC).cast("long")}))
    carry = [id_col, *keys, value_col, time_col]
    within_time = _count_in_groups(both, [*keys, _TC], "__dh_t", value_col, carry, "__dh_n")
    split = both.where(F.col(_HOT_T))
    within_value = _count_in_groups(split, [*keys, _VC], _TC, value_col, carry, "__dh_n")
    # One row per non-empty (time chunk, value chunk) of a split key.
    grid = _grid_counts(split, keys)
    across = (split.join(grid, [*keys, _TC, _VC])
              .where(F.col("__dh_c") > 0).select(*carry, F.col("__dh_c").alias("__dh_n")))
    parts = within_time.unionByName(within_value).unionByName(across)
    return (parts.groupBy(*carry).agg(F.sum("__dh_n").cast("long").alias("overtaken_by"))
            .select(id_col, *keys, value_col, time_col, "overtaken_by"))


def _is_time(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName().startswith("timestamp")
