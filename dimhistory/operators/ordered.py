"""Per-key ordered scans (previous row, next row) that stay balanced under skew.

Spark evaluates ``lag``/``lead`` over ``Window.partitionBy(key)`` inside a
single task per key. When one key holds a large share of all rows (one user
sending a tenth of all change events, one employee booking most hours) that
task becomes the whole job. These helpers cut such keys into contiguous
ranges of the ordering column ("chunks"):

1. ``assign_chunks`` samples the key and ordering columns, finds keys whose
   estimated count exceeds ``SkewConfig.rows_per_chunk`` and gives each of
   them range boundaries from ``percentile_approx``, as many as its size needs.
   The boundary table has about one value per ``rows_per_chunk`` rows and is pinned with ``checkpoint()`` so every later branch of the
   plan sees the same boundaries. Each row gets ``CHUNK``, a monotone
   function of its ordering value, and ``HOT``. Rows are dealt to more tasks
   than the session's shuffles have where each would hold too many of them.
2. ``with_prev``/``with_next`` run the window over ``(key, chunk)``, then
   repair the first (last) row of every chunk of a split key from the last
   (first) row of the neighbouring non-empty chunk. The repair table has one
   row per chunk of a split key.

Keys that are not split get chunk 0 and behave exactly like a plain window.
The answer never depends on the sample; only the balance does.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from dimhistory.config import SkewConfig, pin

CHUNK = "__dh_chunk"
HOT = "__dh_hot"
_SPLITS = "__dh_splits"
_EDGE = "__dh_edge"
_FIX = "__dh_fix"
_NEIGHBOUR = "__dh_neighbour"


def _orderable_for_quantiles(df: DataFrame, column: str) -> bool:
    dtype = df.schema[column].dataType
    return isinstance(dtype, (NumericType, DateType, TimestampType, TimestampNTZType))


def more_tasks(df: DataFrame, rows: int, columns: Sequence[str], skew: SkewConfig) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``columns`` to as many tasks as it needs if a usual shuffle has fewer."""
    tasks = math.ceil(rows / skew.rows_per_task)
    return df.repartition(tasks, *columns) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def deal(df: DataFrame, rows: int, columns: Sequence[str], skew: SkewConfig) -> DataFrame:
    """``df`` dealt by ``columns`` to the tasks of a usual shuffle, or to more where its ``rows`` need them."""
    dealt = more_tasks(df, rows, columns, skew)
    return df.repartition(*columns) if dealt is df else dealt


def assign_chunks(df: DataFrame, keys: Sequence[str], order_col: str,
                  skew: SkewConfig | None = None, sample_from: DataFrame | None = None,
                  collapse: Callable[[DataFrame, list[str]], DataFrame] | None = None) -> DataFrame:
    """Add ``CHUNK`` and ``HOT`` columns splitting heavy keys by ``order_col``.

    Rows of one key with equal ``order_col`` always share a chunk, and a
    larger ``order_col`` never gets a smaller chunk, so ordering by
    ``(key, chunk, order...)`` equals ordering by ``(key, order...)``.

    ``sample_from`` (default ``df``) is what split points are estimated from.
    Pass the raw input when ``df`` is derived from it by a shuffle (an
    aggregation, say): the estimate then costs one pruned scan of the key and
    order columns instead of running that shuffle a second time.

    ``collapse(rows, columns)`` may make one row of those that share key and
    ``order_col``. It gets the rows dealt to tasks by ``columns``, so a grouping by
    these and ``order_col`` needs no shuffle, and neither do the scans after it.
    """
    keys = list(keys)
    skew = skew or SkewConfig.from_session(df.sparkSession)
    source = df if sample_from is None else sample_from

    def unsplit(rows: int) -> DataFrame:
        whole = more_tasks(df, rows, keys, skew) if collapse is None else collapse(deal(df, rows, keys, skew), keys)
        return whole.withColumns({CHUNK: F.lit(0), HOT: F.lit(False)})

    if skew.sample_fraction <= 0 or not _orderable_for_quantiles(df, order_col):
        return unsplit(source.count())

    fraction = min(1.0, skew.sample_fraction)
    min_hits = max(2, math.ceil(skew.rows_per_chunk * fraction))
    not_null = F.col(order_col).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    sample = (source.select(*keys, order_col).where(not_null)
              .sample(withReplacement=False, fraction=fraction, seed=skew.seed))

    def hits(sampled: DataFrame) -> DataFrame:
        return sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("__dh_hits"))

    seen, largest = hits(sample).agg(F.coalesce(F.sum("__dh_hits"), F.lit(0)), F.coalesce(F.max("__dh_hits"), F.lit(0))).first()
    rows = math.ceil(seen / fraction)
    if largest <= min_hits:  # no key is heavy, so the plan needs no repairs
        return unsplit(rows)
    sample = pin(sample)
    hot = hits(sample).where(F.col("__dh_hits") > min_hits)
    # As many ranges as the largest key needs; smaller keys use every n-th of them.
    grid_size = math.ceil(largest / min_hits)
    grid = [i / grid_size for i in range(1, grid_size)]
    chunks = F.least(F.lit(grid_size), F.ceil(F.col("__dh_hits") / F.lit(min_hits)))
    stride = F.ceil(F.lit(grid_size) / chunks)
    splits = (
        sample.join(hot, keys)
        .groupBy(*keys, "__dh_hits")
        .agg(F.percentile_approx(order_col, grid, max(10_000, 10 * grid_size)).alias("__dh_q"))
        .select(*keys, F.array_distinct(
            F.filter("__dh_q", lambda x, i: ((i + 1) % stride) == 0)).alias(_SPLITS))
    )
    splits = pin(splits)
    # A few rows at most: one per key of more than ``rows_per_chunk`` rows. A shuffled join would put such a key into one task.
    joined = df.join(F.broadcast(splits), keys, "left")
    position = F.size(F.filter(F.col(_SPLITS), lambda s: s <= F.col(order_col)))
    chunked = (joined
               .withColumns({CHUNK: F.coalesce(position, F.lit(0)),
                             HOT: F.col(_SPLITS).isNotNull()})
               .drop(_SPLITS)
               .select(*df.columns, CHUNK, HOT))
    if collapse is None:
        return more_tasks(chunked, rows, [*keys, CHUNK], skew)
    return collapse(deal(chunked, rows, [*keys, CHUNK], skew), [*keys, CHUNK, HOT])


def _scan(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
          values: Mapping[str, Column], forward: bool) -> DataFrame:
    keys = list(keys)
    # HOT depends only on the key, so adding it changes no partition; it lets
    # the optimizer push the split-keys-only filters below this window.
    window = Window.partitionBy(*keys, CHUNK, HOT).orderBy(*order)
    shift = F.lag if forward else F.lead
    scanned = df.select(
        "*",
        *[shift(expr, 1).over(window).alias(name) for name, expr in values.items()],
        shift(F.lit(True), 1).over(window).isNull().alias(_EDGE),
    )
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    pick = F.max_by if forward else F.min_by
    edge_rows = (df.where(F.col(HOT))
                 .groupBy(*keys, CHUNK)
                 .agg(pick(F.struct(*[e.alias(n) for n, e in values.items()]), ordering)
                      .alias(_NEIGHBOUR)))
    across = Window.partitionBy(*keys).orderBy(CHUNK)
    neighbour = shift(_NEIGHBOUR, 1).over(across)
    repair = edge_rows.select(*keys, CHUNK, neighbour.alias(_FIX))
    # One row per chunk of a split key; Spark broadcasts it where its size allows.
    repaired = scanned.join(repair, [*keys, CHUNK], "left")
    fixed = {name: F.when(F.col(_EDGE) & F.col(HOT), F.col(f"{_FIX}.{name}")).otherwise(F.col(name))
             for name in values}
    return repaired.withColumns(fixed).drop(_FIX, _EDGE).select(*scanned.columns[:-1])


def with_prev(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              values: Mapping[str, Column]) -> DataFrame:
    """Add, per name in ``values``, that expression on the key's previous row.

    ``df`` must carry ``CHUNK``/``HOT`` from ``assign_chunks``. The first row
    of a key gets NULL, as ``lag`` gives.
    """
    return _scan(df, keys, order, values, forward=True)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              values: Mapping[str, Column]) -> DataFrame:
    """Add, per name in ``values``, that expression on the key's next row."""
    return _scan(df, keys, order, values, forward=False)


def drop_chunks(df: DataFrame) -> DataFrame:
    return df.drop(CHUNK, HOT)


def with_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], flag: Column,
              values: Mapping[str, Column]) -> DataFrame:
    """Add, per name in ``values``, that expression on the key's latest earlier row where ``flag`` holds.

    "Earlier" is strictly before in ``order``; rows with no such row get
    NULL. ``df`` must carry ``CHUNK``/``HOT`` from ``assign_chunks``. Within a
    chunk this is ``last(..., ignorenulls)`` over the preceding rows; a row
    with nothing flagged before it in its chunk takes the last flagged row of
    the nearest earlier chunk, from a table with one row per chunk of a split
    key.
    """
    keys = list(keys)
    packed = F.struct(*[e.alias(n) for n, e in values.items()])
    before = (Window.partitionBy(*keys, CHUNK, HOT).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = df.withColumn(_NEIGHBOUR, F.last(F.when(flag, packed), ignorenulls=True).over(before))
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    per_chunk = (df.where(F.col(HOT)).groupBy(*keys, CHUNK)
                 .agg(F.max_by(F.when(flag, packed), F.when(flag, ordering)).alias("__dh_last")))
    earlier_chunks = (Window.partitionBy(*keys).orderBy(CHUNK)
                      .rowsBetween(Window.unboundedPreceding, -1))
    repair = per_chunk.select(*keys, CHUNK, F.last("__dh_last", ignorenulls=True).over(earlier_chunks)
                              .alias(_FIX))
    repaired = scanned.join(repair, [*keys, CHUNK], "left")
    carried = F.coalesce(F.col(_NEIGHBOUR), F.when(F.col(HOT), F.col(_FIX)))
    return (repaired.withColumns({n: carried[n] for n in values})
            .drop(_NEIGHBOUR, _FIX).select(*df.columns, *values))
