"""Row-level change feeds from full states.

``change_feed`` compares two full states of a keyed table with one full
outer join (each side shuffled once by key) and emits, per key, an
``insert``, a ``delete``, or an ``update_preimage``/``update_postimage``
pair, built as an array of row images and exploded in the same pass.
Unchanged keys emit nothing, so applying the rows to ``before`` yields
``after``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.compare import same_values

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], compare: Sequence[str],
                version: int | Column, timestamp: dt.datetime | Column) -> DataFrame:
    """Change rows turning ``before`` into ``after`` (keys unique on each side).

    ``compare`` columns are compared null-safely and exactly; the output has
    keys, the compared columns, ``_change_type``, ``_commit_version`` (BIGINT)
    and ``_commit_timestamp``.
    """
    keys, compare = list(keys), list(compare)
    columns = [*keys, *compare]
    b = before.select(*columns, F.lit(True).alias("__dh_b")).alias("b")
    a = after.select(*columns, F.lit(True).alias("__dh_a")).alias("a")
    cond = None
    for k in keys:
        c = F.col(f"b.{k}") == F.col(f"a.{k}")
        cond = c if cond is None else cond & c
    joined = b.join(a, cond, "full_outer")
    in_b, in_a = F.col("b.__dh_b").isNotNull(), F.col("a.__dh_a").isNotNull()

    def image(side: str, kind: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in columns], F.lit(kind).alias(CHANGE_TYPE))

    same = same_values([F.col(f"b.{c}") for c in compare], [F.col(f"a.{c}") for c in compare])
    images = (F.when(in_a & ~in_b, F.array(image("a", "insert")))
              .when(in_b & ~in_a, F.array(image("b", "delete")))
              .when(~same, F.array(image("b", "update_preimage"), image("a", "update_postimage"))))
    # Unchanged keys get NULL, which explode turns into no row.
    exploded = joined.select(F.explode(images).alias("__dh_img"))
    return exploded.select(*[F.col(f"__dh_img.{c}").alias(c) for c in columns],
                           F.col(f"__dh_img.{CHANGE_TYPE}").alias(CHANGE_TYPE),
                           _lit(version).cast("bigint").alias(COMMIT_VERSION),
                           _lit(timestamp).cast("timestamp").alias(COMMIT_TIMESTAMP))
