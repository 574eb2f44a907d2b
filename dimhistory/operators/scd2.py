"""Batch maintenance of a Type 2 dimension table.

A dimension row is one version of a business key: tracked attributes,
``valid_from`` (inclusive), ``valid_to`` (exclusive, NULL while open),
``is_current`` and a generated ``surrogate_id``. Loading an update batch:

* a key with no current version gets a new open version;
* a key whose current version differs (null-safe, exact) is closed at
  ``as_of`` and gets a new open version starting at ``as_of``;
* an unchanged key, or one absent from the batch, is left alone.

One ``as_of`` is resolved per load and used for every version it opens or
closes, so a load that spans midnight leaves no gap. Only current versions
are compared, which the optimizer prunes at the scan (``is_current``), and
only the narrow key-and-values projection of them is shuffled. The result is
returned as one DataFrame for one write: closing and inserting never commit
separately.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.config import pin
from dimhistory.functions.compare import same_values
from dimhistory.functions.hashing import row_hash
from dimhistory.functions.keys import assign_identity, max_key

SURROGATE = "surrogate_id"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"
HASH = "hash"
NEW = "__dh_new"


def _lit_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def clean_batch(batch: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                required: Sequence[str], group: Sequence[str] = (),
                carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split an update batch into loadable rows and rejected rows.

    Rejected, with ``reason``: a NULL key ('null_<key>'), a NULL required
    attribute ('null_<column>'), or a key given with different tracked
    values among the remaining rows ('conflicting_<key>'). Rows equal in key
    and tracked values count once. ``group`` names columns that separate
    batches (such as a batch id) when several are cleaned together.
    ``carry`` columns (such as an extraction time) are kept with their
    largest value. Returns (kept: group + keys + tracked + carry, one row per
    key; rejected: input rows with a reason, repeats kept).
    """
    keys, tracked, group = list(keys), list(tracked), list(group)
    reason: Column = F.lit(None).cast("string")
    for c in reversed([*keys, *required]):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    with_reason = batch.withColumn("reason", reason)
    complete = with_reason.where(F.col("reason").isNull()).drop("reason")
    values = F.struct(*tracked)
    per_key = (complete.groupBy(*group, *keys)
               .agg(F.min(values).alias("__dh_lo"), F.max(values).alias("__dh_hi"),
                    *[F.max(c).alias(c) for c in carry]))
    agree = per_key.where(F.col("__dh_lo").eqNullSafe(F.col("__dh_hi")))
    kept = agree.select(*group, *keys, *[F.col(f"__dh_lo.{c}").alias(c) for c in tracked], *carry)
    conflicting = per_key.where(~F.col("__dh_lo").eqNullSafe(F.col("__dh_hi"))).select(
        *group, *keys, F.lit(f"conflicting_{keys[0]}").alias("__dh_conflict"))
    flagged = (complete.join(conflicting, [*group, *keys])
               .withColumn("reason", F.col("__dh_conflict")).drop("__dh_conflict"))
    rejected = with_reason.where(F.col("reason").isNotNull()).unionByName(flagged)
    return kept, rejected


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.col(IS_CURRENT))


def changed_rows(batch: DataFrame, dim: DataFrame, keys: Sequence[str],
                 tracked: Sequence[str]) -> DataFrame:
    """Batch rows with no current version of the same key and the same values.

    A keyed EXCEPT: a left anti join against the current versions' keys and
    values, compared null-safely, so NULL attributes still match each other.
    """
    keys, tracked = list(keys), list(tracked)
    cur = current_versions(dim).select(*keys, *tracked).alias("cur")
    b = batch.alias("b")
    cond = same_values([F.col(f"b.{c}") for c in keys + tracked],
                       [F.col(f"cur.{c}") for c in keys + tracked])
    return b.join(cur, cond, "left_anti")


def _single_current(dim: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """One row per key with its current version's values; several fail the job."""
    values = F.struct(*tracked)
    agg = (current_versions(dim).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("__dh_n"), F.first(values).alias("__dh_v")))
    checked = F.when(F.col("__dh_n") == 1, F.col("__dh_v")).otherwise(
        F.raise_error(F.lit("a key has more than one current version")))
    return agg.select(*keys, checked.alias("__dh_v")).select(
        *keys, *[F.col(f"__dh_v.{c}").alias(f"__dh_cur_{c}") for c in tracked],
        F.lit(True).alias("__dh_has_cur"))


def require_single_current(dim: DataFrame, keys: Sequence[str]) -> None:
    """Fail if a key has more than one current version."""
    broken = current_versions(dim).groupBy(*keys).count().where(F.col("count") > 1).first()
    if broken is not None:
        raise ValueError(f"a key has more than one current version: {broken}")


def _unique_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The batch, failing the job if it gives a key twice."""
    columns = batch.columns
    agg = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("__dh_n"),
                                   F.first(F.struct(*[c for c in columns if c not in keys])).alias("__dh_r"))
    checked = F.when(F.col("__dh_n") == 1, F.col("__dh_r")).otherwise(
        F.raise_error(F.lit("the batch gives a key more than once; clean it first")))
    return agg.select(*keys, checked.alias("__dh_r")).select(
        *[F.col(c) if c in keys else F.col(f"__dh_r.{c}").alias(c) for c in columns])


def _compare(batch: DataFrame, dim: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Batch rows joined to their key's current version (if any), with flags."""
    keys, tracked = list(keys), list(tracked)
    cur = _single_current(dim, keys, tracked)
    joined = _unique_keys(batch, keys).join(cur, keys, "left")
    has_cur = F.coalesce(F.col("__dh_has_cur"), F.lit(False))
    same = same_values([F.col(c) for c in tracked], [F.col(f"__dh_cur_{c}") for c in tracked])
    return joined.withColumns({"__dh_has_cur": has_cur, "__dh_changed": has_cur & ~same,
                               NEW: ~has_cur})


def batch_changes(batch: DataFrame, dim: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Batch rows that open a version, with ``NEW`` true where the key has no current one.

    The rows are compared with the dimension once and pinned, so that closing
    old versions and adding new ones read the same few rows.
    """
    compared = _compare(batch, dim, keys, tracked)
    return pin(compared.where(F.col("__dh_changed") | F.col(NEW)).select(*batch.columns, NEW))


def expire(dim: DataFrame, close_keys: DataFrame, keys: Sequence[str],
           as_of: dt.date | str | Column) -> DataFrame:
    """Close the current versions of ``close_keys`` at ``as_of``; others unchanged.

    Fails the job (``raise_error``) if a version to close starts after
    ``as_of``; a version starting on ``as_of`` becomes zero-length.
    """
    keys = list(keys)
    day = _lit_date(as_of)
    marks = close_keys.select(*keys).distinct().withColumn("__dh_close", F.lit(True))
    joined = dim.join(marks, keys, "left")
    closing = F.col(IS_CURRENT) & F.coalesce(F.col("__dh_close"), F.lit(False))
    guarded_to = F.when(F.col(VALID_FROM) > day,
                        F.raise_error(F.lit("a current version starts after the load date")).cast("date")
                        ).otherwise(day)
    return (joined.withColumns({
        VALID_TO: F.when(closing, guarded_to).otherwise(F.col(VALID_TO)),
        IS_CURRENT: F.when(closing, F.lit(False)).otherwise(F.col(IS_CURRENT)),
    }).select(*dim.columns))


def new_versions(batch: DataFrame, dim: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                 as_of: dt.date | str | Column, start_after: int | None = None) -> DataFrame:
    """Open versions for new keys and keys whose tracked values changed."""
    base = max_key(dim, SURROGATE) if start_after is None else start_after
    return _open_versions(batch_changes(batch, dim, keys, tracked), keys, tracked, as_of, base)


def _open_versions(changes: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                   as_of: dt.date | str | Column, start_after: int) -> DataFrame:
    rows = changes.select(*keys, *tracked).withColumns({
        VALID_FROM: _lit_date(as_of),
        VALID_TO: F.lit(None).cast("date"),
        IS_CURRENT: F.lit(True),
        HASH: row_hash(list(tracked)),
    })
    return assign_identity(rows, list(keys), SURROGATE, start_after)


def apply_batch_changes(dim: DataFrame, changes: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                        as_of: dt.date | str | Column, start_after: int) -> DataFrame:
    """``dim`` with the versions that ``batch_changes`` calls for closed and opened at ``as_of``."""
    closed = expire(dim, changes.where(~F.col(NEW)), keys, as_of)
    opened = _open_versions(changes, keys, tracked, as_of, start_after)
    return closed.unionByName(opened.select(*[c for c in opened.columns if c in dim.columns]), allowMissingColumns=True)


def expire_changed(batch: DataFrame, dim: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                   as_of: dt.date | str | Column) -> DataFrame:
    """The dimension with current versions closed where the batch changes them."""
    compared = _compare(batch, dim, keys, tracked)
    return expire(dim, compared.where(F.col("__dh_changed")).select(*keys), keys, as_of)


def scd2_merge(dim: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               as_of: dt.date | str | Column) -> DataFrame:
    """The whole dimension after loading ``batch`` (one row per key) at ``as_of``.

    Returns every column of ``dim`` plus ``hash`` when ``dim`` lacks it.
    Fails (inside the job, so nothing is written) if a key has several
    current versions or if any current version starts after ``as_of``: a
    batch older than the dimension cannot be loaded on top of it.
    """
    keys, tracked = list(keys), list(tracked)
    base = max_key(dim, SURROGATE)
    day = _lit_date(as_of)
    guarded = dim.withColumn(VALID_FROM, F.when(
        F.col(IS_CURRENT) & (F.col(VALID_FROM) > day),
        F.raise_error(F.lit("a current version starts after the load date")).cast("date"),
    ).otherwise(F.col(VALID_FROM)))
    if HASH not in guarded.columns:
        guarded = guarded.withColumn(HASH, row_hash(tracked))
    return apply_batch_changes(guarded, batch_changes(batch, dim, keys, tracked), keys, tracked, as_of, base)


def merge_with_corrections(dim: DataFrame, batch: DataFrame, keys: Sequence[str], corrected: Sequence[str],
                           tracked: Sequence[str], as_of: dt.date | str | Column) -> DataFrame:
    """The dimension after a load in which attributes follow different rules.

    A new value of a ``corrected`` attribute replaces the old one in every version
    of its key, closed ones included. A new value of a ``tracked`` attribute closes
    the current version at ``as_of`` and opens another. ``batch`` has one row per key.
    """
    keys, corrected, tracked = list(keys), list(corrected), list(tracked)
    batch = batch.select(*keys, *corrected, *tracked)
    changes = batch_changes(batch, dim, keys, tracked)
    new = {c: f"__dh_new_{c}" for c in corrected}
    values = batch.select(*keys, *[F.col(c).alias(n) for c, n in new.items()], F.lit(True).alias("__dh_given"))
    fixed = dim.join(values, keys, "left").withColumns(
        {c: F.when(F.col("__dh_given"), F.col(n)).otherwise(F.col(c)) for c, n in new.items()}).select(*dim.columns)
    return apply_batch_changes(fixed, changes, keys, [*corrected, *tracked], as_of, max_key(dim, SURROGATE))


def merge_backdated(dim: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                    effective: str) -> DataFrame:
    """The dimension after changes that each took effect on a day of their own, maybe long ago.

    ``batch`` has one row per key, with that day in ``effective``. The version valid
    then ends there, and a new one with the batch's values runs to where the old one
    ended. If several were valid, the one that started last is split. Where none was,
    the new version runs to the key's next one. Equal values change nothing. A
    version is current exactly if it has no end.
    """
    keys, tracked = list(keys), list(tracked)
    day = F.col(effective)
    touched = dim.join(batch.select(*keys, effective), keys)
    valid = (F.col(VALID_FROM) <= day) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > day))
    found = touched.groupBy(*keys).agg(
        F.max(F.when(valid, F.struct(VALID_FROM, SURROGATE, VALID_TO, *tracked))).alias("__dh_hit"),
        F.min(F.when(F.col(VALID_FROM) > day, F.col(VALID_FROM))).alias("__dh_next"))
    same = same_values([F.col(c) for c in tracked], [F.col(f"__dh_hit.{c}") for c in tracked])
    hit = F.col("__dh_hit").isNotNull()
    changes = pin(batch.join(found, keys, "left").where(~hit | ~same).select(
        *keys, *tracked, day.alias(VALID_FROM), F.when(hit, F.col(f"__dh_hit.{VALID_TO}")).otherwise(F.col("__dh_next")).alias(VALID_TO),
        F.col(f"__dh_hit.{SURROGATE}").alias("__dh_split")))
    ends = changes.where(F.col("__dh_split").isNotNull()).select(
        F.col("__dh_split").alias(SURROGATE), F.col(VALID_FROM).alias("__dh_end"))
    split = F.col("__dh_end").isNotNull()
    kept = dim.join(ends, SURROGATE, "left").withColumns({
        VALID_TO: F.when(split, F.col("__dh_end")).otherwise(F.col(VALID_TO)),
        IS_CURRENT: F.col(IS_CURRENT) & ~split}).select(*dim.columns)
    added = assign_identity(changes.drop("__dh_split").withColumn(IS_CURRENT, F.col(VALID_TO).isNull()),
                            keys, SURROGATE, max_key(dim, SURROGATE))
    return kept.unionByName(added.select(*dim.columns))


def initial_load(rows: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                 valid_from: dt.date | str | Column, start_after: int = 0) -> DataFrame:
    """Seed a dimension: one open, current, hashed version per row."""
    seeded = rows.select(*keys, *tracked).withColumns({
        VALID_FROM: _lit_date(valid_from),
        VALID_TO: F.lit(None).cast("date"),
        IS_CURRENT: F.lit(True),
        HASH: row_hash(list(tracked)),
    })
    numbered = assign_identity(seeded, keys, SURROGATE, start_after)
    return numbered.select(SURROGATE, *keys, *tracked, VALID_FROM, VALID_TO, IS_CURRENT, HASH)


def close_missing(dim: DataFrame, present: DataFrame, keys: Sequence[str],
                  as_of: dt.date | str | Column) -> DataFrame:
    """Soft delete: close current versions whose key is absent from ``present``."""
    keys = list(keys)
    missing = current_versions(dim).select(*keys).join(present.select(*keys), keys, "left_anti")
    return expire(dim, missing, keys, as_of)
