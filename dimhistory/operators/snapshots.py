"""History, state and change feeds from successive full snapshots of a keyed table.

Each snapshot (a version value, increasing) is the complete state: a key
missing from a snapshot has left. Rows equal in all payload columns count
once; a key with two different rows in one snapshot fails the job. Rows
with a NULL key cannot be tracked and are left out.

Rather than diffing every neighbouring pair of snapshots with its own join,
each key's rows are scanned once in snapshot order (``operators.ordered``,
balanced under skewed keys): its previous and next appearance, compared with
the table's previous and next snapshot, tell whether it is new, changed,
gone or unchanged. The list of snapshots (one row per snapshot) is
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.dates import utc_midnight
from dimhistory.functions.compare import same_values
from dimhistory.operators.changes import END_AT, START_AT
from dimhistory.operators.diff import change_feed
from dimhistory.operators.ordered import assign_chunks, drop_chunks, with_next, with_prev


def collapse(rows: DataFrame, keys: Sequence[str], version: str, payload: Sequence[str],
             date: str | None = None) -> DataFrame:
    """One row per (snapshot, key); rows that differ in payload or ``date`` fail the job."""
    keys, payload = list(keys), list(payload)
    values = F.struct(*payload, *([date] if date else []))
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    agg = (rows.where(present).groupBy(version, *keys)
           .agg(F.min(values).alias("__dh_lo"), F.max(values).alias("__dh_hi")))
    row = F.when(F.col("__dh_lo").eqNullSafe(F.col("__dh_hi")), F.col("__dh_lo")).otherwise(
        F.raise_error(F.lit("a key has two different rows in one snapshot")))
    return agg.select(version, *keys, row.alias("__dh_p")).select(
        version, *keys, *[F.col(f"__dh_p.{c}").alias(c) for c in payload])


def snapshot_list(rows: DataFrame, version: str, date: str | None = None,
                  versions: Sequence[object] | None = None) -> DataFrame:
    """One row per snapshot with its date, position and neighbours.

    ``versions`` names snapshots explicitly, so an empty snapshot (no rows)
    still counts. The window runs over the snapshot list only (one row per
    snapshot).
    """
    w = Window.orderBy(version)
    dated = F.min(date) if date else F.lit(None).cast("date")
    listed = rows.select(version, *([date] if date else []))
    if versions is not None:
        extra = rows.sparkSession.createDataFrame([(v,) for v in versions], f"{version} "
                                                  f"{rows.schema[version].dataType.simpleString()}")
        listed = listed.unionByName(extra, allowMissingColumns=True)
    return (listed.groupBy(version).agg(dated.alias("__dh_date"))
            .select(version, "__dh_date",
                    F.row_number().over(w).alias("__dh_position"),
                    F.lag(version).over(w).alias("__dh_prev_snapshot"),
                    F.lead(version).over(w).alias("__dh_next_snapshot"),
                    F.lead("__dh_date").over(w).alias("__dh_next_date")))


def _scanned(rows: DataFrame, keys: Sequence[str], version: str, payload: Sequence[str],
             date: str | None, versions: Sequence[object] | None = None) -> DataFrame:
    keys, payload = list(keys), list(payload)
    snaps = snapshot_list(rows, version, date, versions)
    base = collapse(rows, keys, version, payload, date).join(F.broadcast(snaps), version)
    chunked = assign_chunks(base, keys, version, sample_from=rows)
    prev = {"__dh_prev_present": F.col(version), **{f"__dh_prev_{c}": F.col(c) for c in payload}}
    nxt = {"__dh_next_present": F.col(version), **{f"__dh_next_{c}": F.col(c) for c in payload}}
    scanned = with_next(with_prev(chunked, keys, [version], prev), keys, [version], nxt)
    continued = F.col("__dh_prev_present").isNotNull() & (
        F.col("__dh_prev_present") == F.col("__dh_prev_snapshot"))
    stays = F.col("__dh_next_present").isNotNull() & (F.col("__dh_next_present") == F.col("__dh_next_snapshot"))
    same_prev = same_values([F.col(c) for c in payload], [F.col(f"__dh_prev_{c}") for c in payload])
    same_next = same_values([F.col(c) for c in payload], [F.col(f"__dh_next_{c}") for c in payload])
    return scanned.withColumns({
        "__dh_continued": continued, "__dh_stays": stays,
        "__dh_opens": ~(continued & same_prev), "__dh_closes": ~(stays & same_next),
        "__dh_changed": continued & ~same_prev,
    })


def snapshot_history(rows: DataFrame, keys: Sequence[str], version: str, payload: Sequence[str],
                     versions: Sequence[object] | None = None, date: str | None = None) -> DataFrame:
    """Type 2 versions: one per run of equal payloads in consecutive snapshots.

    ``__START_AT`` is the opening snapshot, ``__END_AT`` the first later
    snapshot where the key is absent or changed (NULL if none). A key that
    leaves and returns gets a new version even with the same values.
    """
    keys, payload = list(keys), list(payload)
    scanned = _scanned(rows, keys, version, payload, date, versions)
    bounds = scanned.where(F.col("__dh_opens") | F.col("__dh_closes"))
    ends = with_next(bounds, keys, [version], {"__dh_run_end": F.col("__dh_next_snapshot")})
    versions = ends.where(F.col("__dh_opens")).withColumn(
        END_AT, F.when(F.col("__dh_closes"), F.col("__dh_next_snapshot")).otherwise(F.col("__dh_run_end")))
    return drop_chunks(versions).select(*keys, *payload, F.col(version).alias(START_AT), END_AT)


def snapshot_feed(rows: DataFrame, keys: Sequence[str], version: str, payload: Sequence[str],
                  date: str) -> DataFrame:
    """Row-level change feed: each snapshot compared with the one before it.

    The first snapshot's keys are inserts; ``_commit_timestamp`` is the
    snapshot's date at midnight UTC.
    """
    keys, payload = list(keys), list(payload)
    scanned = _scanned(rows, keys, version, payload, date)

    def image(kind: str, prefix: str, at: Column, day: Column) -> Column:
        return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in payload], F.lit(kind).alias("_change_type"),
                        at.alias("_commit_version"), utc_midnight(day).alias("_commit_timestamp"))

    here, nxt = F.col(version), F.col("__dh_next_snapshot")
    day, next_day = F.col("__dh_date"), F.col("__dh_next_date")
    arrival = F.when(~F.col("__dh_continued"), F.array(image("insert", "", here, day)))
    update = F.when(F.col("__dh_changed"), F.array(image("update_preimage", "__dh_prev_", here, day),
                                                    image("update_postimage", "", here, day)))
    leaving = F.when(nxt.isNotNull() & ~F.col("__dh_stays"), F.array(image("delete", "", nxt, next_day)))
    images = F.concat(F.coalesce(arrival, F.array()), F.coalesce(update, F.array()),
                      F.coalesce(leaving, F.array()))
    return (drop_chunks(scanned).select(*keys, F.explode(images).alias("__dh_img"))
            .select(*keys, *[F.col(f"__dh_img.{c}").alias(c) for c in payload],
                    F.col("__dh_img._change_type").alias("_change_type"),
                    F.col("__dh_img._commit_version").cast("bigint").alias("_commit_version"),
                    F.col("__dh_img._commit_timestamp").alias("_commit_timestamp")))


def snapshot_state(rows: DataFrame, keys: Sequence[str], version: str, payload: Sequence[str],
                   date: str | None = None) -> DataFrame:
    """Type 1: the keys of the last snapshot with their values there."""
    last = rows.agg(F.max(version)).first()[0]
    return collapse(rows.where(F.col(version) == F.lit(last)), keys, version, payload, date).select(*keys, *payload)


def snapshot_diff(rows: DataFrame, keys: Sequence[str], version: str, payload: Sequence[str], date: str,
                  before: object, after: object) -> DataFrame:
    """Change rows turning snapshot ``before`` into snapshot ``after``."""
    b = collapse(rows.where(F.col(version) == F.lit(before)), keys, version, payload, date)
    a = collapse(rows.where(F.col(version) == F.lit(after)), keys, version, payload, date)
    day = rows.where(F.col(version) == F.lit(after)).agg(F.min(date)).first()[0]
    return change_feed(b, a, keys, payload, after, utc_midnight(F.lit(day)))


def key_lifecycle(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per key: first and last snapshot, appearances, absences between, and whether active."""
    keys = list(keys)
    snaps = snapshot_list(rows, version)
    last = rows.agg(F.max(version)).first()[0]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    seen = (rows.where(present).select(*keys, version).dropDuplicates()
            .join(F.broadcast(snaps.select(version, "__dh_position")), version))
    per_key = seen.groupBy(*keys).agg(
        F.min(version).alias("first_snapshot"), F.max(version).alias("last_snapshot"),
        F.count(F.lit(1)).alias("present_count"),
        (F.max("__dh_position") - F.min("__dh_position") + 1).alias("__dh_span"))
    return per_key.select(*keys, "first_snapshot", "last_snapshot", "present_count",
                          (F.col("__dh_span") - F.col("present_count")).cast("bigint").alias("gaps"),
                          (F.col("last_snapshot") == F.lit(last)).alias("active"))


def apply_snapshots(snapshots: Iterable[tuple[object, DataFrame]], keys: Sequence[str],
                    scd_type: int = 2, version: str = "__snapshot") -> DataFrame:
    """History (Type 2) or latest state (Type 1) from ``(version, DataFrame)`` pairs.

    Every DataFrame holds a full state with the same columns; versions must
    increase. The payload is every column other than the keys.
    """
    pairs = list(snapshots)
    if not pairs:
        raise ValueError("no snapshots given")
    payload = [c for c in pairs[0][1].columns if c not in keys]
    rows = None
    for v, df in pairs:
        tagged = df.select(F.lit(v).alias(version), *keys, *payload)
        rows = tagged if rows is None else rows.unionByName(tagged)
    if scd_type == 1:
        last = max(v for v, _ in pairs)
        return collapse(rows.where(F.col(version) == F.lit(last)), keys, version, payload).select(*keys, *payload)
    return snapshot_history(rows, keys, version, payload, [v for v, _ in pairs])
