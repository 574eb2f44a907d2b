"""Apply keyed, sequenced change events to a dimension (Type 1 or Type 2).

``apply_changes`` turns a table of change events into version intervals:

1. Change-feed input (a ``_change_type`` column) loses its ``update_preimage``
   rows, and its deletes default to ``_change_type = 'delete'``.
2. Events with equal key and sequence collapse. Copies are harmless; events
   that still differ either resolve by the largest ``tie_breaker`` or fail
   the job with ``raise_error`` inside the plan, so nothing is written.
3. An upsert whose payload equals, null-safely, the payload of the upsert
   directly before it is dropped, so no-op edits do not open versions.
4. Each remaining upsert opens a version at its sequence; the version ends
   at the next remaining event of the key (``__END_AT``), NULL while open.
5. Deletes give no row; they close the version before them, and a later
   upsert opens a new one, so late and out-of-order events land where their
   sequence puts them.

Steps 3 and 4 are ordered scans per key (``operators.ordered``) that split
heavy keys across tasks. Step 2 groups the rows as they are dealt for these
scans, so that Type 2 shuffles the events once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.config import SkewConfig
from dimhistory.functions.compare import same_values
from dimhistory.operators.ordered import assign_chunks, deal, drop_chunks, with_next, with_prev

START_AT = "__START_AT"
END_AT = "__END_AT"
CHANGE_TYPE = "_change_type"
FEED_COLUMNS = ("_change_type", "_commit_version", "_commit_timestamp")
_DELETE = "__dh_is_delete"
_ROW = "__dh_row"


Names = str | Sequence[str]
Sequencing = str | Column | Sequence[str | Column]


def _as_list(value: Sequencing) -> list:
    return [value] if isinstance(value, (str, Column)) else list(value)


def _column(value: str | Column) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def _name_sequences(events: DataFrame, sequence_by: Sequencing) -> tuple[DataFrame, list[str]]:
    """``events`` with a column for each computed sequence, and the names of all sequence columns."""
    sequence = _as_list(sequence_by)
    names = [f"__dh_seq_{i}" if isinstance(s, Column) else s for i, s in enumerate(sequence)]
    return events.withColumns({n: s for n, s in zip(names, sequence, strict=True) if isinstance(s, Column)}), names


def _as_column(cond: Column | str | None) -> Column | None:
    if cond is None or isinstance(cond, Column):
        return cond
    return F.expr(cond)


def invalid_events(events: DataFrame, keys: Names, sequence_by: Sequencing) -> DataFrame:
    """Events that cannot be applied, with ``reason`` 'null_key' or 'null_sequence'."""
    keys, seq = _as_list(keys), _as_list(sequence_by)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    null_seq = F.lit(False)
    for s in seq:
        null_seq = null_seq | _column(s).isNull()
    return (events.where(null_key | null_seq)
            .withColumn("reason", F.when(null_key, F.lit("null_key")).otherwise(F.lit("null_sequence"))))


def valid_events(events: DataFrame, keys: Names, sequence_by: Sequencing) -> DataFrame:
    cond = F.lit(True)
    for c in _as_list(keys) + _as_list(sequence_by):
        cond = cond & _column(c).isNotNull()
    return events.where(cond)


def collapse_events(events: DataFrame, group: Sequence[str], tie_breaker: str | None, conflict_message: str) -> DataFrame:
    """One event per ``group`` (key and sequence), keeping all columns.

    Rows equal in every column count once. Without a tie-breaker, two rows
    that still differ fail the job; with one, the largest value wins.
    Rows are sorted to be grouped, so they should be dealt to tasks before.
    """
    columns = [c for c in events.columns if c not in group]
    row = F.struct(*columns)
    if tie_breaker is not None:
        # Events without a tie-breaker value count only beside one that has it.
        agg = events.groupBy(*group).agg(F.max_by(row, F.col(tie_breaker)).alias(_ROW)).where(F.col(_ROW).isNotNull())
    else:
        agg = (events.groupBy(*group)
               .agg(F.min(row).alias("__dh_lo"), F.max(row).alias("__dh_hi"))
               .select(*group, F.when(F.col("__dh_lo").eqNullSafe(F.col("__dh_hi")), F.col("__dh_lo"))
                       .otherwise(F.raise_error(F.lit(conflict_message))).alias(_ROW)))
    # The groups' own columns keep the order of the rows known, so that later steps don't sort again.
    return agg.select(*group, *[F.col(f"{_ROW}.{c}").alias(c) for c in columns])


def apply_changes(events: DataFrame, keys: Names, sequence_by: Sequencing, *,
                  payload: Sequence[str] | None = None,
                  carry: Sequence[str] = (),
                  apply_as_deletes: Column | str | None = None,
                  except_columns: Sequence[str] = (),
                  tie_breaker: str | None = None,
                  scd_type: int = 2,
                  skew: SkewConfig | None = None) -> DataFrame:
    """Versions (Type 2) or latest state (Type 1) of each key from its events.

    ``payload`` defaults to every column that is not a key, a sequence
    column, the tie-breaker, a change-feed column or listed in
    ``except_columns``. ``carry`` names further columns to return, taken from
    the event that opened a version and not compared. A sequence is a column
    name or an expression over the events. Rows with a NULL key or sequence
    are skipped; list them with ``invalid_events``. Type 2 returns keys, payload,
    ``__START_AT`` and ``__END_AT`` (both of the first sequence column's
    type); Type 1 returns keys and payload for keys whose last event is not
    a delete.
    """
    keys = _as_list(keys)
    events, seq = _name_sequences(events, sequence_by)
    deletes = _as_column(apply_as_deletes)
    if CHANGE_TYPE in events.columns:
        events = events.where(F.col(CHANGE_TYPE).isNull() | (F.col(CHANGE_TYPE) != "update_preimage"))
        if deletes is None:
            deletes = F.col(CHANGE_TYPE) == "delete"
    is_delete = F.coalesce(deletes, F.lit(False)) if deletes is not None else F.lit(False)
    if payload is None:
        skip = {*keys, *seq, *carry, *except_columns, *FEED_COLUMNS}
        if tie_breaker:
            skip.add(tie_breaker)
        payload = [c for c in events.columns if c not in skip]
    payload, carry = list(payload), list(carry)

    if scd_type not in (1, 2):
        raise ValueError("scd_type must be 1 or 2")
    events = valid_events(events, keys, seq).withColumn(_DELETE, is_delete)
    skew = skew or SkewConfig.from_session(events.sparkSession)
    conflict = f"distinct events share key {keys} and sequence {seq}; pass a tie_breaker"

    if scd_type == 1:
        group = [*keys, *seq]
        latest = (collapse_events(deal(events, events.count(), group, skew), group, tie_breaker, conflict).groupBy(*keys)
                  .agg(F.max_by(F.struct(*payload, *carry, _DELETE), F.struct(*seq)).alias(_ROW)))
        return (latest.where(~F.col(f"{_ROW}.{_DELETE}"))
                .select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in [*payload, *carry]]))

    if tie_breaker is not None:  # without one, events must be equal in every column to count as copies
        events = events.select(*dict.fromkeys([*keys, *seq, *payload, *carry, tie_breaker, _DELETE]))
    chunked = assign_chunks(events, keys, seq[0], skew, collapse=lambda dealt, columns: collapse_events(
        dealt, [*columns, *seq], tie_breaker, conflict))
    prev = {f"__dh_prev_{i}": F.col(c) for i, c in enumerate(payload)}
    prev["__dh_prev_delete"] = F.col(_DELETE)
    marked = with_prev(chunked, keys, seq, prev)
    repeats = F.coalesce(
        ~F.col(_DELETE) & (F.col("__dh_prev_delete") == F.lit(False))
        & same_values([F.col(c) for c in payload], [F.col(n) for n in list(prev)[:-1]]),
        F.lit(False))
    remaining = marked.where(~repeats).drop(*prev)
    ended = with_next(remaining, keys, seq, {END_AT: F.col(seq[0])})
    return drop_chunks(ended.where(~F.col(_DELETE))).select(
        *keys, *payload, *carry, F.col(seq[0]).alias(START_AT), END_AT)


def latest_state(events: DataFrame, keys: Names, sequence_by: Sequencing, *,
                 columns: Sequence[str], apply_as_deletes: Column | str | None = None,
                 tie_breaker: str | None = None) -> DataFrame:
    """Type 1 state keeping chosen columns (which may include sequence columns)."""
    keys = _as_list(keys)
    events, seq = _name_sequences(events, sequence_by)
    deletes = _as_column(apply_as_deletes)
    if CHANGE_TYPE in events.columns:
        events = events.where(F.col(CHANGE_TYPE).isNull() | (F.col(CHANGE_TYPE) != "update_preimage"))
        if deletes is None:
            deletes = F.col(CHANGE_TYPE) == "delete"
    is_delete = F.coalesce(deletes, F.lit(False)) if deletes is not None else F.lit(False)
    events = valid_events(events, keys, seq).withColumn(_DELETE, is_delete)
    group = [*keys, *seq]
    collapsed = collapse_events(deal(events, events.count(), group, SkewConfig.from_session(events.sparkSession)), group, tie_breaker,
                                f"distinct events share key {keys} and sequence {seq}; pass a tie_breaker")
    latest = (collapsed.groupBy(*keys)
              .agg(F.max_by(F.struct(*columns, _DELETE), F.struct(*seq)).alias(_ROW)))
    return (latest.where(~F.col(f"{_ROW}.{_DELETE}"))
            .select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in columns if c not in keys]))


def versions_sql(events_sql: str, key: str, order: list[str], payload: list[str]) -> str:
    """The Type 2 rule of ``apply_changes`` written as SQL, for checking results.

    ``events_sql`` must give one row per (key, order) with the payload
    columns and a boolean ``is_delete``.
    """
    lags = ", ".join(f"lag({c}) OVER w AS __p{i}" for i, c in enumerate(payload))
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM __p{i}" for i, c in enumerate(payload))
    by = ", ".join(order)
    return f"""
WITH ev AS ({events_sql}),
marked AS (SELECT *, lag(is_delete) OVER w AS __pd, {lags}
           FROM ev WINDOW w AS (PARTITION BY {key} ORDER BY {by})),
kept AS (SELECT * FROM marked WHERE NOT coalesce(NOT is_delete AND NOT __pd AND {same}, false)),
ended AS (SELECT *, lead({order[0]}) OVER (PARTITION BY {key} ORDER BY {by}) AS __END_AT FROM kept)
SELECT {key}, {", ".join(payload)}, {order[0]} AS __START_AT, __END_AT FROM ended WHERE NOT is_delete
"""
