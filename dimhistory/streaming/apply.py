"""Structured Streaming jobs that keep history tables current.

``stream_apply_changes`` keeps a Type 2 (or Type 1) target equal to
``apply_changes`` over every event consumed so far, for any split of the
input into micro-batches and across restarts. ``lead`` is not supported on a
stream and late events need earlier events of their key, so each
micro-batch, inside ``foreachBatch``:

1. writes its valid events and its invalid ones into folders of their own,
   named by the batch id;
2. applies ``apply_changes`` to all stored events of the key partitions it
   touched, and replaces those partitions of the target;
3. refreshes the same partitions of derived tables from the target.

Every step is a function of the stored events alone, so a batch replayed
after a failure writes the same folders and partitions again and nothing is
applied twice. More partitions mean less to rewrite for a small batch, and more
files. Events, target and stream checkpoint live together under one root in
shared storage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dimhistory.operators import changes
from dimhistory.sources.partitions import PartitionedTable, key_part
from dimhistory.sources.tables import folder_names

PART = "key_part"


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` in ``data_dir`` incrementally.

    New files matching the name (or, for a folder of that name, new files in
    it) are picked up by later micro-batches.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema: StructType = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(data_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def streaming_view(stream: DataFrame, name: str,
                   transform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Name an (optionally enriched) stream without storing it.

    Later streaming queries read it with ``spark.readStream.table``-style
    access through ``spark.table(name)``; nothing is written until a query
    that uses the view starts.
    """
    view = transform(stream) if transform else stream
    view.createOrReplaceTempView(name)
    return view


def append_stream(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append every micro-batch to a Parquet table exactly once.

    The file sink records committed files in its own log, and readers of
    ``path`` see only those, so a restart neither loses nor repeats rows.
    """
    return (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start(path))


class StreamTarget(PartitionedTable):
    """A table kept by a stream, read without its partition column."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        super().__init__(spark, root, PART, key)

    def rows(self, parts: Iterable[int] | None = None) -> DataFrame:
        return self.read(parts).drop(PART)


class ChangeApplier:
    """The ``foreachBatch`` function of ``stream_apply_changes``.

    Events, target and derived tables are stored in ``parts`` partitions by a hash
    of the key, so a micro-batch reads and rewrites only those its keys fall in.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sequence_by: Sequence[str | Column],
                 apply_kwargs: Mapping[str, object], prepare: Callable[[DataFrame], DataFrame] | None,
                 derived: Mapping[str, Callable[[DataFrame], DataFrame]], parts: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.sequence_by = list(sequence_by)
        self.apply_kwargs = dict(apply_kwargs)
        self.prepare = prepare
        self.derived = dict(derived)
        self.parts = parts
        self.target = StreamTarget(spark, f"{self.root}/target", self.keys[0])
        self.derived_tables = {n: StreamTarget(spark, f"{self.root}/derived/{n}", self.keys[0]) for n in self.derived}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch) if self.prepare else batch
        changes.invalid_events(rows, self.keys, self.sequence_by).write.mode("overwrite").parquet(
            f"{self.root}/quarantine/batch={batch_id}")
        events = changes.valid_events(rows, self.keys, self.sequence_by).withColumn(PART, key_part(self.keys, self.parts))
        stored = f"{self.root}/events/batch={batch_id}"
        events.hint("rebalance", F.col(PART)).write.mode("overwrite").partitionBy(PART).parquet(stored)
        touched = [int(name.split("=")[1]) for name in folder_names(self.spark, stored)]
        if not touched and self.target.exists():
            return
        history = (self.spark.read.schema(events.schema).parquet(f"{self.root}/events")
                   .where(F.col(PART).isin(touched)).select(*rows.columns))
        versions = changes.apply_changes(history, self.keys, self.sequence_by, **self.apply_kwargs)
        # An empty first batch leaves an empty table, so that readers find one.
        self.target.replace(versions.withColumn(PART, key_part(self.keys, self.parts)), touched or [0])
        for name, build in self.derived.items():
            kept = build(self.target.rows(touched))
            self.derived_tables[name].replace(kept.withColumn(PART, key_part(self.keys, self.parts)), touched or [0])


def stream_apply_changes(source: DataFrame, root: str, keys: str | Sequence[str],
                         sequence_by: str | Column | Sequence[str | Column], *,
                         payload: Sequence[str] | None = None,
                         apply_as_deletes: Column | str | None = None,
                         except_columns: Sequence[str] = (),
                         tie_breaker: str | None = None,
                         scd_type: int = 2,
                         prepare: Callable[[DataFrame], DataFrame] | None = None,
                         derived: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
                         trigger_available_now: bool = True,
                         parts: int = 64) -> tuple[StreamingQuery, ChangeApplier]:
    """Start a stream that maintains ``apply_changes`` of ``source`` under ``root``.

    ``prepare`` runs on each micro-batch before events are stored (adding
    derived columns, for instance). ``derived`` maps names to row-wise
    functions of the target whose results are refreshed, for the buckets a
    batch touched, after every batch. ``parts`` sets how finely the stored
    events and tables are split by key.
    Returns the query and the applier, whose ``target`` table holds the
    result.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    seq = [sequence_by] if isinstance(sequence_by, (str, Column)) else list(sequence_by)
    applier = ChangeApplier(
        source.sparkSession, root, keys, seq,
        {"payload": payload, "apply_as_deletes": apply_as_deletes, "except_columns": except_columns,
         "tie_breaker": tie_breaker, "scd_type": scd_type},
        prepare, derived or {}, parts)
    writer = (source.writeStream.foreachBatch(applier)
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint"))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), applier


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
