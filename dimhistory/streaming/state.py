"""The latest state of every key of a stream, and a feed of what each delivery changed.

Only the last event of a key is kept, deletes included, so an event that arrives
after a later one changes nothing and a late insert doesn't bring a deleted key
back. A micro-batch reads and rewrites the state of the partitions its keys fall in;
earlier events are neither stored nor read again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.config import pin
from dimhistory.functions.compare import same_values
from dimhistory.operators import changes
from dimhistory.operators.diff import CHANGE_TYPE, COMMIT_VERSION
from dimhistory.sources.partitions import PartitionedTable, key_part
from dimhistory.sources.tables import path_exists, publish_folder
from dimhistory.streaming.apply import PART
from dimhistory.streaming.deliveries import open_steps


class StateKeeper:
    """The ``foreachBatch`` function that keeps the state and, with ``delivery``, the feed.

    Of a key's events the largest (``sequence_by``, ``tie_breaker``) counts.
    ``delivery`` names the column with the number of the delivery that brought a
    row; deliveries are applied by rising number, and each is one commit of the feed.
    Without it a micro-batch is applied as a whole and no feed is written.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, sequence_by: str, payload: Sequence[str],
                 tie_breaker: str, apply_as_deletes: Column, delivery: str | None = None, parts: int = 64):
        self.spark, self.root, self.key, self.payload = spark, root, key, list(payload)
        self.sequence_by, self.tie_breaker, self.deletes = sequence_by, tie_breaker, apply_as_deletes
        self.delivery, self.parts = delivery, parts
        self.table = PartitionedTable(spark, f"{root}/state", PART, key)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = self.table.resume()
        if self.delivery is None:
            if done is None or batch_id > done:
                self._apply(batch, None, batch_id)
            return
        for number, step in open_steps(batch, self.delivery, batch_id, done):
            self._apply(batch.where(F.col(self.delivery) == number), number, step)

    def _apply(self, rows: DataFrame, number: int | None, step: int) -> None:
        changes.invalid_events(rows, self.key, self.sequence_by).write.mode("overwrite").parquet(f"{self.root}/quarantine/step={step}")
        at = F.struct(F.col(self.sequence_by).alias("sequence"), F.col(self.tie_breaker).alias("tie"))
        event = F.struct(*self.payload, F.coalesce(self.deletes, F.lit(False)).alias("deleted"), at.alias("at"))
        part = key_part([self.key], self.parts)
        newest = pin(changes.valid_events(rows, self.key, self.sequence_by).groupBy(self.key).agg(F.max_by(event, at).alias("new")))
        touched = [r[0] for r in newest.select(part).distinct().collect()]
        known = (self.table.read(touched).select(self.key, F.col("last").alias("was")) if self.table.exists()
                 else newest.select(self.key, F.col("new").alias("was")).limit(0))
        later = F.col("was").isNull() | (F.col("new.at") > F.col("was.at"))
        both = known.join(newest, self.key, "full").select(self.key, "was", F.when(later, F.col("new")).otherwise(F.col("was")).alias("last"))
        if number is not None:
            both = pin(both)
            self._publish(both, number)
        self.table.step(step, both.select(self.key, "last", part.alias(PART)), touched or ([] if self.table.exists() else [0]))

    def _publish(self, both: DataFrame, number: int) -> None:
        """Add a delivery's changes to the feed in one rename, unless a stopped run has done so."""
        commit = f"{self.root}/feed/commit-{number}"
        if path_exists(self.spark, commit):
            return

        def image(side: str, kind: str) -> Column:
            return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in self.payload], F.lit(kind).alias(CHANGE_TYPE))

        lived, lives = [F.col(side).isNotNull() & ~F.col(f"{side}.deleted") for side in ("was", "last")]
        same = same_values([F.col(f"was.{c}") for c in self.payload], [F.col(f"last.{c}") for c in self.payload])
        images = (F.when(lives & ~lived, F.array(image("last", "insert")))
                  .when(lived & ~lives, F.array(image("was", "delete")))
                  .when(lived & lives & ~same, F.array(image("was", "update_preimage"), image("last", "update_postimage"))))
        staged = f"{self.root}/feed_staged/{uuid.uuid4().hex}"
        (both.select(self.key, F.explode(images).alias("i")).select(self.key, "i.*", F.lit(number).cast("bigint").alias(COMMIT_VERSION))
         .write.parquet(staged))
        publish_folder(self.spark, staged, commit)

    def state(self) -> DataFrame:
        """Key and payload of every key whose last event is no delete."""
        return self.table.read().where("not last.deleted").select(self.key, *[F.col(f"last.{c}").alias(c) for c in self.payload])

    def feed(self) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.root}/feed")
