"""A Type 2 history in two time dimensions, from deliveries that arrive out of order.

``__START_AT`` and ``__END_AT`` say when a version was true by the sequence of the
events. ``recorded_in`` and ``replaced_in`` say which delivery wrote it and which
corrected it, so the history can be read as it was known after any delivery.

Versions known now lie in a table partitioned by a hash of the key, of which a
delivery replaces the partitions its keys fall in. Versions that a delivery
corrects are written once, to a folder of their own, and never read again by later
deliveries.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.config import pin
from dimhistory.operators import changes
from dimhistory.sources.partitions import PartitionedTable, key_part
from dimhistory.sources.tables import folder_names
from dimhistory.streaming.apply import PART

RECORDED, REPLACED = "recorded_in", "replaced_in"
_STEPS = 1_000_000  # more than the deliveries of one micro-batch


def open_steps(batch: DataFrame, delivery: str, batch_id: int, done: int | None) -> Iterator[tuple[int, int]]:
    """(delivery, step) of each delivery in a micro-batch after step ``done``, by rising delivery.

    A stream that starts with an empty batch gets delivery 0, so that its tables exist.
    """
    numbers = sorted(r[0] for r in batch.select(delivery).distinct().collect())
    for at, number in enumerate(numbers or ([0] if done is None else [])):
        step = batch_id * _STEPS + at
        if done is None or step > done:
            yield number, step


class DeliveryRecorder:
    """The ``foreachBatch`` function that applies a stream's deliveries one after another.

    ``delivery`` names the column with the number of the delivery that brought a
    row. A micro-batch may hold several deliveries; they are applied by rising
    number, each as a step that a restart neither loses nor repeats.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, sequence_by: str, delivery: str,
                 payload: Sequence[str], apply_kwargs: Mapping[str, object], parts: int = 64):
        self.spark, self.root, self.key, self.sequence_by, self.delivery = spark, root, key, sequence_by, delivery
        self.payload, self.apply_kwargs, self.parts = list(payload), dict(apply_kwargs), parts
        self.table = PartitionedTable(spark, f"{root}/known", PART, key)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        steps = list(open_steps(batch, self.delivery, batch_id, self.table.resume()))
        if len(steps) > 1:
            batch = self._by_delivery(batch, batch_id)
        for number, step in steps:
            self._record(batch.where(F.col(self.delivery) == number), number, step)

    def _by_delivery(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The micro-batch, stored with a folder for each delivery, so that a step reads only its own rows."""
        path = f"{self.root}/deliveries/batch={batch_id}"
        batch.hint("rebalance", F.col(self.delivery)).write.mode("overwrite").partitionBy(self.delivery).parquet(path)
        return self.spark.read.schema(batch.schema).parquet(path).select(*batch.columns)

    def _record(self, rows: DataFrame, number: int, step: int) -> None:
        keys = [self.key]
        changes.invalid_events(rows, keys, self.sequence_by).write.mode("overwrite").parquet(f"{self.root}/quarantine/step={step}")
        events = changes.valid_events(rows, keys, self.sequence_by).withColumn(PART, key_part(keys, self.parts))
        stored = f"{self.root}/events/step={step}"
        events.hint("rebalance", F.col(PART)).write.mode("overwrite").partitionBy(PART).parquet(stored)
        touched = [int(name.split("=")[1]) for name in folder_names(self.spark, stored)]
        history = changes.apply_changes(
            self.spark.read.schema(events.schema).parquet(f"{self.root}/events").where(F.col(PART).isin(touched)).drop(PART),
            keys, self.sequence_by, payload=self.payload, **self.apply_kwargs)

        version = F.struct(*self.payload, changes.END_AT)
        now = history.select(self.key, changes.START_AT, version.alias("now"), F.lit(True).alias("is_now"))
        if self.table.exists():
            known = self.table.read(touched).select(self.key, changes.START_AT, version.alias("was"), RECORDED)
        else:
            known = now.select(self.key, changes.START_AT, F.col("now").alias("was"), F.lit(0).cast("bigint").alias(RECORDED)).limit(0)
        both = known.join(now, [self.key, changes.START_AT], "full")
        was, is_now = F.col(RECORDED).isNotNull(), F.col("is_now").isNotNull()
        same = was & is_now & F.col("was").eqNullSafe(F.col("now"))
        this = F.lit(number).cast("bigint")

        def image(values: str, recorded, replaced):
            return F.struct(F.col(values).alias("v"), recorded.alias(RECORDED), replaced.cast("bigint").alias(REPLACED))

        images = F.when(same, F.array(image("was", F.col(RECORDED), F.lit(None)))).otherwise(F.filter(F.array(
            F.when(was, image("was", F.col(RECORDED), this)), F.when(is_now, image("now", this, F.lit(None)))), lambda i: i.isNotNull()))
        compared = pin(both.select(self.key, changes.START_AT, F.explode(images).alias("i"))
                       .select(self.key, *[F.col(f"i.v.{c}").alias(c) for c in self.payload], changes.START_AT,
                               F.col(f"i.v.{changes.END_AT}").alias(changes.END_AT), f"i.{RECORDED}", f"i.{REPLACED}"))
        (compared.where(F.col(REPLACED) > F.col(RECORDED)).write.mode("overwrite").parquet(f"{self.root}/replaced/step={step}"))
        current = compared.where(F.col(REPLACED).isNull()).withColumn(PART, key_part(keys, self.parts))
        self.table.step(step, current, touched or [0] if not self.table.exists() else touched)

    def history(self) -> DataFrame:
        """Every version the history ever held, with the deliveries that wrote and corrected it."""
        known = self.table.read().drop(PART)
        return known.unionByName(self.spark.read.schema(known.schema).parquet(f"{self.root}/replaced").select(*known.columns))
