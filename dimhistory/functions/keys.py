"""Generated surrogate keys (identity columns) without a single-task window.

A global ``row_number()`` runs in one task, and
``monotonically_increasing_id`` changes with partitioning. Instead the new
rows are range-partitioned by business key, pinned with ``checkpoint()``,
counted per partition, and numbered as previous maximum + rows in earlier
partitions + position in their own partition. The numbers are dense and
follow business-key order, so they do not depend on how the input was
partitioned, and the only driver-side value is the previous maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.config import pin


def max_key(df: DataFrame, column: str) -> int:
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_identity(rows: DataFrame, order_by: Sequence[str], name: str, start_after: int,
                    partitions: int | None = None) -> DataFrame:
    """Number ``rows`` start_after+1, start_after+2, ... in ``order_by`` order.

    ``order_by`` should identify rows uniquely (ties are numbered in an
    arbitrary but fixed order once checkpointed).
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumns({"__dh_part": F.spark_partition_id(),
                            "__dh_mono": F.monotonically_increasing_id()}))
    ranged = pin(ranged)
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = (ranged.groupBy("__dh_part")
               .agg(F.count(F.lit(1)).alias("__dh_n"), F.min("__dh_mono").alias("__dh_first"))
               .withColumn("__dh_before",
                           F.sum("__dh_n").over(Window.orderBy("__dh_part")
                                                .rowsBetween(Window.unboundedPreceding, -1)))
               .select("__dh_part", "__dh_first", F.coalesce("__dh_before", F.lit(0)).alias("__dh_before")))
    numbered = ranged.join(F.broadcast(offsets), "__dh_part")
    identity = (F.lit(start_after) + F.col("__dh_before")
                + (F.col("__dh_mono") - F.col("__dh_first")) + F.lit(1)).cast("bigint")
    return numbered.withColumn(name, identity).drop("__dh_part", "__dh_mono", "__dh_first", "__dh_before")
