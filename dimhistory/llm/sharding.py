"""Deal documents to shards in a reproducible random order that can be computed.

Every row gets a global row number by doc_id. A keyed Feistel permutation over
exactly as many numbers maps it to a position, and the position gives the shard
and the slot within it. Nothing but the number of rows is needed to find where
a row went, or which row fills a slot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.config import pin

ROUNDS = 6
WALK = 64


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """Position of row ``number`` (0 to ``rows`` - 1) in a keyed random order; each position is taken once.

    The number is split over a grid of two nearly equal sides, and each round
    shifts one side by a hash of the other. The grid has fewer spare cells than
    one side is long; a result on a spare cell is permuted again until it falls
    in range. A walk can meet no more than all spare cells; where there are more
    than ``WALK`` of them they make up less than one cell in ``WALK``, so a
    walk of that length does not happen in practice.
    """
    a = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    b = max(1, -(-rows // a))
    sides = F.lit(a).cast("bigint"), F.lit(b).cast("bigint")

    def step(state: Column, i: Column) -> Column:
        left, right = state["l"], state["r"]
        key = i + F.lit(seed).cast("bigint") * ROUNDS
        moved_left = F.struct(F.pmod(left + F.pmod(F.xxhash64(right, key), sides[0]), sides[0]).alias("l"), right.alias("r"))
        moved_right = F.struct(left.alias("l"), F.pmod(right + F.pmod(F.xxhash64(left, key), sides[1]), sides[1]).alias("r"))
        return F.when(i % 2 == 0, moved_left).otherwise(moved_right)

    def once(x: Column) -> Column:
        start = F.struct(F.floor(x / sides[1]).cast("bigint").alias("l"), F.pmod(x, sides[1]).alias("r"))
        rounds = F.array(*[F.lit(i).cast("bigint") for i in range(ROUNDS)])
        return F.aggregate(rounds, start, step, lambda s: s["l"] * sides[1] + s["r"])

    walk = F.array_repeat(F.lit(0), min(a * b - rows, WALK))
    return F.aggregate(walk, once(number.cast("bigint")), lambda x, _: F.when(x < rows, x).otherwise(once(x)))


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` (from 0, by ``order``, without gaps) to narrow rows, and return how many there are.

    Rows are sorted by ranges; the count of rows in earlier ranges gives each
    range its offset, so no task sees more than its range.
    """
    tied = pin(rows.withColumn("_tie", F.monotonically_increasing_id()))  # equal rows may be split over ranges
    place = F.monotonically_increasing_id()
    dealt = pin(tied.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
                .withColumns({"_range": F.shiftright(place, 33), "_at": place.bitwiseAND(F.lit((1 << 33) - 1))}))
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row for each range, however many documents there are.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pin(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    total = offsets.agg(F.sum("_n")).first()[0] or 0
    return (dealt.join(F.broadcast(offsets), "_range")
            .withColumn("row_number", F.col("_before") + F.col("_at")).drop("_range", "_at", "_n", "_before"), total)


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Shard and slot of each row of ``docs`` (doc_id, text); shard sizes in rows differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard
    and slot (from 0 in each shard, without gaps). NULL texts count as empty.
    Rows are numbered by doc_id, NULL first, then by checksum and size, so the
    result does not depend on how the table is stored; equal rows are
    interchangeable. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows, total = numbered(docs.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
                                       F.crc32(text.cast("binary")).alias("text_crc32")),
                           ["doc_id", "text_crc32", "size"])
    at = rows.withColumn("_position", permuted(F.col("row_number"), total, seed))
    return at.select("doc_id", "size", "text_crc32", (F.col("_position") % shards).cast("int").alias("shard"),
                     F.floor(F.col("_position") / shards).cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards with row counts at most one apart."""
    return (shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
