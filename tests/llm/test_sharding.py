"""The permutation and the shards it gives."""

import zlib

import pytest
from pyspark.sql import functions as F

from dimhistory.llm.sharding import permuted, shard_documents


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 7, 50, 101, 4099, 10_000])
def test_every_position_is_taken_once(spark, rows):
    got = [r[0] for r in spark.range(rows).select(permuted(F.col("id"), rows, seed=3)).collect()]
    assert sorted(got) == list(range(rows))
    assert rows < 50 or got != sorted(got)


def test_shards(spark):
    rows = [(i, "é" * (i % 9), "x") for i in range(500)] + [(7, None, "x"), (None, "", "x"), (3, "ééé", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    got = shard_documents(docs, shards=7).collect()
    assert len(got) == len(rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} <= {71, 72}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == sorted(
        (str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    again = shard_documents(docs.repartition(5), shards=7).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert shard_documents(docs.limit(0)).count() == 0
