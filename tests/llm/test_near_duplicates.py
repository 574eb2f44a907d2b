"""The similarity join against a comparison of all pairs. All texts are made up for the tests."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimhistory.config import PREFIX, ensure_checkpoint_dir
from dimhistory.llm.near_duplicates import keep_one_per_group, near_duplicates, shingle_set, tile_keys
from dimhistory.llm.tables import small_batches

SCHEMA = "doc_id bigint, text string, n bigint, tiles string"


def _groups(rows, words, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in ids}


def _corpus(seed):
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = []
    for size in [1, 2, 3, 4, 5, 7, 9, 12, 16, 25, 40, 80, 150, 300]:
        base = [r.choice(vocabulary) for _ in range(size)]
        for edits in [0, 0, 1, 1, 2, 3, 5, 8]:
            copy = list(base)
            for _ in range(min(edits, size)):
                at = r.randrange(len(copy))
                copy[at:at + 1] = r.choice([[], [r.choice(vocabulary)], [r.choice(vocabulary), "x"]])
            texts.append(" ".join(copy))
    chain = [f"c{i}" for i in range(120)]
    texts += [" ".join(chain[i:i + 60]) for i in range(0, 40, 2)]
    texts += [None, "", " \t\n", "The Same", "the\tsame", "the same"]
    r.shuffle(texts)
    return [(i * 3 + 1, t, 1, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("words,percent,seed", [(4, 85, 1), (5, 80, 2), (1, 60, 3)])
def test_groups_match_all_pairs(spark, words, percent, seed):
    rows = _corpus(seed)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(rows, words, percent)
    assert len(got) == len(rows)


def test_large_tiles_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("dimhistory.llm.near_duplicates.BLOCK_ROWS", 3)
    rows = _corpus(4)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(rows, 4, 85)


def test_large_steps_go_in_turns_and_leave_no_tiles(spark, monkeypatch):
    monkeypatch.setattr("dimhistory.llm.near_duplicates.TURN_TILES", 500)
    monkeypatch.setattr("dimhistory.llm.near_duplicates.TURN_PAIRS", 20)
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"), PREFIX, "near_duplicates")
    before = set(folder.glob("*"))
    rows = _corpus(7)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(rows, 4, 85)
    left = set(folder.glob("*")) - before
    assert [spark.read.parquet(str(path)).columns for path in left] == [["doc_id", "n", "content", "bits"]]


def test_long_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    long = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    with small_batches(spark):
        got = long.mapInArrow(sizes, "n bigint, size bigint").collect()
    assert sum(r.n for r in got) == 300
    assert max(r.size for r in got) < 5_000_000


def test_linked_sets_share_a_tile():
    r = random.Random(5)
    for _ in range(3000):
        size = r.choice([1, 2, 3, 5, 6, 7, 8, 13, 20, 33, 70, 200])
        base = [r.getrandbits(64) for _ in range(size)]
        other = base[:]
        for _ in range(r.randrange(size // 6 + 2)):
            other[r.randrange(len(other))] = r.getrandbits(64)
        other = other[r.randrange(size // 8 + 1):] or base
        a, b = set(base), set(other)
        if 100 * len(a & b) >= 85 * len(a | b):
            x, y = (np.array(sorted(s), np.uint64) for s in (a, b))
            assert set(tile_keys(x, 85)) & set(tile_keys(y, 85))


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(5, "a b c d e f", 1, ""), (5, "a b c d e f", 1, ""), (None, "a b c d e f", 1, ""), (None, "z", 1, "")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == [(5, 5), (5, 5), (None, 5), (None, None)]


def test_shingle_set_of_a_long_text():
    assert len(shingle_set(b"a b " * 200_000, 4)) == 2


def test_one_document_of_each_group_stays(spark):
    rows = [(*r, ) for r in _corpus(6)]
    rows += [rows[0], rows[0], (None, rows[1][1], 1, "clash")]
    kept = keep_one_per_group(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    groups = _groups(rows[:-3], 4, 85)
    assert sorted(r.doc_id for r in kept if r.doc_id) == sorted({c for _, c in groups.values()})
    assert sum(r.doc_id is None for r in kept) == 1
    assert all((r.doc_id, r.text) in {x[:2] for x in rows} for r in kept)
