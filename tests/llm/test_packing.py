"""Packing of documents into sequences. All texts are made up for the tests."""

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimhistory.llm import packing


def _padding(length, width):
    return 0 if length & (length - 1) == 0 else width - length


def _cheapest(places, penalties, width):
    """Least cost over all sets of cuts, by trying them all."""
    best = None
    for n in range(len(places) - 1):
        for inner in itertools.combinations(range(1, len(places) - 1), n):
            at = [0, *inner, len(places) - 1]
            sizes = [places[b] - places[a] for a, b in zip(at, at[1:])]
            if max(sizes) <= width:
                cost = sum(width - s for s in sizes[:-1]) + _padding(sizes[-1], width) + sum(penalties[i] for i in at[1:])
                best = cost if best is None else min(best, cost)
    return best


def test_windows_cost_as_little_as_the_best_of_all_cuts():
    r = random.Random(1)
    for _ in range(200):
        places = np.cumsum([0] + [r.randint(1, 10) for _ in range(r.randint(1, 9))])
        penalties = np.array([0] + [r.choice([0, 2, 7]) for _ in places[1:]])
        ends = packing.best_windows(places, penalties, 12)
        sizes = np.diff([0, *ends])
        assert ends[-1] == places[-1] and max(sizes) <= 12
        cost = sum(12 - sizes[:-1]) + _padding(int(sizes[-1]), 12) + sum(penalties[np.searchsorted(places, ends)])
        assert cost == _cheapest(places.tolist(), penalties.tolist(), 12)


@pytest.mark.parametrize("block", [5, 256])
def test_every_token_lies_in_one_piece(spark, block):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r = random.Random(2)
    words = "river stone. cloud meadow? harbour lantern copper violet".split()
    texts = [" ".join(r.choice(words) for _ in range(r.choice([1, 5, 60, 700]))) for _ in range(120)]
    texts += [None, "", texts[0], "x" * 20_000, "stone " * 9000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, tokens string").coalesce(2)
    rows = packing.pack_documents(docs, path, end_id=2, width=2048, block=block).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    plain = Tokenizer.from_file(path)
    plain.no_truncation()
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        parts = sorted(pieces[i], key=lambda p: p.start)
        assert b"".join(p.tokens for p in parts) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in parts] == np.cumsum([0] + [len(p.tokens) // 4 for p in parts])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    padding = total = 0
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        sizes = [len(p.tokens) // 4 for p in parts]
        assert [p.offset for p in parts] == np.cumsum([0] + sizes)[:-1].tolist() and sum(sizes) <= 2048
        padding, total = padding + _padding(sum(sizes), 2048), total + sum(sizes)
    assert padding < 0.03 * total
    assert packing.pack_documents(docs.limit(0), path, end_id=2).count() == 0


def test_checksums(spark, tmp_path):
    spark.createDataFrame([(None, "two words"), (7, None)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in packing.packed_documents(spark, str(tmp_path)).collect()}
    assert got[7].ids_crc32 == zlib.crc32(b"\2\0\0\0") and got[7].length == got[7].doc_tokens == 1
    assert set(got) == {None, 7}
