"""The benchmark scan against a plain search for every window. All texts are made up for the tests."""

import random
import re

import pytest

from dimhistory.llm.decontamination import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        w = _words(item)
        windows = [w[i:i + window] for i in range(max(1, len(w) - window + 1))] if w else []
        for x in windows:
            for i in range(len(words) - len(x) + 1):
                if words[i:i + len(x)] == x:
                    hit |= set(range(i, i + len(x)))
                    found.add(item_id)
    return len(words), hit, sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_hits_match_a_plain_search(spark, block_bytes):
    r = random.Random(3)
    words = ["Ab", "b", "é", "É", "d1", "日本", "x"]
    def make(n):
        return "".join(r.choice(words) + r.choice([" ", ", ", "\n", " -- "]) for _ in range(n))
    items = [(i, make(r.choice([1, 2, 4, 7]))) for i in range(12)] + [(None, "Ab b Ab b"), (3, "x x x"), (50, None), (51, "!")]
    docs = [(i, make(r.choice([0, 1, 5, 40])), "clash") for i in range(60)] + [(99, None, ""), (1, "Ab b x", ""), (1, "Ab b x", "")]
    got = find_benchmark_text(spark.createDataFrame(docs, "doc_id bigint, text string, items string"),
                              spark.createDataFrame(items, "item_id bigint, text string"),
                              window=3, block_bytes=block_bytes).collect()
    assert len(got) == len(docs)
    for row in got:
        n, hit, found = _plain(row.text, items, 3)
        covered = [i for h in row.hits for i in range(h.word, h.word + h.words)]
        assert (row.n_words, covered, row["items"]) == (n, sorted(hit), found)
        for h in row.hits:
            assert _words(row.text[h.start:h.end]) == _words(row.text)[h.word:h.word + h.words]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert find_benchmark_text(docs, items).first()["hits"] == []
    assert find_benchmark_text(docs.limit(0), items).count() == 0
