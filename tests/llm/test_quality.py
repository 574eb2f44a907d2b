"""Measures against a plain count, and verdicts against labels. Small texts are made up for the tests."""

import random
import re

from support import data_dir

from dimhistory.llm.quality import document_quality, fit_rules, judge_quality, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_a_plain_count(spark):
    r = random.Random(1)
    words = ["a", "bb", "é#", "|", "😀", "x$%"]
    texts = ["".join(r.choice(words[:r.choice([1, 2, 6])]) + r.choice([" ", " ", "\n", "\t\x0b", "\xa0", "\r\n"])
                     for _ in range(r.choice([0, 1, 7, 8, 9, 16, 17, 40, 120]))) for _ in range(150)]
    texts += [None, "", " \n ", "same line\nsame line\n\n\nsame line", "w " * 60_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    got = {x.doc_id: (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) for x in measure(docs).collect()}
    for i, text in enumerate(texts[:-1]):
        assert got[i] == _plain(text), text
    assert got[len(texts) - 1] == (60_000, 60_000, 0, 0, 60_000)
    assert judge_quality(docs.limit(0)).count() == 0


def test_verdicts_follow_labels(spark):
    folder = data_dir("sf0.1")
    got = (document_quality(spark, folder).drop("quality")
           .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality is not null").toPandas())
    long = got[got.n_words >= 20]
    assert long[long.quality == 1].kept.mean() > 0.97
    assert long[long.quality == 0].kept.mean() < 0.2


def test_a_rule_that_votes_at_random_gets_little_weight():
    r = random.Random(2)
    votes = {}
    for _ in range(5000):
        good = r.random() < 0.7
        v = tuple(1 if (r.random() < 0.95) == good else -1 for _ in range(4)) + (r.choice([1, -1]),)
        votes[v] = votes.get(v, 0) + 1
    start, weights = fit_rules(sorted(votes.items()))
    assert weights[0][0] > 0.5 and weights[0][1] < 1.5 * weights[4][1] < 0
