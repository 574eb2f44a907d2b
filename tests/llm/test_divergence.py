"""Source comparison against a plain version. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from dimhistory.llm import divergence

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _plain(docs, least_docs, top):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = [t.lower().decode() for t in TERM.findall((text or "").encode())]
        counts[lang or "", source or ""].update(found)
        in_docs[lang or ""].update(set(found))
    out = set()
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]
        groups = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))

        def f(a, b):
            return (a - b) ** 2 // (a + b)

        for s in groups:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(rows)}
    return out


def test_equals_a_plain_version(spark, monkeypatch):
    r = random.Random(3)
    words = ["river", "River", "été", "Été", "übergangslösungsbeispiel", "übergangslösungsbeispiele", "a", "日本語",
             "harbourmasters", "harbourmaster", "x" * 70, "x" * 71, *["w" + c * 3 for c in "abcdefghij"]]
    docs = [(" ".join(r.choice(words[:r.choice([4, 12, 22])]) + r.choice(["", ".", "7", "@"]) for _ in range(r.randint(0, 30))),
             r.choice(["en", "de", None]), r.choice(["s1", "s2", "é", None])) for _ in range(150)]
    docs += [(None, "en", "s9"), ("", "fr", "s1"), ("rare", "fr", "s2"), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, n int").repartition(3)
    for least in (1, 10):
        got = [tuple(row) for row in divergence.compare_sources(table, least, 3).collect()]
        assert len(got) == len(set(got)) and set(got) == _plain(docs, least, 3)
    assert divergence.compare_sources(table.limit(0)).count() == 0


def test_rare_prefixes_are_dropped_on_the_way():
    terms = divergence.Terms([b"Common rare", None, b"common commune"], np.array([5, 5, 5]))
    rows, docs, n = divergence.count_by_hash(terms.hashes(4), terms.doc)
    assert dict(zip([t[:4] for t in terms.texts(rows)], zip(docs.tolist(), n.tolist()))) == {b"comm": (2, 3), b"rare": (1, 1)}


def test_shares_do_not_overflow():
    n, total = np.array([2, 10**15, 3 * 10**14 + 7]), np.array([10**15] * 3)
    assert divergence.shares(n, total).tolist() == [1 + 10**9 * int(a) // 10**15 for a in n]
