"""Counts from flat token files made up for the tests."""

import random

import numpy as np

from dimhistory.llm.token_files import count_tokens


def test_documents_cross_blocks(spark, tmp_path):
    r = random.Random(1)
    want = set()
    for name in ("a", "b", "c"):
        documents = [[r.randrange(1, 60_000) for _ in range(r.choice([0, 1, 2, 3, 9, 40]))] for _ in range(50)]
        ids = [x for d in documents for x in [*d, 0]]
        if name != "a":  # files may end within a document
            ids = ids[:-1] if documents[-1] else ids
        np.array(ids, "<u2").tofile(tmp_path / name)
        start = 0
        for i, d in enumerate(documents):
            want.add((name, i, start, len(d), tuple([*d, 0, *(x for e in documents[i + 1:] for x in [*e, 0])][:2])))
            start += len(d) + 1
    (tmp_path / "empty").touch()
    got = count_tokens(spark, str(tmp_path), separator=0, head=2, block_tokens=7).collect()
    found = {(r.file.rsplit("/", 1)[1], r.document, r.start, r.n_tokens) for r in got}
    assert len(got) == len(found) and found == {w[:4] for w in want}
    assert all(r.n_tokens < 2 or (r.file[-1], r.document, r.start, r.n_tokens, tuple(r.head)) in want for r in got)


def test_files_may_exceed_two_gigabytes(spark, tmp_path):
    ends = [5, 1 << 29, (1 << 30) + 3]
    with open(tmp_path / "a large file", "wb") as file:  # sparse: zeros take no disk
        for end in ends:
            file.seek(2 * end)
            file.write(b"\7\0")
        file.truncate(2 * (ends[-1] + 11))
    got = count_tokens(spark, str(tmp_path), separator=7, block_tokens=1 << 24).collect()
    assert sorted((r.document, r.start, r.n_tokens) for r in got) == [
        (0, 0, 5), (1, 6, ends[1] - 6), (2, ends[1] + 1, ends[2] - ends[1] - 1), (3, ends[2] + 1, 10)]


def test_stores_that_only_spark_opens(spark, tmp_path):
    np.array([1, 2, 0, 3, 0], "<u2").tofile(tmp_path / "a")
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tokens.link./in", f"file://{tmp_path}")
    got = count_tokens(spark, "viewfs://tokens/in", separator=0, block_tokens=2).collect()
    assert sorted((r.document, r.start, r.n_tokens) for r in got) == [(0, 0, 2), (1, 3, 1)]
