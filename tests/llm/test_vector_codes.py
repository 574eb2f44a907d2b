"""Vector codes against a plain version of Lloyd's rounds. All vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from dimhistory.llm import vector_codes


def _nearest(points, entries):
    return np.argmin(((points[:, None, :] - entries[None]) ** 2).sum(axis=2), axis=1)


@pytest.mark.parametrize("spread", [3, 400, 1 << 27])
@pytest.mark.parametrize("n", [1, 31, 700])
def test_assignment_equals_comparing_with_every_entry(n, spread):
    r = np.random.default_rng(n)
    centres = r.integers(-spread, spread, (9, 5))
    points = centres[r.integers(0, 9, n)] + r.integers(-2, 3, (n, 5))
    for count in (1, 20, 256):
        entries = centres[r.integers(0, 9, count)] + r.integers(-2, 3, (count, 5))
        codes, sums, sizes = vector_codes.Codebook(entries).assign(points)
        assert (codes == _nearest(points, entries)).all()
        assert (sizes == np.bincount(codes, minlength=count)).all()
        assert all((sums[e] == points[codes == e].sum(axis=0)).all() for e in range(count))


def test_query_equals_plain_rounds(spark, tmp_path):
    r = np.random.default_rng(5)
    vectors = (r.normal(size=(12, 8))[r.integers(0, 12, 600)] + r.normal(size=(600, 8)) / 5).astype(np.float32)
    rows = [(int(i), v.tolist(), int(i) % 3 or None) for i, v in zip(r.permutation(600), vectors, strict=True)]
    odd = [(1000, None, 1), (1001, [None] + [0.0] * 7, 1), (1002, [float("nan")] * 8, 1), (1003, [float("-inf")] * 8, 1)]
    table = spark.createDataFrame(odd + rows, "vec_id bigint, embedding array<float>, label int")
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")

    rows.sort()
    whole = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(np.float64) * 1024).astype(np.int64)
    codes, error, final = [], np.zeros(600, np.int64), []
    for points in np.split(whole, 4, axis=1):
        entries = points[:256].copy()
        for _ in range(4):
            near = _nearest(points, entries)
            for e in set(near.tolist()):
                entries[e] = points[near == e].sum(axis=0) // (near == e).sum()
        near = _nearest(points, entries)
        codes.append(near)
        error += ((points - entries[near]) ** 2).sum(axis=1)
        final += entries.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, final)).encode()).hexdigest()
    by_label = {label: sum(int(e) for e, (_, _, other) in zip(error, rows, strict=True) if other == label) for label in (None, 1, 2)}
    want = {(i, "".join(f"{c[i]:02x}" for c in codes), int(error[i]), by_label[rows[i][2]], digest) for i in range(600)}
    got = [tuple(row) for row in vector_codes.embedding_codes(spark, str(tmp_path)).collect()]
    assert len(got) == 600 and set(got) == want


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], "x"), (1, [0.5, 1.0], "x"), (None, [9.0, 1.0], "y")],
                                  "vec_id bigint, embedding array<double>, code string")
    books = vector_codes.fit_codebooks(table, parts=2)
    got = vector_codes.compress_vectors(table, books, keep=("vec_id", "code")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "0100", 0), (1, "0100", 0), (None, "0000", 0)]
    assert vector_codes.fit_codebooks(table.limit(0)) == []
    assert vector_codes.compress_vectors(table.limit(0), []).columns == ["vec_id", "code", "error"]
    with pytest.raises(Exception, match="one length"):
        vector_codes.fit_codebooks(table, parts=3)
