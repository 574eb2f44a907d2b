"""The whole pipeline over a small table with odd rows. All texts and credentials are made up for the tests."""

import corpus_pipeline

WORDS = "river stone cloud meadow harbour lantern copper violet thunder garden mirror ladder".split()


def _text(seed, n):
    return " ".join(WORDS[(seed * 7 + i * i + i // 3) % 12] + str((seed * 31 + i) % 97) for i in range(n))


def test_stages_in_order(spark, tmp_path):
    base = _text(1, 60)
    leak = _text(2, 12)
    docs = [(i + 10, _text(i + 10, 40), "en", "s", 1) for i in range(40)]
    docs += [(i + 100, f"{_text(i + 100, 12)} you are an idiot and scum", "en", "s", 1) for i in range(20)]
    docs += [(1, base, "en", "s", 1), (2, base, None, None, None), (3, f"{base} end", "en", "s", 1),
             (4, f"{_text(4, 20)} {leak} {_text(5, 20)}", "en", "s", 1), (5, None, "en", "s", None), (6, "", "en", "s", 0),
             (7, f"{_text(7, 20)} password=a1b2c3d4e5f6", "en", "s", 1), (1, base, "en", "s", 1)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i + 100, 1, 1) for i in range(20)] + [(i + 10, 1, 0) for i in range(40)],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    source = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, source, str(tmp_path))
        assert out.dtypes == source.dtypes, name
        assert stage(spark, source.limit(0), str(tmp_path)).count() == 0, name
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == sorted([1, 5, 6, 7, *(i + 10 for i in range(40))])
    assert got[5].token_ids == [] and len(got[7].token_ids) > 20


def test_columns_with_the_names_of_results_stay(spark, tmp_path):
    extra = ["score", "node", "n_words", "items", "hits", "component", "_may_go", "slot"]
    rows = [(i, _text(i, 40), *[f"{c}{i}" for c in extra]) for i in range(30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *extra])
    spark.createDataFrame([(i, 1, int(i % 2)) for i in range(30)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "no such passage anywhere")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        assert all(r[c] == f"{c}{r.doc_id}" for r in out.collect() for c in extra), name
