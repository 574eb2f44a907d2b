"""Held-out quality and defined results of the toxicity scores. All texts are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import data_dir

from dimhistory.llm import toxicity
from dimhistory.llm.toxicity import fit_label_model, fit_toxicity, score_toxicity


def test_scores_separate_held_out_documents(spark):
    folder = data_dir("sf0.1")
    got = (toxicity.document_toxicity(spark, folder).where("held_out")
           .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("toxic is not null")
           .select("toxic", "predicted", "score").toPandas())
    toxic, clean = got[got.toxic == 1], got[got.toxic == 0]
    assert toxic.predicted.mean() > 0.85
    assert clean.predicted.mean() < 0.01
    ranks = got.score.rank()[got.toxic == 1]
    assert (ranks.sum() - len(toxic) * (len(toxic) + 1) / 2) / len(toxic) / len(clean) > 0.95


def test_every_row_is_scored(spark):
    rows = [(1, "you are an idiot", 7), (2, None, 7), (3, "", 7), (1, "you are an idiot", 7), (None, "word " * 100_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    labelled = spark.createDataFrame(
        [(f"you are an idiot and scum {i}", 1) for i in range(20)]
        + [(f"a calm text about river number {i}", 0) for i in range(60)] + [(None, 0), ("x", None)],
        "text string, toxic int")
    got = {(r.doc_id, r.text): r.score for r in score_toxicity(docs, fit_toxicity(labelled)).collect()}
    assert got[1, "you are an idiot"] > 0.5
    assert got[2, None] == got[3, ""] < 0.5
    assert score_toxicity(docs, fit_toxicity(labelled)).count() == 5
    empty = fit_toxicity(labelled.limit(0))
    assert score_toxicity(docs, empty).agg(F.max("score")).first()[0] < 1e-9


def test_label_model_discounts_copies_of_a_voter():
    r = np.random.default_rng(1)
    truth = r.random(4000) < 0.2
    good = [np.where(truth, r.random(4000) < 0.8, r.random(4000) < 0.02) for _ in range(4)]
    poor = np.where(truth, r.random(4000) < 0.3, r.random(4000) < 0.1)
    posterior, rates = fit_label_model(np.column_stack([*good, poor, poor, poor, poor]), 0.2)
    assert ((posterior > 0.5) == truth).mean() > 0.97
    assert rates[:4, 1].min() > 0.7 and rates[4, 1] == pytest.approx(0.3, abs=0.06)
