"""Prepare a document table for language-model training, stage by stage.

Each stage takes all documents its predecessor kept and returns a DataFrame
that is written as Parquet before the next one reads it. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.config import job_root
from dimhistory.llm.bpe import encode_texts
from dimhistory.llm.decontamination import find_benchmark_text
from dimhistory.llm.near_duplicates import keep_one_per_group
from dimhistory.llm.secrets import redact_secrets
from dimhistory.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity


def _vocabulary() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def _hand_over_few_rows(spark: SparkSession) -> None:
    """Let the session send whole texts to Python in batches of a few MB; by default a batch has 10,000 rows or 64 MB."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def _apart(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``judge`` on ``docs`` with neutral names for all columns but id and text, so that none can clash with its own."""
    _hand_over_few_rows(docs.sparkSession)
    names = {c: f"_kept_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    judged = judge(docs.withColumnsRenamed(names))
    return judged.select("doc_id", "text", *names.values()).withColumnsRenamed({n: c for c, n in names.items()}).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, does not reject."""
    model = fit_toxicity(labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return _apart(docs, lambda d: score_toxicity(d, model).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return _apart(docs, keep_one_per_group)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of ``benchmark``."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _apart(docs, lambda d: find_benchmark_text(d, benchmark).where(F.size("hits") == 0))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` brought up to date."""
    _hand_over_few_rows(spark)
    clean = redact_secrets(docs, vocabulary=_vocabulary())
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, with its id, language and source."""
    _hand_over_few_rows(spark)
    keep = [c for c in ("doc_id", "lang", "source") if c in docs.columns]
    return encode_texts(docs, _vocabulary(), keep)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept in the shared checkpoint folder."""
    root = job_root(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
