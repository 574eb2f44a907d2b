"""Judge text quality by rules whose reliability is estimated from the corpus.

Each rule looks at one measure of a text and votes good, bad or abstains.
Rules for one kind of poor text abstain on all others. Expectation-maximisation
over the votes of all documents estimates how often each rule is right. A text is kept when the posterior probability that it is
good is at least one half, so one failed rule alone need not reject it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.config import pin

SPACE = r"[\x20\x09-\x0D]+"
GOOD_SHARE = 0.8  # of texts, before any vote
TRUST = 1.0  # weight of the belief that a rule's bad votes are right, against what the corpus shows
SPAN = 8  # words in a repeated window


def _per(count: str, of: str = "n_words") -> Column:
    return F.col(count) / F.greatest(F.col(of), F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """Name -> (votes bad, votes good); a rule abstains where neither holds."""
    size, never = F.col("n_words"), F.lit(False)
    return {
        "symbols": (_per("n_symbols") > 0.2, never),
        "repeated passages": (_per("n_repeat_words") > 0.2, never),
        "repeated lines": (_per("n_dup_lines", "n_lines") > 0.5, never),
        "capitals": (_per("n_capitals", "word_chars") > 0.3, never),
        "exclamation": (_per("n_marks") > 0.3, never),
        "word length": ((_per("word_chars") < 2.5) | (_per("word_chars") > 14), _per("word_chars").between(3, 11)),
        "length": (size < 20, size >= 60),
    }


def measure(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, per row of ``docs`` (doc_id, text); a NULL text has no words.

    n_repeat_words counts the words inside 8-word windows that occur twice or
    more in the text, the first occurrence included.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.lit(0).cast("bigint")

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("bigint")

    words = docs.select("doc_id", "text", F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = words.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        left(SPACE).alias("word_chars"), left(r"[^#*$%&|<>]+").alias("n_symbols"),
        left(r"[^A-ZÀ-ÖØ-Þ]+").alias("n_capitals"), left(r"[^!?]+").alias("n_marks"),
        lines.alias("lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # Windows are compared by their hashes. Each step is a column of its own, as a lambda would repeat it per element.
    windows = counted.select(
        "*", F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("n_words") > SPAN, F.transform(
            F.sequence(F.lit(0), (F.col("n_words") - SPAN).cast("int")),
            lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(SPAN)]))).alias("windows")).drop("lines", "hashes")
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    places = ordered.withColumn("places", F.array_sort(F.transform(F.filter(
        "ordered", lambda x, i: F.coalesce(x["h"] == F.get("ordered", i - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("ordered", i + 1)["h"], F.lit(False))), lambda x: x["i"]))).drop("ordered")
    covered = F.aggregate(F.transform("places", lambda p, i: F.least(
        F.coalesce(F.get("places", i + 1) - p, F.lit(SPAN)), F.lit(SPAN))), none, lambda total, n: total + n)
    return places.withColumn("n_repeat_words", F.coalesce(covered, none)).drop("places")


def fit_rules(votes: list[tuple[tuple[int, ...], int]], share: float = GOOD_SHARE,
              rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Log odds that a text is good before any vote, and what a (good, bad) vote of each rule adds.

    ``votes`` has each pattern of votes (1 good, -1 bad, 0 abstains) with its
    count, so its size depends on the number of rules alone. A rule's weight
    compares how often it casts that vote on good and on bad texts; abstaining
    says nothing. As most texts get few votes, the ``share`` of good texts is
    given, not estimated, and to a rule's bad votes are added ``TRUST`` times as
    many imagined ones of which 95 % are right. The estimate starts from the strict reading, in which any bad
    vote makes a text bad: kinds of poor text differ, and each is often seen by
    one rule only.
    """
    total = sum(n for _, n in votes)
    width = len(votes[0][0]) if votes else 0
    start, weights = math.log(share / (1 - share)), [(0.0, 0.0)] * width
    good = [0.05 if -1 in v else 0.95 for v, _ in votes]
    for _ in range(rounds if total else 0):
        good_texts = sum(n * g for (_, n), g in zip(votes, good, strict=True))
        fitted = []
        for r in range(width):
            cast = {(side, vote): 0.5 for side in (0, 1) for vote in (1, -1)}
            for (v, n), g in zip(votes, good, strict=True):
                if v[r]:
                    cast[1, v[r]] += n * g
                    cast[0, v[r]] += n * (1 - g)
            bad_votes = TRUST * sum(n for v, n in votes if v[r] < 0)
            cast[0, -1] += 0.95 * bad_votes
            cast[1, -1] += 0.05 * bad_votes
            fitted.append(tuple(math.log(cast[1, vote] / (good_texts + 1))
                                - math.log(cast[0, vote] / (total - good_texts + 1)) for vote in (1, -1)))
        moved = max((abs(a - b) for x, y in zip(weights, fitted, strict=True) for a, b in zip(x, y, strict=True)), default=0)
        weights = fitted
        if moved < 1e-6:
            break
        good = [posterior(v, start, weights) for v, _ in votes]
    return start, weights


def posterior(vote: tuple[int, ...], start: float, weights: list[tuple[float, float]]) -> float:
    odds = start + sum(w[v < 0] for v, w in zip(vote, weights, strict=True) if v)
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures of each row of ``docs`` (doc_id, text), with ``quality``, the probability that the text is good.

    Rows are judged one by one, repeated ones too; other columns are ignored.
    """
    named = rules()
    vote = F.array(*[F.when(bad, -1).when(good, 1).otherwise(0) for bad, good in named.values()])
    voted = pin(measure(docs).withColumn("votes", vote))
    patterns = [(tuple(r["votes"]), r["count"]) for r in voted.groupBy("votes").count().orderBy("votes").collect()]
    start, weights = fit_rules(patterns)
    odds = F.lit(start)
    for i, (good, bad) in enumerate(weights):
        odds = odds + F.when(F.get("votes", F.lit(i)) > 0, good).when(F.get("votes", F.lit(i)) < 0, bad).otherwise(0.0)
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document; very short and mostly repeated texts fail whatever the rules say."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
