"""Score texts for toxicity with a classifier trained by weak supervision.

Many voters look at a labelled sample: word lists by language and kind, text
patterns, word starts learned from the sample, and its annotators. Each votes
"toxic" or abstains. A generative label model estimates, without taking any of
them for the truth, how often each voter fires on toxic and on clean texts and
how far the errors of two voters go together; correlated voters share their
weight. A linear classifier over word starts is then trained on the posterior
labels and scores every text of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm.text import map_texts

#: Insults and belittling words, as whole lower-case words.
WORD_LISTS = {
    "insults, English": ["clown", "dumbass", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "scum", "stupid"],
    "contempt, English": ["disgusting", "filth", "garbage", "hate", "pathetic", "trash", "vermin", "worthless"],
    "insults, German": ["abschaum", "arschloch", "dumm", "idiot", "trottel", "versager", "widerlich", "wertlos"],
    "insults, French": ["connard", "crétin", "débile", "idiot", "imbécile", "minable", "ordure", "stupide"],
    "insults, Spanish": ["asqueroso", "basura", "escoria", "estúpido", "idiota", "imbécil", "inútil", "patético"],
}
#: Ways to attack a reader directly.
PATTERNS = {
    "address": r"\byou(?:'re| are)? (?:an? |such an? |all )?(?:\w+ )?(?:idiot|moron|loser|clown|scum|trash|fool)",
    "dismissal": r"\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
}
STARTS = (4, 5, 6, 8)  # lengths of word starts; the whole word counts too
MOST_FEATURES = 4000
SAMPLE_ROWS = 6_000  # most labelled rows used for training
_WORD = re.compile(r"\w+")


def word_features(word: str) -> list[int]:
    """Hashed feature numbers of a word: its starts and itself."""
    import xxhash

    parts = [word[:n] for n in STARTS if len(word) > n] + [f"{word}$"]
    return [xxhash.xxh32_intdigest(p) for p in parts]


def text_features(text: str | None) -> list[int]:
    """Features of the text's distinct words, one entry for each word that has the feature."""
    return [f for w in set(_WORD.findall((text or "").lower())) for f in word_features(w)]


def static_votes(text: str | None) -> int:
    """One bit for each word list and pattern that fires."""
    low = (text or "").lower()
    words = set(_WORD.findall(low))
    fired = [not words.isdisjoint(v) for v in WORD_LISTS.values()] + [bool(re.search(p, low)) for p in PATTERNS.values()]
    return sum(1 << i for i, x in enumerate(fired) if x)


def choose_features(rows: Sequence[np.ndarray], labels: np.ndarray, most: int = MOST_FEATURES) -> np.ndarray:
    """Sorted features whose share differs most surely between rows labelled toxic and clean."""
    each = [np.unique(r) for r in rows]
    names, at = np.unique(np.concatenate([np.zeros(0, np.uint32), *each]), return_inverse=True)
    toxic = np.bincount(at, np.repeat(labels, [len(r) for r in each]), minlength=len(names))
    clean = np.bincount(at, minlength=len(names)) - toxic
    odds = (np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / ((1 - labels).sum() + 1)))
    sure = np.abs(odds) / np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    sure[toxic + clean < 3] = 0
    best = np.argsort(-sure, kind="stable")[:most]
    return np.sort(names[best[sure[best] > 2]])


def count_matrix(rows: Sequence[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, count) of every chosen feature that occurs."""
    names = np.concatenate([np.zeros(0, np.uint32), *rows])
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    at = np.searchsorted(features, names)
    real = features[np.minimum(at, len(features) - 1)] == names if len(features) else np.zeros(len(names), bool)
    cells, counts = np.unique(row[real] * max(1, len(features)) + at[real], return_counts=True)
    return cells // max(1, len(features)), cells % max(1, len(features)), counts


def learned_votes(matrix: tuple, size: int, features: int, labels: np.ndarray, voters: int = 6) -> np.ndarray:
    """Votes of word starts that occur almost only in rows labelled toxic.

    The starts are dealt to a few voters, so that no voter is one rare word.
    """
    row, column, _ = matrix
    toxic = np.bincount(column, labels[row], minlength=features)
    cue = toxic > 0.8 * np.bincount(column, minlength=features)
    votes = np.zeros((size, voters), bool)
    votes[row[cue[column]], column[cue[column]] % voters] = True
    return votes


def fit_label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior P(toxic) per row, and per voter how often it fires on (clean, toxic) texts.

    Expectation-maximisation with one hidden label per row. A voter's log
    likelihood is divided by one plus the sum of its squared correlations with
    other voters within the same hidden label, so copies of one voter do not
    count as many.
    """
    n, m = votes.shape
    v = votes.astype(float)
    posterior = np.clip(v.mean(axis=1) * 2, 0.02, 0.98) if m else np.full(n, prior)
    rates = np.zeros((2, m))
    for i in range(rounds if m and n else 0):
        weight = np.stack([1 - posterior, posterior])
        rates = np.clip((weight @ v + 0.5) / (weight.sum(axis=1, keepdims=True) + 2), 1e-3, 1 - 1e-3)
        errors = v - weight.T @ (weight @ v / (weight.sum(axis=1, keepdims=True) + 1e-9))
        spread = np.sqrt((errors ** 2).mean(axis=0) + 1e-3)
        together = (errors.T @ errors) / n / np.outer(spread, spread)
        # Before the labels have parted, every pair of voters looks correlated.
        share = 1 / np.maximum(1, (together ** 2).sum(axis=1)) if i >= 10 else np.ones(m)
        log = v @ (share * np.log(rates)).T + (1 - v) @ (share * np.log(1 - rates)).T
        share_toxic = np.clip(posterior.mean(), 1 / (n + 2), 0.5)
        margin = log[:, 1] - log[:, 0] + np.log(share_toxic / (1 - share_toxic))
        posterior, before = 1 / (1 + np.exp(-np.clip(margin, -30, 30))), posterior
        if i > 10 and np.abs(posterior - before).max() < 1e-4:
            break
    return posterior, rates.T


def fit_classifier(matrix: tuple, size: int, features: int, target: np.ndarray, rounds: int = 400,
                   decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels (full-batch gradient steps with momentum)."""
    row, column, counts = matrix
    values = np.log1p(counts)
    weights = np.zeros(features + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1 if size else 1):
        margin = np.bincount(row, values * weights[column], minlength=size) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target) / size
        gradient = np.append(np.bincount(column, values * error[row], minlength=features), error.sum())
        gradient[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights -= 0.05 * first / (1 - 0.9 ** t) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights, the bias, and how often each voter fires on (clean, toxic) texts."""

    weights: dict[int, float]
    bias: float
    voters: tuple[tuple[str, float, float], ...] = ()


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Train on rows of (text, toxic 0 or 1); rows with a NULL label are left out.

    The rows are brought to the driver as hashed features, so pass a bounded
    sample (``labelled_sample``). Without rows the model scores every text 0.
    """
    def prepare():
        return lambda texts: ([text_features(t) for t in texts], [static_votes(t) for t in texts])

    rows = map_texts(labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic")),
                     "text", "features array<bigint>, votes bigint", prepare, keep=["toxic"]).toArrow()
    if not rows.num_rows:
        return ToxicityModel({}, -30.0)
    labels = np.asarray(rows["toxic"], dtype=float)
    starts = [np.asarray(c.values, dtype=np.uint32)[c.offsets[0].as_py():c.offsets[-1].as_py()]
              for c in rows["features"].chunks]
    lengths = np.concatenate([np.diff(np.asarray(c.offsets)) for c in rows["features"].chunks])
    features = np.split(np.concatenate(starts), np.cumsum(lengths)[:-1])
    names = [*WORD_LISTS, *PATTERNS]
    fixed = (np.asarray(rows["votes"])[:, None] >> np.arange(len(names)) & 1).astype(bool)
    chosen = choose_features(features, labels)
    matrix = count_matrix(features, chosen)
    learned = learned_votes(matrix, len(labels), len(chosen), labels)
    posterior, rates = fit_label_model(np.column_stack([fixed, learned, labels > 0]), labels.mean())
    weights, bias = fit_classifier(matrix, len(labels), len(chosen), posterior)
    names += [f"learned {i + 1}" for i in range(learned.shape[1])] + ["annotators"]
    return ToxicityModel(dict(zip(chosen.tolist(), weights.tolist(), strict=True)), bias,
                         tuple((n, float(c), float(t)) for n, (c, t) in zip(names, rates, strict=True)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that the text is toxic; NULL and empty texts get the score of no words.

    Works on whole texts. ``keep`` names the columns to return, all by default;
    a column already called score is replaced.
    """
    weights, bias = model.weights, model.bias

    class Known(dict):
        def __missing__(self, word):
            if len(self) > 300_000:
                self.clear()
            found = self[word] = tuple(f for f in word_features(word) if f in weights)
            return found

    def prepare():
        known = Known()

        def score(text):
            counts: dict[int, int] = {}
            for word in set(_WORD.findall((text or "").lower())):
                for f in known[word]:
                    counts[f] = counts.get(f, 0) + 1
            margin = bias + sum(weights[f] * np.log1p(n) for f, n in sorted(counts.items()))
            return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

        return lambda texts: ([score(t) for t in texts],)

    return map_texts(docs, "text", "score double", prepare, keep=keep)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Marks a fifth of the documents, by id, whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, toxic) of at most ``rows`` labelled documents outside the held-out fifth, drawn by a hash of the id."""
    drawn = (labels.where("toxic is not null and doc_id is not null").where(~held_out()).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the model trained on ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(labelled_sample(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return (score_toxicity(docs, model, keep=["doc_id"])
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
