"""Find credentials in texts and estimate how many guesses each value resists.

Fixed patterns find assignments to names such as ``password``, access key ids
and long hexadecimal strings. Values after a wider set of credential names are
judged by their guess cost: a dynamic programme finds the cheapest way to
compose the value from common words, dates, repeats, keyboard walks and
brute-force spans. Only values that resist guessing are reported.
"""

from __future__ import annotations

import json
import math
import os
import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm.text import map_texts

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?a)(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Values in a credential's context: a credential name, a separator and a run without white space. A quoted value ends
#: at its closing quote, any other at a quote, a comma, a semicolon or an angle bracket.
CONTEXT = re.compile(
    r"""(?ia)(?:pass(?:phrase|code|word|wd)?|pwd|secret|token|credentials?|auth|login|(?:api|access|private|secret)[ _-]?key)"""
    r"""["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:"([^\s"]{6,}+)"|'([^\s']{6,}+)'|["']?([^\s"'<>,;]{6,}))""")
#: Further values: quoted phrases of several words, credentials of web requests, and passwords in the address of a server.
PHRASE = re.compile(r"""(?ia)(?:pass(?:phrase|code|word|wd)?|pwd|secret)["']?[ \t]*(?:=>|:=|[:=])[ \t]*"""
                    r"""(?:"([^\s"]++ [^"\r\n]*+)"|'([^\s']++ [^'\r\n]*+)')""")
REQUEST = re.compile(r"""(?ia)authorization["']?[ \t]*[:=][ \t]*["']?(?:bearer|basic|token)[ \t]+([^\s"'<>,;]{6,})""")
ADDRESS = re.compile(r"""://[^\s/:@"'<>]*+:([^\s/@"'<>]{6,})@""")
MIN_GUESSES = 8.0  # log10 of the guesses that a reported value resists

#: Words common in passwords, most frequent first; the rank is the number of guesses.
COMMON_WORDS = """password admin welcome login master dragon monkey letmein sunshine princess football baseball
shadow michael jennifer jordan hunter ranger soccer hockey killer george charlie andrew thomas summer winter spring
autumn secret token example changeme default test user root guest hello love money freedom flower banana orange apple
purple silver golden diamond tiger eagle falcon phoenix computer internet server database oracle access private
public system service account office company London Paris Berlin January February March April May June July August
September October November December Monday Tuesday Wednesday Thursday Friday Saturday Sunday""".lower().split()
_LEET = str.maketrans("@4301!5$7", "aaeoiisst")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_WALKS = {a + b for row in KEY_ROWS for x in (row, row[::-1]) for a, b in zip(x, x[1:])}
_DATE = re.compile(r"(?a)(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def _alphabet(c: str) -> int:
    return 10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 1000


@lru_cache(maxsize=2)
def word_ranks(vocabulary: str | None = None) -> tuple[dict[str, int], int]:
    """Guesses needed for each known word, and the length of the longest.

    ``vocabulary`` names a tokenizer file whose entries end whole words with
    ``</w>``, frequent ones first; its words follow the common ones.
    """
    ranks = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
    if vocabulary:
        with open(vocabulary, encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"]
        for entry in sorted(entries, key=entries.get):
            word = entry.removesuffix("</w>")
            if word != entry and len(word) > 2 and word.isalpha():
                ranks.setdefault(word, len(ranks) + 1)
    return ranks, max(map(len, ranks))


def guess_cost(value: str, vocabulary: str | None = None) -> float:
    """log10 of the fewest guesses that find ``value``, over all ways to cut it into guessable spans.

    ``vocabulary`` adds words (see ``word_ranks``). The work grows in proportion to the length of the value.
    """
    ranks, longest = word_ranks(vocabulary)
    low = value.lower()
    plain = low.translate(_LEET)
    n = len(value)
    best = [0.0] + [math.inf] * n
    walk = repeat = 0  # starts of the keyboard walk and of the repeat that end here

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for i in range(n):
        # One more character of a brute-force span.
        reach(i + 1, best[i] + math.log10(_alphabet(value[i])))
        for j in range(i + 3, min(n, i + longest) + 1):
            rank = ranks.get(low[i:j]) or 4 * ranks.get(plain[i:j], 0)
            if rank:
                reach(j, best[i] + math.log10(rank * (1 if value[i:j] == low[i:j] else 4) + 1))
        if value[i].isdigit() and (m := _DATE.match(value, i)):
            reach(m.end(), best[i] + math.log10(120 if m.end() - i == 4 else 120 * 365))
        if i and low[i - 1:i + 1] not in _WALKS:
            walk = i
        if i - walk >= 2:
            reach(i + 1, best[walk] + math.log10(40 * (i - walk + 1)))
        if i and value[i] != value[i - 1]:
            repeat = i
        if i - repeat >= 2:
            reach(i + 1, best[repeat] + math.log10(_alphabet(value[i]) * (i - repeat + 1)))
    return best[n]


def find_spans(text: str | None, min_guesses: float = MIN_GUESSES, vocabulary: str | None = None) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, guess cost) of every finding, by start and then kind; offsets count code points."""
    text = text or ""
    found = [(m.start(), m.end(), "access", guess_cost(m[0], vocabulary)) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex", guess_cost(m[0], vocabulary)) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign", guess_cost(m[2], vocabulary)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        for pattern in (PHRASE, CONTEXT, REQUEST, ADDRESS):
            known = sorted((s, e) for s, e, _, _ in found)
            reach = list(accumulate((e for _, e in known), max))
            for m in pattern.finditer(text):
                start, end = m.span(m.lastindex)
                # A span found before may end within the value; the rest of it is as secret.
                before = bisect_right(known, (start, math.inf))
                if before and reach[before - 1] >= end:
                    continue
                cost = guess_cost(m[m.lastindex], vocabulary)
                if cost >= min_guesses:
                    found.append((start, end, "guess", cost))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2]), f[1]))


def find_secrets(docs: DataFrame, keep: list[str] | None = None, min_guesses: float = MIN_GUESSES,
                 vocabulary: str | None = None) -> DataFrame:
    """Add ``secrets``: kind, start, end (code points, end exclusive) and log10_guesses of every finding.

    Whole texts are searched; NULL and empty texts have no findings. Kinds may
    overlap. Repeated rows are searched alike, an empty table gives an empty one,
    and a column already called secrets is replaced. ``vocabulary`` is the path of
    a word list that every worker can read (see ``word_ranks``).
    """
    def prepare():
        def work(texts):
            return ([[{"kind": k, "start": s, "end": e, "log10_guesses": c} for s, e, k, c in find_spans(t, min_guesses, vocabulary)]
                     for t in texts],)
        return work

    return map_texts(docs, "text", "secrets array<struct<kind:string,start:int,end:int,log10_guesses:double>>",
                     prepare, keep=keep)


def redact_secrets(docs: DataFrame, mark: str = "[secret]", vocabulary: str | None = None) -> DataFrame:
    """Replace every finding in ``text`` by ``mark``; overlapping findings become one mark. NULL stays NULL."""
    def redact(text):
        out, at = [], 0
        for start, end, *_ in find_spans(text, vocabulary=vocabulary):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    cleaned = map_texts(docs.withColumnRenamed("text", "_raw"), "_raw", "text string",
                        lambda: lambda texts: ([redact(t) for t in texts],))
    return cleaned.select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans as text, with a digest of the fixed patterns' spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"],
                         vocabulary=f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"))
