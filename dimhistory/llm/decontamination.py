"""Find benchmark passages in documents with one word automaton.

The questions and answers of a benchmark are normalised to words and cut into
windows of ten. All windows form one Aho-Corasick automaton over word numbers,
which reads each document once and reports every window it contains. Matches
are kept as word ranges and mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.config import pin
from dimhistory.llm.text import map_texts

WINDOW = 10
BLOCK_BYTES = 4 << 20  # benchmark text in one automaton
#: Runs of digits, a-z and everything beyond ASCII, on lower-case UTF-8 bytes.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

RESULTS = "n_words bigint, items array<string>, hits array<struct<start:int,end:int,word:bigint,words:bigint>>"


def benchmark_automaton(items: list[tuple], window: int = WINDOW):
    """(automaton, word numbers, item ids by window number) of (item_id, text) pairs.

    An item of fewer words than a window, but not none, is one window. Only
    words of the benchmark have numbers; any other word breaks a match.
    """
    import ahocorasick

    numbers: dict[bytes, int] = {}
    owners: dict[tuple, set] = defaultdict(set)
    for item_id, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in WORD.findall((text or "").encode().lower())]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners[tuple(words[i:i + window])].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for number, key in enumerate(owners):
        automaton.add_word(key, (number, len(key)))
    automaton.make_automaton()
    return automaton, numbers, list(owners.values())


def _scan(docs: DataFrame, items: list[tuple], window: int, keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def prepare():
        automaton, numbers, owners = benchmark_automaton(shared.value, window)

        def scan(text: bytes | None):
            low = (text or b"").lower()
            words = WORD.findall(low)
            if not owners or not words:
                return len(words), [], []
            found, ranges = set(), []
            for last, (number, length) in automaton.iter(tuple([numbers.get(w, 0) for w in words])):
                found |= owners[number]
                first = last - length + 1
                while ranges and first <= ranges[-1][1] + 1:
                    first = min(first, ranges.pop()[0])
                ranges.append((first, last))
            hits = []
            if ranges:
                at = [m.span() for m in WORD.finditer(low)]
                char = byte = 0
                for first, last in ranges:
                    start = char + len(text[byte:at[first][0]].decode())
                    char = start + len(text[at[first][0]:at[last][1]].decode())
                    byte = at[last][1]
                    hits.append({"start": start, "end": char, "word": first, "words": last - first + 1})
            return len(words), sorted(str(i) for i in found if i is not None), hits

        return lambda texts: tuple(zip(*map(scan, texts), strict=True))

    return map_texts(docs, "text", RESULTS, prepare, keep=keep, binary=True)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add where each text repeats ``benchmark`` (item_id, text).

    New columns: n_words; items, the ids (as sorted strings) of items with a
    window in the text; and hits, disjoint ranges as code-point offsets (start,
    end) and word positions (word, words). NULL and empty texts have no words
    and no hits; repeated items count once; an item without an id marks hits
    but is not listed. Columns of ``docs`` with these names are replaced.

    A benchmark of more than ``block_bytes`` is split by a hash into automata
    of about that size, and the documents are read once for each.
    """
    keep = [c for c in (keep or docs.columns) if c not in ("n_words", "items", "hits")]
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = None
    for block in range(blocks):
        items = [tuple(r) for r in benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        if found is None:
            found = _scan(docs, items, window, [*keep, "text"])
            continue
        earlier = pin(found.withColumnsRenamed({"items": "_items", "hits": "_hits"}))
        both = _scan(earlier, items, window, [*keep, "text", "_items", "_hits"])
        found = (both.withColumns({"items": F.array_sort(F.array_union("_items", "items")),
                                   "hits": _merge_ranges(F.array_sort(F.concat("_hits", "hits")))})
                 .drop("_items", "_hits"))
    return found.select(*keep, "n_words", "items", "hits")


def _merge_ranges(ranges):
    """Join sorted ranges that overlap or touch by words."""
    def step(done, x):
        last = F.element_at(done, -1)
        end = F.greatest(last["word"] + last["words"], x["word"] + x["words"])
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"),
                          last["word"].alias("word"), (end - last["word"]).alias("words"))
        return F.when((F.size(done) > 0) & (x["word"] <= F.try_element_at(done, F.lit(-1))["word"]
                                            + F.try_element_at(done, F.lit(-1))["words"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(ranges, F.slice(ranges, 1, 0), step)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark windows in every document, as counts of words and items and a digest of the item ids."""
    found = find_benchmark_text(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, hit: total + hit["words"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
