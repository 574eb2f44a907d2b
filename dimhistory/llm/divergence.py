"""Compare the vocabulary of the sources of each language.

Only terms that occur in enough documents count. They are found by refining
prefixes: the documents of a language that have some term with a given prefix are
counted for short prefixes first, and only terms whose prefix reaches the least
number of documents are looked at with a longer one. The rare terms, most of a
corpus' vocabulary, so never reach a shuffle whole. What survives a level is passed
on as a bitmap of fixed size, which may let a rare prefix through but loses none;
the last level counts complete terms exactly.

Texts are read once per level. Each task works on the bytes of many texts at a
time and sends one row per prefix and slice, which Spark adds up before it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.llm.bitmaps import collect_bitmap, may_hold
from dimhistory.llm.tables import short_lived_shuffles, stored
from dimhistory.llm.text import slices

LEVELS = (6, 12)  # bytes of the prefixes; complete terms follow
BITMAP_BITS = 26
BLOCK_TERMS = 20_000
SLICE_BYTES = 8 << 20
SCALE = 1_000_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_TERM = (_LOWER >= 0x80) | ((_LOWER >= ord("a")) & (_LOWER <= ord("z")))
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks for the first n bytes


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Terms:
    """The terms of several texts: runs of ASCII letters, in lower case, and of other characters beyond ASCII."""

    def __init__(self, texts: list[bytes | None], seeds: np.ndarray):
        """``seeds`` has a number for each text; equal prefixes with equal seeds are counted together."""
        joined = b"\n".join([t or b"" for t in texts])
        raw = np.frombuffer(b"\n" + joined + b"\n" + bytes(8), np.uint8)
        self.data = _LOWER[raw]
        change = np.flatnonzero(np.diff(_IN_TERM[raw])) + 1
        self.starts, ends = change[::2], change[1::2]
        self.sizes = ends - self.starts
        begins = np.cumsum([1] + [len(t or b"") + 1 for t in texts])[:-1]
        self.doc = np.searchsorted(begins, self.starts, "right") - 1
        self.seeds = seeds.astype(np.uint64)

    def select(self, rows: np.ndarray) -> None:
        self.starts, self.sizes, self.doc = self.starts[rows], self.sizes[rows], self.doc[rows]

    def hashes(self, size: int | None) -> np.ndarray:
        """A hash of the first ``size`` bytes of every term, or of all of them."""
        words = np.ndarray(len(self.data) - 7, "<u8", self.data.tobytes(), strides=(1,))
        out = _mix(self.seeds[self.doc] + np.uint64(1))
        left = self.sizes if size is None else np.minimum(self.sizes, size)
        live, at = np.arange(len(left)), 0
        while len(live):
            part = words[self.starts[live] + at] & _KEEP[np.minimum(left[live] - at, 8)]
            out[live] = _mix(out[live] * np.uint64(0x9E3779B97F4A7C15) + part)
            at += 8
            live = live[left[live] > at]
        return out

    def texts(self, rows: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[a:a + n] for a, n in zip(self.starts[rows].tolist(), self.sizes[rows].tolist(), strict=True)]


def count_by_hash(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct hash: the row of one occurrence, its documents and its occurrences. ``doc`` must rise."""
    order = np.argsort(hashes, kind="stable")
    h, d = hashes[order], doc[order]
    new = np.r_[True, h[1:] != h[:-1]][:len(h)]
    first = np.flatnonzero(new)
    in_doc = new | np.r_[True, d[1:] != d[:-1]][:len(h)]
    docs = np.add.reduceat(in_doc.astype(np.int64), first) if len(first) else first
    return order[first], docs, np.diff(np.r_[first, len(h)])


def _scan(docs: DataFrame, schema: str, work) -> DataFrame:
    """Run ``work(texts, langs, sources)`` over slices of the table; it returns a record batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield work(part.column("text").cast(pa.binary()).to_pylist(), part.column("lang").to_pylist(),
                           part.column("source").to_pylist())
    return docs.mapInArrow(run, schema)


def _codes(values: list) -> tuple[np.ndarray, list]:
    names = list(dict.fromkeys(values))
    number = {v: i for i, v in enumerate(names)}
    return np.array([number[v] for v in values], np.int64), names


def _seed(langs: list[str]) -> np.ndarray:
    """One number per text, the same for equal languages in every task."""
    import xxhash

    known = {v: xxhash.xxh3_64_intdigest(v.encode()) >> 1 for v in set(langs)}
    return np.array([known[v] for v in langs], np.uint64)


def frequent_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """Terms in at least ``least_docs`` documents of their language, with their occurrences.

    ``docs`` has text, lang and source without NULL in the last two. Returns
    lang, source, term and n, the occurrences in that source.
    """
    sent: list[tuple[int, object]] = []  # prefix sizes done and the bitmaps of what they left

    def survivors(texts: list[bytes | None], langs: list[str], levels: list) -> Terms:
        terms = Terms(texts, _seed(langs))
        for size, bitmap in levels:
            terms.select(may_hold(bitmap.value, terms.hashes(size)))
        return terms

    for size in LEVELS:
        def count(texts, langs, sources, size=size, levels=tuple(sent)):
            terms = survivors(texts, langs, levels)
            hashes = terms.hashes(size)
            rows, found, _ = count_by_hash(hashes, terms.doc)
            return pa.RecordBatch.from_arrays([pa.array(hashes[rows].view(np.int64)), pa.array(found)], names=["hash", "docs"])

        prefixes = _scan(docs, "hash bigint, docs bigint", count).groupBy("hash").agg(F.sum("docs").alias("docs"))
        bitmap = collect_bitmap(prefixes.where(F.col("docs") >= least_docs), BITMAP_BITS)
        # A level replaces the one before: a term whose longer prefix is frequent has a frequent shorter one.
        sent = [(size, docs.sparkSession.sparkContext.broadcast(bitmap))]

    def complete(texts, langs, sources, levels=tuple(sent)):
        terms = survivors(texts, langs, levels)
        group, names = _codes(list(zip(langs, sources, strict=True)))
        hashes = terms.hashes(None)
        rows, found, n = count_by_hash(_mix(hashes + group[terms.doc].astype(np.uint64)), terms.doc)
        of = group[terms.doc[rows]].tolist()
        return pa.RecordBatch.from_arrays(
            [pa.array([names[g][0] for g in of], pa.string()), pa.array([names[g][1] for g in of], pa.string()),
             pa.array(terms.texts(rows), pa.binary()).cast(pa.string()), pa.array(found), pa.array(n)],
            names=["lang", "source", "term", "docs", "n"])

    # One shuffle by term serves both counts; slices have added up most occurrences by then.
    counts = (_scan(docs, "lang string, source string, term string, docs bigint, n bigint", complete)
              .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))
    in_language = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return (counts.withColumn("docs", in_language).where(F.col("docs") >= least_docs)
            .select("lang", "source", "term", "n"))


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * n / total) for n <= total < 2 ** 53, in steps that do not overflow."""
    out, rest = n // total, n % total
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def compare_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How far the term shares of each source of a language are from other sources and from the language.

    A term counts if at least ``least_docs`` documents of the language have it. Its
    share p in a group is its occurrences plus 2, in billionths of those of all V
    terms plus 2 V, rounded down, plus 1. Two shares differ by (p - q)^2 / (p + q),
    rounded down. Returns lang, source, part, item, value and rank:

    - part 'pair': ``item`` is each other source of the language and ``value`` the sum over all terms;
    - part 'term': the ``top`` terms of the source with the largest differences from
      the whole language, among those it uses more.

    Ranks start at 1 with the largest value; equal values are ranked by item. NULL
    in text, lang or source counts as ''. A source without any term is compared
    like the others. Repeated rows are documents of their own, an empty table gives
    no rows, and other columns are ignored.
    """
    docs = docs.select(F.col("text"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    with short_lived_shuffles(docs.sparkSession):
        counts = stored(frequent_terms(docs, least_docs), "compare_sources")
    terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("v"))
    groups = (docs.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(terms, "lang", "left").fillna(0, ["total", "v"]))
    # Each block of terms gets a copy of its language's sources.
    groups = stored(groups.withColumn("blocks", F.ceil((F.col("v") + 1) / BLOCK_TERMS)), "compare_sources")
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    dealt = (counts.join(groups.select("lang", "blocks").distinct(), "lang")
             .select("lang", block.alias("block"), "source", "term", "n", F.lit(None).cast("bigint").alias("v"))
             .unionByName(groups.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"),
                                        "source", F.lit(None).cast("string").alias("term"), F.col("total").alias("n"), "v")))

    def compare(table: pa.Table) -> pa.Table:
        about = table.filter(table["v"].is_valid())
        rows = table.filter(table["v"].is_null())
        sources, v = about["source"].to_pylist(), about["v"][0].as_py()
        total = np.asarray(about["n"]) + 2 * v
        at = {s: i for i, s in enumerate(sources)}
        column = np.array([at[s] for s in rows["source"].to_pylist()], np.int64)
        row, names = _codes(rows["term"].to_pylist())
        n = np.asarray(rows["n"])
        order = np.argsort(row, kind="stable")
        pairs = np.zeros((len(sources), len(sources)), np.int64)
        best: list[list[tuple[int, str]]] = [[] for _ in sources]
        step = max(1, 2_000_000 // len(sources))
        for low in range(0, len(names), step):
            high = min(low + step, len(names))
            part = order[np.searchsorted(row[order], low):np.searchsorted(row[order], high)]
            dense = np.zeros((high - low, len(sources)), np.int64)
            dense[row[part] - low, column[part]] = n[part]
            p = shares(dense + 2, total)
            q = shares(dense.sum(axis=1) + 2, np.int64(total.sum() - 2 * v * (len(sources) - 1)))
            for i in range(len(sources)):
                pairs[i] += distance(p[:, i:i + 1], p).sum(axis=0)
                more = np.flatnonzero((dense[:, i] > 0) & (p[:, i] > q))
                value = distance(p[more, i], q[more])
                if len(more) > top:  # all that reach the value at the last rank, for ties
                    reach = value >= np.partition(value, -top)[-top]
                    more, value = more[reach], value[reach]
                best[i] += [(-x, names[low + t]) for x, t in zip(value.tolist(), more.tolist(), strict=True)]
        out = [(sources[i], "pair", sources[j], int(pairs[i, j])) for i in range(len(sources)) for j in range(len(sources)) if i != j]
        for i, found in enumerate(best):
            found.sort(key=lambda f: (f[0], f[1].encode()))
            out += [(sources[i], "term", term, -value) for value, term in found[:top]]
        columns = list(zip(*out, strict=True)) or [[]] * 4
        lang = [about["lang"][0].as_py()] * len(out)
        return pa.table({"lang": pa.array(lang, pa.string()), "source": pa.array(columns[0], pa.string()),
                         "part": pa.array(columns[1], pa.string()), "item": pa.array(columns[2], pa.string()),
                         "value": pa.array(columns[3], pa.int64())})

    found = (dealt.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, part string, item string, value bigint")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ in the terms they use, by language."""
    return compare_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
