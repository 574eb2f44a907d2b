"""Exact Jaccard join of documents on word n-grams, at the scale of a corpus.

The join never compares all documents. It works in these steps:

1. Each text becomes a sorted array of hashed n-grams. Texts with equal sets
   are collapsed to one node, so exact copies cost nothing further.
2. The n-gram hash space is cut into parts, about one for every five n-grams;
   how many depends on the size band of the set. Two sets over the threshold
   differ in a known number of n-grams at most, ``h``. Among the first
   ``h + 1`` non-empty parts of either set there is then one part that is
   equal in both. A tile is a size band, a part number and the hash of the
   part's content, and every link lies within some tile.
3. Each set is compared with the first set of the tiles it shares most, which
   links nearly all near copies into components at a cost that grows with their
   number, not with its square.
4. Only tiles that still hold sets of different components are searched for
   further links, in blocks. Sizes and the bit counts of hashed bitmaps bound
   the overlap of two sets from above; pairs that can still reach the threshold
   have their sorted arrays intersected.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.config import pin
from dimhistory.llm.components import connected_components
from dimhistory.llm.tables import briefly_stored, short_lived_shuffles, small_batches, stored
from dimhistory.llm.text import map_texts

BITMAP_BITS = 2048
BLOCK_ROWS = 1000
HASH_BYTES = 5  # of each n-gram in a comparison of two documents
FILTER_BITS = 1 << 25
# Large shuffles are made in turns, each of which frees its files for the next.
MOST_TURNS = 8
TURN_TILES = 10_000_000
TURN_PAIRS = 10_000
_BUCKET_BITS = 8 * 4096  # bits of one row of Spark's bitmap aggregates


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and remainders of them are even."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    of fewer words gives one n-gram of all its words; one without words gives none.
    """
    import xxhash

    tokens = (text or b"").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    grams = np.full(len(tokens) - width + 1, width, np.uint64)
    for i in range(width):
        grams = _mix(grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(grams)


def _most_differences(n: int, percent: int) -> int:
    """Most n-grams by which a set of ``n`` can differ from one it links with."""
    return (100 - percent) * (n + n * 100 // percent) // (100 + percent)


@functools.lru_cache(maxsize=1 << 16)
def _bands(n: int, percent: int) -> tuple[int, tuple[int, ...]]:
    """Parts to send, and the part counts of the size bands that hold sets linkable with this size."""
    def parts(size: int) -> int:
        need = _most_differences(size, percent) + 1
        need, count = need + need // 10, 1
        while count < need:
            count = max(count + 1, count * 3 // 2)
        return count

    counts, count, last = [], parts(n), parts(n * 100 // percent)
    while count <= last:
        counts.append(count)
        count = max(count + 1, count * 3 // 2)
    return _most_differences(n, percent) + 1, tuple(counts)


def tile_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Tiles in which a set must meet every set it links with."""
    keys = []
    send, counts = _bands(len(grams), percent)
    for count in counts:
        part = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        number, content = part[starts], np.add.reduceat(grams, starts)
        if len(number) < send:  # too few parts hold anything: empty ones must meet as well
            full = np.zeros(count, np.uint64)
            full[number.astype(np.int64)] = content
            number, content = np.arange(count, dtype=np.uint64), full
        else:
            number, content = number[:send], content[:send]
        keys.append(_mix(content + _mix(number + (np.uint64(count) << np.uint64(32)))))
    return np.concatenate(keys).view(np.int64)


def bitmap(grams: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP_BITS, bool)
    bits[(grams % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


def highest_similarity(n: np.ndarray, bits: np.ndarray, m: int, other: np.ndarray) -> np.ndarray:
    """Most percent of similarity that sets (sizes ``n``, one bitmap per row) can have with a set of size ``m``.

    A bit that only one side has stands for at least one n-gram the other lacks.
    """
    here = np.bitwise_count(bits & ~other).sum(axis=1, dtype=np.int64)
    there = np.bitwise_count(~bits & other).sum(axis=1, dtype=np.int64)
    most = np.minimum(n - here, m - there)
    return 100 * most / (n + m - most)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches ``percent``."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    common = int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))
    return 100 * common >= percent * (len(a) + len(b) - common)


def pack(grams: np.ndarray) -> bytes:
    """A sorted array with the leading ``HASH_BYTES`` of each hash, for the shuffles."""
    return (grams >> np.uint64(64 - 8 * HASH_BYTES)).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return out.view(np.uint64).ravel()


def _content(grams: np.ndarray) -> int | None:
    """One number for the whole set, equal for equal sets; None for an empty one."""
    return int(_mix(grams.sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0]) if len(grams) else None


def _summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Set size and content of each text, with tiles and bitmap once per task and set."""
    def prepare():
        seen: set[int | None] = {None}

        def work(texts):
            sizes, contents, tiles, bits = [], [], [], []
            for text in texts:
                grams = shingle_set(text, words)
                content = _content(grams)
                new = content not in seen
                sizes.append(len(grams))
                contents.append(content)
                tiles.append(tile_keys(grams, percent) if new else None)
                bits.append(bitmap(grams).tobytes() if new else None)
                seen.add(content)
            return sizes, contents, tiles, bits
        return work

    return map_texts(docs, "text", "n bigint, content bigint, tiles array<bigint>, bits binary", prepare,
                     keep=["doc_id"], binary=True)


def _in_turns(rows: DataFrame, column: str, turns: int, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on all of ``rows``, one share of the hashes in ``column`` after the other; each result is pinned."""
    share = F.pmod(F.xxhash64(column), F.lit(turns))
    return functools.reduce(DataFrame.union, [pin(work(rows.where(share == i) if turns > 1 else rows)) for i in range(turns)])


def _turns(rows: int, at_once: int) -> int:
    return min(MOST_TURNS, 1 + rows // at_once)


def _shared_tiles(tiles: DataFrame, total: int) -> DataFrame:
    """Tiles that hold several sets, as links (tile, src, dst) from each set to the tile's first one.

    Rows are dealt by ranges of (tile, node), so a tile with very many sets
    spreads over several tasks. Each task links to the first set it holds; the
    first sets of a tile cut by a range border are linked after.
    """
    def run(batches):
        first = last = centre = None
        for batch in batches:
            tile, node = (np.asarray(batch.column(i)) for i in (0, 1))
            if not len(tile):
                continue
            starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
            centres = node[starts].copy()
            if last is not None and tile[0] == last:
                centres[0] = centre
            first = first or (int(tile[0]), int(centres[0]))
            to = np.repeat(centres, np.diff(np.r_[starts, len(tile)]))
            real = to != node
            yield pa.RecordBatch.from_arrays([pa.array(tile[real]), pa.array(node[real]), pa.array(to[real])],
                                             names=["tile", "src", "dst"])
            last, centre = int(tile[-1]), int(centres[-1])
        if first is not None:
            ends = list({first, (last, centre)})
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in ends], pa.int64()), pa.array([c for _, c in ends], pa.int64()),
                                              pa.nulls(len(ends), pa.int64())], names=["tile", "src", "dst"])

    def link(share: DataFrame) -> DataFrame:
        dealt = share.repartitionByRange("tile", "node").sortWithinPartitions("tile", "node")
        return dealt.mapInArrow(run, "tile bigint, src bigint, dst bigint")

    found = _in_turns(tiles, "tile", _turns(total, TURN_TILES), link)
    borders = found.where("dst is null")
    tops = borders.groupBy("tile").agg(F.min("src").alias("top"))
    return (found.where("dst is not null")
            .union(borders.join(tops, "tile").where("src <> top").select("tile", "src", F.col("top").alias("dst"))))


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the hash of every node; a few others may pass too."""
    slot = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS)) + 1  # Spark numbers buckets and bits from 1
    rows = (nodes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    size = _BUCKET_BITS // 8
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in rows:
        out[(bucket - 1) * size:bucket * size] = np.frombuffer(bits, np.uint8)
    return out


def _linked_pairs(docs: DataFrame, texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (src, dst) of contents whose sets link.

    Sets are made anew from the texts that the pairs name; other texts are
    passed over before any shuffle.
    """
    named = pairs.select(F.explode(F.array("src", "dst")).alias("content")).distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(_node_filter(texts.join(named, "content")))

    def make(batches):
        bits = wanted.value
        for batch in batches:
            slot = np.asarray(batch.column(1)).astype(np.int64)
            rows = np.flatnonzero(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
            for start in range(0, len(rows), 200):
                part = batch.column(0).take(pa.array(rows[start:start + 200])).cast(pa.binary())
                sets = [s for s in (shingle_set(t, words) for t in part.to_pylist()) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([_content(s) for s in sets], pa.int64()),
                                                  pa.array([pack(s) for s in sets], pa.binary())], names=["content", "grams"])

    def compare(batches):
        for batch in batches:
            same = [linked(unpack(a), unpack(b), percent)
                    for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["src", "dst"]).filter(pa.array(same, pa.bool_()))

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    made = docs.where("doc_id is not null").select("text", slot.alias("slot")).mapInArrow(make, "content bigint, grams binary")
    with small_batches(docs.sparkSession), briefly_stored(made, "near_duplicates") as sets:
        def link(share: DataFrame) -> DataFrame:
            return (share.join(sets.select(F.col("content").alias("src"), F.col("grams").alias("a")), "src")
                    .join(sets.select(F.col("content").alias("dst"), F.col("grams").alias("b")), "dst")
                    .select("src", "dst", "a", "b").mapInArrow(compare, "src bigint, dst bigint"))

        return _in_turns(pairs, "src", _turns(pairs.count(), TURN_PAIRS), link)


def _possible_links(stars: DataFrame, components: DataFrame, bitmaps: DataFrame, percent: int,
                    closest: int | None = None) -> DataFrame:
    """Pairs of sets in one tile but different components whose sizes and bitmaps allow a link.

    With ``closest``, only that many of the likeliest partners of each set.

    Tiles are dealt to groups of about ``BLOCK_ROWS`` rows. A larger tile is cut
    into blocks, and each pair of blocks is a group of its own.
    """
    def labelled(rows: DataFrame, column: str) -> DataFrame:
        named = components.select(F.col("node").alias(column), F.col("component").alias(f"{column}_in"))
        return rows.join(named, column, "left").withColumn(f"{column}_in", F.coalesce(f"{column}_in", column))

    stars = labelled(labelled(stars, "src"), "dst")
    mixed = stars.groupBy("tile").agg(F.max(F.col("src_in") != F.col("dst_in")).alias("mixed")).where("mixed").select("tile")
    members = pin(stars.join(mixed, "tile").select("tile", F.explode(F.array(
        F.struct(F.col("src").alias("content"), F.col("src_in").alias("label")),
        F.struct(F.col("dst").alias("content"), F.col("dst_in").alias("label")))).alias("m")).select("tile", "m.*").distinct())
    total = members.count()
    blocks = members.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    sketches = (bitmaps.join(members.select("content").distinct(), "content", "left_semi").dropDuplicates(["content"]))
    own = F.pmod(F.xxhash64("content"), F.col("blocks"))
    dealt = (members.join(blocks, "tile").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .select("tile", "content", "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     F.when(F.col("blocks") > 1, F.col("tile"))
                     .otherwise(F.pmod(F.xxhash64("tile"), F.lit(total // BLOCK_ROWS + 1))).alias("deal"))
             .join(sketches, "content"))

    def search(table: pa.Table) -> pa.Table:
        tile, content, label, n = (np.asarray(table[c]) for c in ("tile", "content", "label", "n"))
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(tile), -1)
        order = np.lexsort((n, tile))
        starts = np.flatnonzero(np.r_[True, tile[order][1:] != tile[order][:-1]])
        found = []
        for rows in np.split(order, starts[1:]):
            for at, row in enumerate(rows[:-1]):
                rest = rows[at + 1:]
                rest = rest[:np.searchsorted(n[rest], n[row] * 100 // percent, "right")]
                rest = rest[label[rest] != label[row]]
                if len(rest):
                    similar = highest_similarity(n[rest], bits[rest], int(n[row]), bits[row])
                    fits = rest[np.argsort(-similar, kind="stable")[:closest]][:np.count_nonzero(similar >= percent)]
                    found += [(int(content[row]), int(c)) for c in content[fits]]
        return pa.table({"src": pa.array([min(p) for p in found], pa.int64()), "dst": pa.array([max(p) for p in found], pa.int64())})

    return pin(dealt.groupBy("deal", "i", "j").applyInArrow(search, "src bigint, dst bigint").distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_shingles and
    component_id, the smallest doc_id reachable over links. Links are exact:
    none is lost and none is added, apart from collisions of 64-bit hashes.
    NULL, empty and blank texts have no n-grams and link with nothing. Repeated
    rows belong to one group. A row without doc_id takes the group of its text,
    or NULL where no row with an id shares it. Texts that share a doc_id count as
    one document. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    with short_lived_shuffles(docs.sparkSession):
        summary, owner = _owners(docs, words, percent)
    return (summary.select("doc_id", "n", "content").join(owner, "content", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _owners(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Set size and content of every document, and the smallest doc_id of the group of each content."""
    with ExitStack() as stack:
        with small_batches(docs.sparkSession):
            full = stack.enter_context(briefly_stored(_summaries(docs, words, percent), "near_duplicates"))  # mostly tiles
        tiles = full.select(F.explode("tiles").alias("tile"), F.col("content").alias("node"))
        total = full.agg(F.sum(F.when(F.col("tiles").isNotNull(), F.size("tiles")))).first()[0] or 0
        stars = _shared_tiles(tiles, total)
        summary = stored(full.drop("tiles"), "near_duplicates")
    texts = summary.where("content is not null and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("node"))
    # One or two shared tiles are mostly chance; those sets are left to the search of mixed tiles.
    nearest = (stars.groupBy("src", "dst").count().where("count > 2")
               .groupBy("src").agg(F.max(F.struct("count", "dst")).alias("most")).select("src", "most.dst"))
    links = _linked_pairs(docs, texts, pin(nearest), words, percent)
    bitmaps = summary.where("bits is not null").select("content", "n", "bits")
    # Large families of near copies join up over their closest members first; the last search then misses no pair.
    for closest in (4, None):
        possible = _possible_links(stars, pin(connected_components(links)), bitmaps, percent, closest)
        links = links.union(_linked_pairs(docs, texts, possible, words, percent))
    found = connected_components(links)
    named = texts.join(found.withColumnRenamed("node", "content"), "content", "left").withColumn("component", F.coalesce("component", "content"))
    owner = pin(named.join(named.groupBy("component").agg(F.min("node").alias("component_id")), "component").select("content", "component_id"))
    return summary, owner


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Rows of ``docs`` without near duplicates: of each group the document with the smallest doc_id stays.

    A repeated row stays once. Rows without doc_id stay, as nothing can name
    them. Texts are shuffled only for documents that may have to go.
    """
    marks = pin(near_duplicates(docs, words, percent).where("doc_id is not null")
                .groupBy(F.col("doc_id").alias("node"))
                .agg(F.min("component_id").alias("component"), F.count(F.lit(1)).alias("rows"))
                .where("node <> component or rows > 1"))
    bits = docs.sparkSession.sparkContext.broadcast(_node_filter(marks))

    @F.arrow_udf("boolean")
    def may_go(slot: pa.Array) -> pa.Array:
        at = np.asarray(slot).astype(np.int64)
        return pa.array((bits.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    checked = docs.withColumn("_may_go", F.col("doc_id").isNotNull() & may_go(slot))
    unsure = (checked.where("_may_go").join(marks.where("node <> component"), F.col("doc_id") == F.col("node"), "left_anti")
              .dropDuplicates(["doc_id"]))
    return checked.where("not _may_go").union(unsure).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 4-word shingles, similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
