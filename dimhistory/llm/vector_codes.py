"""Compress vectors to one byte per part, with codebooks fitted by a dual-tree form of Lloyd's rounds.

Vectors become integers and are cut into equal parts. Each round assigns every
part to the nearest entry of its codebook and moves the entries to the mean of
what they got. Two trees of boxes save most comparisons: one over the parts of
up to ``BLOCK`` vectors, one over the entries. The least and greatest distance
between two boxes rule out groups of entries for a whole node of parts. Where one
entry is left, the node is assigned as a whole, its sum taken from running sums;
parts in leaves that stay open are compared with the entries left there. All
distances are integers, so results do not depend on how the table is dealt to tasks.

A round reads the table once and sends one row per entry and position to the
driver, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimhistory.config import pin

BLOCK = 4096
LEAF = 64
LARGEST = 1 << 28  # of a component as an integer: squared distances then fit into 64 bits


def tree_order(points: np.ndarray, levels: int) -> np.ndarray:
    """An order of the points in which each half, quarter and so on is cut along its widest side."""
    order = np.arange(len(points))
    for level in range(levels):
        edges = np.arange(2 ** level + 1) * len(points) // 2 ** level
        middles = np.arange(2 ** (level + 1) + 1) * len(points) // 2 ** (level + 1)
        for low, high, middle in zip(edges[:-1].tolist(), edges[1:].tolist(), middles[1::2].tolist(), strict=True):
            part = points[order[low:high]]
            if low < middle < high:
                side = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
                order[low:high] = order[low:high][np.argpartition(part[:, side], middle - low)]
    return order


def boxes(points: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest corner of each run of points between two edges; no run may be empty."""
    return np.minimum.reduceat(points, edges[:-1]), np.maximum.reduceat(points, edges[:-1])


def bounds(low: np.ndarray, high: np.ndarray, low2: np.ndarray, high2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance between points of two boxes, row by row."""
    apart = np.maximum(np.maximum(low - high2, low2 - high), 0)
    across = np.maximum(high - low2, high2 - low)
    return (apart * apart).sum(axis=1), (across * across).sum(axis=1)


class Codebook:
    """The entries of one part position, with their tree of one level of groups."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        levels = max(0, (len(entries) // 16).bit_length() - 1)
        self.order = tree_order(entries, levels)
        self.edges = np.arange(2 ** levels + 1) * len(entries) // 2 ** levels
        self.low, self.high = boxes(entries[self.order], self.edges)

    def _left(self, node: np.ndarray, near: np.ndarray, far: np.ndarray, nodes: int) -> np.ndarray:
        """Pairs that can still hold a nearest entry: none other is closer for all points of the node."""
        best = np.full(nodes, np.iinfo(np.int64).max)
        np.minimum.at(best, node, far)
        return near <= best[node]

    def _entries_of(self, node: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of nodes and entries from pairs of nodes and groups."""
        sizes = np.diff(self.edges)[group]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(node, sizes), self.order[np.repeat(self.edges[group], sizes) + within]

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of each point, ties to the lower index, with the sum and number of points per entry."""
        n, (count, width) = len(points), self.entries.shape
        levels = max(0, (n // LEAF).bit_length() - 1)
        order = tree_order(points, levels)
        points = points[order]
        running = np.vstack([np.zeros((1, width), np.int64), np.cumsum(points, axis=0)])
        codes = np.full(n, -1)
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        node, group = np.zeros(len(self.low), np.int64), np.arange(len(self.low))
        for level in range(levels + 1):
            edges = np.arange(2 ** level + 1) * n // 2 ** level
            low, high = boxes(points, edges)
            keep = self._left(node, *bounds(low[node], high[node], self.low[group], self.high[group]), 2 ** level)
            node, group = node[keep], group[keep]
            # Nodes with few groups left are compared with their entries; so are all leaves.
            few = np.bincount(node, minlength=2 ** level) <= (2 if level < levels else len(self.low))
            at, entry = self._entries_of(node[few[node]], group[few[node]])
            near, far = bounds(low[at], high[at], self.entries[entry], self.entries[entry])
            keep = self._left(at, near, far, 2 ** level)
            at, entry = at[keep], entry[keep]
            left = np.bincount(at, minlength=2 ** level)
            whole = left[at] == 1
            for one, e in zip(at[whole].tolist(), entry[whole].tolist(), strict=True):
                codes[edges[one]:edges[one + 1]] = e
                sums[e] += running[edges[one + 1]] - running[edges[one]]
                sizes[e] += edges[one + 1] - edges[one]
            if level < levels:
                still = left[node] != 1
                node = np.concatenate([2 * node[still], 2 * node[still] + 1])
                group = np.concatenate([group[still]] * 2)
        by_leaf = np.argsort(at[~whole], kind="stable")
        at, entry = at[~whole][by_leaf], entry[~whole][by_leaf]
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]][:len(at)])
        for one, near in zip(at[starts].tolist(), np.split(entry, starts[1:]), strict=False):
            near = np.sort(near)
            part = points[edges[one]:edges[one + 1]]
            codes[edges[one]:edges[one + 1]] = near[np.argmin(self._distances(part, near), axis=1)]
        open_points = np.isin(np.arange(n), np.concatenate([np.arange(edges[o], edges[o + 1]) for o in at[starts]] or [[]]))
        by_code = np.argsort(codes[open_points], kind="stable")
        found, first = np.unique(codes[open_points][by_code], return_index=True)
        if len(found):
            sums[found] += np.add.reduceat(points[open_points][by_code], first)
            sizes[found] += np.diff(np.r_[first, len(by_code)])
        out = np.empty(n, np.int64)
        out[order] = codes
        return out, sums, sizes

    def _distances(self, points: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Squared distances less the square of the point, which is the same for all entries."""
        entries = self.entries[near]
        if max(np.abs(points).max(), np.abs(entries).max()) ** 2 * points.shape[1] < 1 << 50:
            # Doubles hold these integers exactly and multiply faster.
            points, entries = points.astype(np.float64), entries.astype(np.float64)
        return (entries * entries).sum(axis=1) - 2 * (points @ entries.T)


def to_integers(vectors: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Vectors as rows of integers, each component times ``scale`` rounded down."""
    sizes = np.diff(np.asarray(vectors.offsets))
    if len(sizes) and (sizes.min() != sizes.max() or not sizes[0] or sizes[0] % parts):
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    values = np.floor(np.asarray(vectors.flatten()).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components times {scale} must not exceed {LARGEST}")
    return values.astype(np.int64).reshape(len(sizes), -1)


def _blocks(batch: pa.RecordBatch, column: str, scale: int, parts: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for start in range(0, batch.num_rows, BLOCK):
        block = batch.slice(start, BLOCK)
        vectors = block.column(column)
        yield block, np.split(to_integers(vectors.take(pa.array(np.arange(len(vectors)))), scale, parts), parts, axis=1)


def complete_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has finite components only."""
    finite = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return vectors.where(F.col(column).isNotNull() & finite)


def fit_codebooks(vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id", parts: int = 4,
                  entries: int = 256, rounds: int = 4, scale: int = 1024) -> list[np.ndarray]:
    """One codebook per part position, fitted to all ``vectors`` (see ``complete_vectors``).

    A codebook starts as the parts of the vectors with the smallest ids. Entries
    that no part is nearest to stay as they are. An empty table gives no codebooks.
    """
    seeds = vectors.where(F.col(id_column).isNotNull()).orderBy(id_column).limit(entries).select(column).toArrow()
    if not seeds.num_rows:
        return []
    books = np.split(to_integers(seeds[column].combine_chunks(), scale, parts), parts, axis=1)
    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books=tuple(books)) -> Iterator[pa.RecordBatch]:
            trees = [Codebook(b) for b in books]
            sums, sizes = np.zeros((parts, *books[0].shape), np.int64), np.zeros((parts, len(books[0])), np.int64)
            for batch in batches:
                for _, block in _blocks(batch, column, scale, parts):
                    for i, (tree, points) in enumerate(zip(trees, block, strict=True)):
                        _, more, n = tree.assign(points)
                        sums[i] += more
                        sizes[i] += n
            part, entry = np.nonzero(sizes)
            if len(part):
                width = sums.shape[2]
                columns = (np.repeat(part, width), np.repeat(entry, width), np.tile(np.arange(width), len(part)),
                           sums[part, entry].ravel(), np.repeat(sizes[part, entry], width))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["part", "entry", "position", "total", "n"])

        found = (vectors.select(column).mapInArrow(add_up, "part bigint, entry bigint, position bigint, total bigint, n bigint")
                 .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
        part, entry, position, total, n = (np.asarray(found[c]) for c in ("part", "entry", "position", "total", "n"))
        moved = np.stack(books)
        moved[part, entry, position] = total // n
        books = list(moved)
    return books


def compress_vectors(vectors: DataFrame, books: Sequence[np.ndarray], column: str = "embedding",
                     keep: Sequence[str] = ("vec_id",), scale: int = 1024) -> DataFrame:
    """``keep`` columns of every row, with its ``code`` and its squared ``error``.

    The code has two hex digits per part: the number of its nearest entry. Kept
    columns with these names are replaced. Repeated rows get equal codes.
    """
    kept = [f for f in vectors.schema if f.name in keep and f.name.lower() not in ("code", "error")]
    schema = StructType([*kept, StructField("code", StringType()), StructField("error", LongType())])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Codebook(b) for b in books]
        for batch in batches:
            for rows, block in _blocks(batch, column, scale, len(books)):
                codes, error = np.zeros((rows.num_rows, len(books)), np.uint8), np.zeros(rows.num_rows, np.int64)
                for i, (tree, points) in enumerate(zip(trees, block, strict=True)):
                    nearest, _, _ = tree.assign(points)
                    codes[:, i] = nearest
                    error += ((points - tree.entries[nearest]) ** 2).sum(axis=1)
                text = codes.tobytes().hex()
                step = 2 * len(books)
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(n) for n in names], pa.array([text[i:i + step] for i in range(0, len(text), step)], pa.string()),
                     pa.array(error)], names=[*names, "code", "error"])

    if not books:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.select(*dict.fromkeys([*names, column])).mapInArrow(run, schema)


def codebooks_digest(books: Sequence[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all complete vectors of ``embeddings``, with the error of each and of all with its label."""
    vectors = complete_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    books = fit_codebooks(vectors)
    coded = pin(compress_vectors(vectors, books, keep=("vec_id", "label")))
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")))
