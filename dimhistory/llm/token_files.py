"""Count the tokens of each document in flat token files that have no index.

A flat token file is a run of fixed-width token ids in which one id ends each
document. Files are cut into blocks that tasks read on their own, each block is
searched for that id in one vector operation, and a prefix scan over the few
numbers that each block leaves joins documents that cross blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.config import pin

BLOCK_TOKENS = 1 << 19
TASK_BYTES = 1 << 24


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(quote(f"{'s3' if scheme == 's3a' else scheme}:{rest}", safe=":/@"))


def _has_ranges(path: str) -> bool:
    """Whether parts of the file can be read without Spark."""
    try:
        store, name = _locate(path)
        return store.get_file_info(name).is_file
    except (OSError, ValueError, NotImplementedError):
        return False


def _read_range(path: str, offset: int, size: int) -> pa.Buffer:
    store, name = _locate(path)
    with store.open_input_file(name) as file:
        file.seek(offset)
        content = file.read_buffer(size)
    if content.size != size:
        raise OSError(f"{path}: {content.size} bytes at {offset} instead of {size}")
    return content


def count_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", head: int = 0,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files in folder ``path``.

    Returns file, document (its number in the file, from 0), start (in tokens),
    n_tokens without the separator, and the first ``head`` tokens, which may
    hold a key. Two separators in a row end an empty document; tokens after the
    last separator form a last document. Every file starts a document. An empty
    folder gives no rows.

    Files may have any size: each task reads only its own blocks. Where the store
    can be opened by Spark alone, files are read whole and have at most 2 GB, the
    most that Spark reads as one value.
    """
    width = np.dtype(dtype).itemsize
    size = block_tokens * width
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path).where("length > 0")
    one, total = files.agg(F.min("path"), F.coalesce(F.sum("length"), F.lit(0))).first()
    ranges = one is not None and _has_ranges(one)
    content = F.lit(None).cast("binary") if ranges else F.substring("content", F.col("block") * size + 1, F.lit(size + head * width))
    blocks = (files.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size).cast("int"))))
              .select(F.col("path").alias("file"), "block", "length", content.alias("content")))
    if ranges:
        blocks = blocks.repartition(total // TASK_BYTES + 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file, block, length = (batch.column(c)[i].as_py() for c in range(3))
                offset = block * size
                data = (_read_range(file, offset, min(size + head * width, length - offset)) if ranges
                        else batch.column(3)[i].as_buffer())
                ids = np.frombuffer(data, np.dtype(dtype), data.size // width)
                first = block * block_tokens
                starts = np.flatnonzero(ids[:block_tokens] == separator) + 1
                starts = np.r_[0, starts] if first == 0 else starts
                heads = [ids[s:s + head].astype(np.int64) for s in starts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), pa.array([length // width], pa.int64()),
                     pa.array([starts + first], pa.list_(pa.int64())), pa.array([heads], pa.list_(pa.list_(pa.int64())))],
                    names=["file", "block", "file_tokens", "starts", "heads"])

    found = pin(blocks.mapInArrow(scan, "file string, block int, file_tokens bigint, starts array<bigint>, heads array<array<bigint>>"))
    order = Window.partitionBy("file").orderBy("block")  # a few numbers for each block, not its documents
    following = F.first("first", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    edges = (found.select("file", "block", "file_tokens", F.get("starts", F.lit(0)).alias("first"), F.size("starts").alias("n"))
             .select("file", "block", F.coalesce(following, F.col("file_tokens") + 1).alias("next"),
                     F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    joined = found.join(edges, ["file", "block"])
    documents = joined.select("file", "file_tokens", "before", F.posexplode(F.arrays_zip(
        F.col("starts").alias("start"), F.concat(F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))), F.array("next")).alias("next"),
        F.col("heads").alias("head"))).alias("at", "d"))
    return (documents.where("d.start is not null and d.start < file_tokens")
            .select("file", (F.col("before") + F.col("at")).alias("document"), F.col("d.start").alias("start"),
                    (F.col("d.next") - F.col("d.start") - 1).alias("n_tokens"), F.col("d.head").alias("head")))
