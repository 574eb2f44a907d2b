"""Pack tokenised documents into training sequences, in their order, with little padding.

The documents a task reads form one stream of tokens. Dynamic programming
chooses where to cut it into windows of at most ``width`` tokens: at the end of a
document for nothing, at the end of a sentence or, where sentences are very long,
within one for a penalty. The cost of the windows is their padding plus the
penalties of their cuts. The best window that ends at some place starts where
(cost so far + position) is least among the ``width`` tokens before it, which a
queue of rising costs yields without a search.

A window whose length is far below ``width`` is stored as several sequences
whose lengths are powers of two, which need no padding, if that costs less.
Nothing is shuffled: a task needs only the tokens of a few hundred windows at a time.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm.bpe import task_encoder
from dimhistory.llm.text import slices

SENTENCE_CUT, INNER_CUT = 24, 96  # penalties, in tokens of padding
INNER_STEP = 256  # tokens between the places within a sentence where it may be cut
PIECES = ("doc_id bigint, start bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a stream of tokens may be cut, from 0 to its end, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[np.flatnonzero(ends_sentence[ids]) + 1] = SENTENCE_CUT
    penalty[doc_ends] = penalty[0] = 0
    places = np.flatnonzero(penalty >= 0)
    step = min(INNER_STEP, width)
    for at in np.flatnonzero(np.diff(places) > step).tolist():
        inner = np.arange(places[at] + step, places[at + 1], step)
        penalty[inner] = INNER_CUT
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def best_windows(places: np.ndarray, penalties: np.ndarray, width: int) -> list[int]:
    """Ends of the windows of at most ``width`` tokens with the least padding and penalties in all.

    The last window, which takes what is left, costs as little as its sequences.
    """
    positions = places.tolist()
    costs, came_from = [0], [0] * len(positions)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # (cost + position, position, index), costs rising
    for at, (here, penalty) in enumerate(zip(positions[1:], penalties[1:].tolist(), strict=True), start=1):
        while queue[0][1] < here - width:
            queue.popleft()
        least, _, came_from[at] = queue[0]
        value = least + width + penalty
        costs.append(value - here)
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, at))
    at, end = len(positions) - 1, positions[-1]
    first = int(np.searchsorted(places, end - width))
    came_from[at] = min(range(first, at), key=lambda i: costs[i] + sequence_cost(end - positions[i], width), default=0)
    ends = []
    while at:
        ends.append(positions[at])
        at = came_from[at]
    return ends[::-1]


def sequence_cost(length: int, width: int) -> int:
    """Padding of a window as one sequence, or the cuts into powers of two if these cost less."""
    return min(width - length, (length.bit_count() - 1) * INNER_CUT)


def sequence_lengths(length: int, width: int) -> list[int]:
    """A window as one sequence, or as sequences of powers of two where their cuts cost less than its padding."""
    if sequence_cost(length, width) == width - length:
        return [length]
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]


class Packer:
    """Packs one stream of documents; ``first_id`` numbers its sequences."""

    def __init__(self, ends_sentence: np.ndarray, width: int, first_id: int, block: int):
        self.ends_sentence, self.width, self.next_id, self.block = ends_sentence, width, first_id, block
        self.docs: list[tuple[int | None, int, np.ndarray]] = []  # id, tokens packed before, the others
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        self.docs.append((doc_id, 0, ids))
        self.held += len(ids)
        if self.held >= self.block * self.width:
            yield from self.pack(last=False)

    def pack(self, last: bool = True) -> Iterator[tuple]:
        """Pieces of the windows found; the last few windows stay open while more documents may follow."""
        if not self.docs:
            return
        ids = np.concatenate([d[2] for d in self.docs])
        doc_ends = np.cumsum([len(d[2]) for d in self.docs])
        ends = best_windows(*cut_places(ids, doc_ends, self.ends_sentence, self.width), self.width)
        if not last:
            ends = [e for e in ends if e <= len(ids) - 4 * self.width]
        doc, doc_start, at = 0, 0, 0
        for end in ends:
            for length in sequence_lengths(end - at, self.width):
                offset = 0
                while offset < length:
                    doc_id, before, tokens = self.docs[doc]
                    start = at - doc_start
                    size = min(len(tokens) - start, length - offset)
                    yield (doc_id, before + start, tokens[start:start + size].astype("<u4").tobytes(),
                           before + len(tokens), self.next_id, offset)
                    offset += size
                    at += size
                    if start + size == len(tokens):
                        doc, doc_start = doc + 1, at
                self.next_id += 1
        rest = self.docs[doc:]
        if rest and at > doc_start:
            doc_id, before, tokens = rest[0]
            rest[0] = doc_id, before + at - doc_start, tokens[at - doc_start:]
        self.docs, self.held = rest, len(ids) - at


def sentence_ends(names: list[str]) -> np.ndarray:
    """Which tokens end a sentence: marks alone, a full stop, question or exclamation mark among them."""
    ending = re.compile(r"""[.!?][.!?"')\]]*(</w>)?""")
    return np.array([bool(ending.fullmatch(n)) for n in names])


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, width: int = 4096,
                   block: int = 256) -> DataFrame:
    """Cut the documents' tokens into pieces and place these in sequences of at most ``width`` tokens.

    ``tokenizer_path`` is a tokenizer file in the JSON form of the tokenizers
    library, read by the driver; ``end_id`` is added after each document. One row
    per piece: doc_id, start (tokens of its document before it), tokens (ids as
    little-endian 32-bit integers, the form of flat token files), doc_tokens
    (length of its document), sequence_id and offset within the sequence. A task
    decides on about ``block`` windows at a time. Every
    token lies in exactly one piece. Sequences shorter than ``width`` need padding
    unless their length is a power of two.

    A NULL or empty text is a document of ``end_id`` alone. Repeated rows are
    packed each, rows without doc_id keep NULL, other columns are ignored and an
    empty table gives no rows. A document longer than ``width`` goes over several
    sequences. Sequence ids are unique and follow the order of the table's
    partitions, with gaps between these.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = task_encoder(shared.value)
        size = encoder.tokenizer.get_vocab_size()
        ends = sentence_ends([encoder.tokenizer.id_to_token(i) or "" for i in range(size)])
        ends = np.r_[ends, np.zeros(max(0, end_id + 1 - size), bool)]
        packer = Packer(ends, width, TaskContext.get().partitionId() << 33, block)

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces, strict=True)
            types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              names=["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                found = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode([t or b"" for t in texts]), strict=True):
                    found += packer.add(doc_id, np.append(ids, np.int32(end_id)))
                if found:
                    yield rows(found)
        found = list(packer.pack())
        if found:
            yield rows(found)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/word_bpe_49k.json", end_id=2)
    return pieces.select("doc_id", "start", (F.length("tokens") / 4).cast("bigint").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
