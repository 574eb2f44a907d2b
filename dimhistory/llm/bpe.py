"""Encode and decode texts with a public BPE tokenizer, reusing chunks that documents share.

A rolling hash over the bytes before each word border cuts a text into chunks
of about 32 words. Cuts depend on the content alone, so a passage that many
documents share is cut alike in all of them and is encoded once by a task,
which keeps recent chunks. A chunk not seen before is put together from its
words, which are kept in the same way.

Chunks and words may only be joined where the tokenizer itself would cut.
Tokenizers decide that from the characters on both sides, so the first time two
kinds of characters meet at a space, the words around it are encoded anew as one
text. Where the result is not exactly that of the two words, spaces between such
characters are no borders: the words around them are encoded as one piece.
"""

from __future__ import annotations

import copy
import functools
import itertools
import json
import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm.text import map_texts

CHUNK_BITS = 5  # chunks of 2 ** 5 words on average
KEPT_BYTES = 96 << 20  # of words, and as much again of chunks
ENTRY_BYTES = 160  # what a kept piece takes beside its text and ids

_SPACE, _INNER = 0x20, b"\xff"  # a space that is no border is held as a byte that UTF-8 never uses
_OTHER, _LETTER = 0, 127
_UNKNOWN, _WORD, _MARK, _GAP = range(4)  # kinds of ASCII characters for the merges
# Side of a border by its byte: printable ASCII as it is, two-byte letters (Latin, Cyrillic) as one kind.
_LEADS = np.zeros(256, bool)
_LEADS[[*range(0xC3, 0xCB), 0xD0, 0xD1]] = True
_SIDE = np.where((np.arange(256) > 0x20) & (np.arange(256) < 0x7F), np.arange(256), _OTHER)
_NEXT = np.where(_LEADS, _LETTER, _SIDE)


def _runs(text: str, size: int = 2000) -> Iterator[str]:
    """Cut a text after a "! " about every ``size`` characters; the tokenizer is slower on long texts."""
    start = 0
    while start < len(text):
        end = text.find("! ", start + size) + 2
        end = end if end > 1 else len(text)
        yield text[start:end]
        start = end


class ChunkEncoder:
    """Encodes texts exactly as the tokenizer does, chunk by chunk."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores of an executor already have a task each
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(tokenizer_json)
        self.names = None  # of tokens, where a decoded text is just those, joined by spaces
        if not parts.get("decoder"):
            self.names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.borders = np.zeros((128, 128), np.int8)  # 0: not met yet, 1: border, -1: none
        self.borders[_OTHER] = self.borders[:, _OTHER] = -1
        if any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in parts.get("added_tokens", [])):
            self.borders[:] = -1  # such tokens reach over spaces
        self._find_bare_form(parts)
        same = self._plain([b"a  b", b"a\n\nb", b"a \nb", b"a\n b"])
        self.lines_are_spaces = len(set(same)) == 1 and self._plain([b"a b"]) == self._plain([b"a\nb"])
        self.forget()

    def forget(self) -> None:
        """Start without any kept words and chunks."""
        self.chunks: dict[bytes, bytes] = {}
        self.words: dict[bytes, bytes] = {}
        self.held = {id(self.chunks): 0, id(self.words): 0}

    def _find_bare_form(self, parts: dict) -> None:
        """Set up ``bare``, which runs the merges alone on words of known characters.

        Normalisers and word splitters go by kinds of characters. A letter that
        stays in one piece with its neighbours does so in any word of such letters,
        and marks that form a piece of their own do so between such letters.
        """
        from tokenizers import Tokenizer, pre_tokenizers

        def split(text: str) -> list[str]:
            if self.tokenizer.normalizer:
                text = self.tokenizer.normalizer.normalize_str(text)
            return [t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        self.bare = None
        if not self.tokenizer.pre_tokenizer or len(split(" a")) != 1:
            return
        self.prefix = split(" a")[0][:-1]
        self.forms = {}  # of letters, as the merges see them
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            made = split(f"a{letter}a")
            if len(made) == 1 and made[0][0] == made[0][-1] == "a":
                self.forms[ord(letter)] = made[0][1:-1]
        special = {c for t in parts.get("added_tokens", []) for c in t["content"]}
        marks = "".join(c for c in string.punctuation if c not in special | {"'", "!"})
        if split(f"a{marks}a") != ["a", marks, "a"] or split(f" {marks}a") != [self.prefix + marks, "a"]:
            marks = ""
        letters = "".join(map(chr, self.forms))
        self.simple = re.compile(f"[{re.escape(letters + marks)}]+")
        one, two = f"[{re.escape(letters)}]", f"[{re.escape(marks)}]"
        self.meet = re.compile(f"(?<={one})(?={two})|(?<={two})(?={one})" if marks else "(?!)")
        self.kinds, self.ascii_forms = np.full(256, _UNKNOWN, np.uint8), np.arange(256, dtype=np.uint8)
        self.kinds[_SPACE] = _GAP
        self.kinds[list(marks.encode())] = _MARK
        for letter, form in self.forms.items():
            if letter < 128 and len(form) == 1 and form.isascii():
                self.kinds[letter], self.ascii_forms[letter] = _WORD, ord(form)
        bare = Tokenizer.from_str(json.dumps(parts | {
            "normalizer": None, "pre_tokenizer": None, "truncation": None, "padding": None, "added_tokens": []}))
        bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        end = bare.encode("!", add_special_tokens=False).ids
        if len(end) == 1:
            self.bare, self.end = bare, end[0]

    def _plain(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces (as bytes), from the tokenizer itself."""
        texts = [p.replace(_INNER, b" ").decode() for p in pieces]
        return [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words that follow a space. Each word is given with the space after it."""
        simple, other, texts = [], [] if self.bare else words, []
        if self.bare:
            wide = [w for w in words if not w.isascii()]
            for group, read in ((wide, self._read_wide), ([w for w in words if w.isascii()] if wide else words, self._read_ascii)):
                if group:
                    known, text = read(group)
                    simple += itertools.compress(group, known)
                    other += itertools.compress(group, [not k for k in known])
                    texts += _runs(text)
        out = {}
        if simple:  # many at once, with a mark after each: a call for each takes longer than its merges
            if self.prefix:
                texts = [self.prefix + t[:-2].replace("! ", f"! {self.prefix}") + "! " for t in texts]
            coded = self.bare.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array(c.ids, np.int32) for c in coded])
            ends = np.flatnonzero(ids == self.end).tolist()
            raw = ids.tobytes()
            out = {w: raw[4 * a + 4:4 * b] for w, a, b in zip(simple, [-1, *ends[:-1]], ends, strict=True)}
        out.update(zip(other, self._plain([b" " + w[:-1] for w in other]), strict=True))
        return out

    def _read_wide(self, words: list[bytes]) -> tuple[list[bool], str]:
        """Which words have only known letters and marks, and the pieces of these as one text with "! " after each word."""
        texts = b"".join(words).decode(errors="replace").split(" ")[:-1]
        known = [bool(self.simple.fullmatch(t)) for t in texts]
        text = " ! ".join([*itertools.compress(texts, known), ""])
        return known, self.meet.sub(" ", text).translate(self.forms)

    def _read_ascii(self, words: list[bytes]) -> tuple[list[bool], str]:
        """As ``_read_wide``, for many words of ASCII at a time."""
        data = np.frombuffer(b"! ".join([*words, b""]), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        ends = np.cumsum(lengths)
        kind = self.kinds[data]
        kind[ends - 2] = _GAP
        known = np.ones(len(words), bool)
        known[np.searchsorted(ends, np.flatnonzero(kind == _UNKNOWN), "right")] = False
        if not known.all():
            kept = np.repeat(known, lengths)
            data, kind = data[kept], kind[kept]
        meet = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] != _GAP) & (kind[:-1] != _GAP)) + 1
        return known.tolist(), np.insert(self.ascii_forms[data], meet, _SPACE).tobytes().decode()

    def _encode_chunks(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        """Ids of chunks, put together from their words; each distinct word is looked up once."""
        if not chunks:
            return {}
        text = b" ".join([*chunks, b""])
        starts = np.r_[0, np.flatnonzero(np.frombuffer(text, np.uint8) == _SPACE) + 1]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(text)]).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        self._keep(self.words, self._encode_words([w for w in distinct if w not in self.words]))
        ids = pa.array([*map(self.words.__getitem__, distinct)], pa.large_binary()).take(words.indices)
        _, places, raw = ids.buffers()
        ends = np.searchsorted(starts, np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)) + 1))
        ends = np.frombuffer(places, np.int64)[ids.offset + ends].tolist()
        raw = raw.to_pybytes() if raw else b""
        return {c: raw[a:b] for c, a, b in zip(chunks, [0, *ends[:-1]], ends, strict=True)}

    def _try_border(self, text: bytes, at: int) -> bool:
        """Whether encoding the words around the space at ``at`` as one gives exactly the ids of both."""
        left = text[text.rfind(b" ", 0, at) + 1:at]
        end = text.find(b" ", at + 1)
        right = text[at:end if end > 0 else len(text)]
        one, two, both = self._plain([left, right, left + right])
        return one + two == both

    def cut(self, text: bytes) -> tuple[bytes, list[bytes]]:
        """The first word, and the chunks after it without the space before each."""
        if self.lines_are_spaces:
            text = text.replace(b"\n", b" ")
        data = np.frombuffer(text, np.uint8)
        spaces = np.flatnonzero(data == _SPACE)
        if not len(spaces):
            return text, []
        inner = spaces[(spaces > 0) & (spaces < len(data) - 1)]
        before = _SIDE[data[inner - 1]]
        before[_LEADS[data[inner - 2]] & (data[inner - 1] >= 0x80)] = _LETTER
        after = _NEXT[data[inner + 1]]
        border = self.borders[before, after]
        for at in np.flatnonzero(border == 0):
            if not self.borders[before[at], after[at]]:
                self.borders[before[at], after[at]] = 1 if self._try_border(text, int(inner[at])) else -1
            border[at] = self.borders[before[at], after[at]]
        gaps = inner[border > 0]
        if len(gaps) < len(spaces):
            data = data.copy()
            data[spaces] = _INNER[0]
            data[gaps] = _SPACE
            text = data.tobytes()
        if not len(gaps):
            return text, []
        first, late = int(gaps[0]), gaps[1:][gaps[1:] >= 8]
        cuts = [first]
        if len(late):
            window = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))[late - 8]
            mixed = window * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            cuts += late[mixed >> np.uint64(64 - CHUNK_BITS) == 0].tolist()
        return text[:first], [text[a + 1:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text."""
        for known in (self.words, self.chunks):
            if self.held[id(known)] > KEPT_BYTES:
                known.clear()
                self.held[id(known)] = 0
        cuts = [self.cut(t) for t in texts]
        unseen = set().union(*[later for _, later in cuts]).difference(self.chunks)
        self._keep(self.chunks, self._encode_chunks(list(unseen)))
        chunk = self.chunks.__getitem__
        starts = self._plain([first for first, _ in cuts])
        return [np.frombuffer(start + b"".join(map(chunk, later)), np.int32)
                for (_, later), start in zip(cuts, starts, strict=True)]

    def _keep(self, known: dict[bytes, bytes], new: dict[bytes, bytes]) -> None:
        known.update(new)
        self.held[id(known)] += sum(map(len, new)) + sum(map(len, new.values())) + ENTRY_BYTES * len(new)

    def decode(self, ids: np.ndarray) -> str:
        if self.names:
            return " ".join([self.names[i] for i in ids.tolist()])
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@functools.lru_cache(maxsize=2)
def _loaded(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json)


def task_encoder(tokenizer_json: str) -> ChunkEncoder:
    """An encoder for one task.

    The tokenizer stays in the Python process for later tasks. Kept words and
    chunks go with the task: a process that Spark reuses would else hold them
    through jobs that encode nothing.
    """
    encoder = copy.copy(_loaded(tokenizer_json))
    encoder.forget()
    return encoder


def encode_texts(docs: DataFrame, tokenizer_path: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, and ``decoded``, the text that the ids decode to.

    ``tokenizer_path`` is a tokenizer file in the JSON form of the tokenizers
    library, read by the driver. NULL counts as an empty text, which has no
    tokens. Repeated rows are each encoded, and an empty table gives an empty
    one. Columns with these names are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def prepare():
        encoder = task_encoder(shared.value)

        def work(texts):
            ids = encoder.encode([t or b"" for t in texts])
            return ids, [encoder.decode(i) for i in ids]
        return work

    return map_texts(docs, "text", "token_ids array<int>, decoded string", prepare, keep=keep, binary=True)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/word_bpe_49k.json", ["doc_id"])
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
