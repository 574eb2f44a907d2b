"""Chunked encoding against the tokenizer on whole texts. All texts are made up for the tests."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from dimhistory.llm import bpe

PIECES = ["the", "The", "hello", "world's", " ", " ", " ", "  ", "\n", "\t", " ", "́", "é", "é", "日本語", "😀", "'", "'s", " 's",
          "123", "<|endoftext|>", "<|startoftext|>", "...", "İ", "Σ", "ς", "-", "antidisestablishmentarianism", " ", "\x00", "ж", "×"]


def _plain(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoder(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return bpe.ChunkEncoder(file.read())


@pytest.mark.parametrize("kept", [bpe.KEPT_BYTES, 20_000])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_text_equal_those_of_the_whole_text(name, kept, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BITS", 1)
    monkeypatch.setattr(bpe, "KEPT_BYTES", kept)
    plain, encoder = _plain(name), _encoder(name)
    r = random.Random(1)
    for _ in range(300):
        texts = ["".join(r.choice(PIECES) for _ in range(r.choice([0, 1, 3, 20, 120]))) for _ in range(5)]
        for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
            want = plain.encode(text, add_special_tokens=False).ids
            assert ids.tolist() == want
            assert encoder.decode(ids) == plain.decode(want, skip_special_tokens=False)


def test_shared_passages_are_encoded_once():
    encoder = _encoder("word_bpe_49k.json")
    r = random.Random(2)
    passage = " ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(2000)).encode()
    encoder.encode([b"one start " + passage])
    known = len(encoder.chunks)
    encoder.encode([b"quite another beginning " + passage])
    assert known > 10 and len(encoder.chunks) - known <= 2


def test_a_border_that_changes_the_ids_is_refused():
    encoder = _encoder("word_bpe_49k.json")
    plain = encoder._plain
    encoder._plain = lambda pieces: [b"joined" if b"a b" in p else p for p in pieces]
    assert encoder.cut(b"a b") == (b"a\xffb", [])
    encoder._plain = plain
    assert encoder.encode([b"a b"])[0].tolist() == _plain("word_bpe_49k.json").encode("a b", add_special_tokens=False).ids


def test_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "hello world", 5), (2, None, 5), (3, "", 5), (1, "hello world", 5), (4, "x" * 300_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, decoded int")
    got = {r.doc_id: r for r in bpe.encode_texts(docs, path).collect()}
    assert len(got[1].token_ids) == 2 and got[2].token_ids == got[3].token_ids == [] and got[2].decoded == ""
    assert len(got[4].token_ids) == len(Tokenizer.from_file(path).encode("x" * 300_000, add_special_tokens=False).ids)
    assert bpe.encode_texts(docs.limit(0), path).count() == 0


def test_digests(spark, tmp_path):
    texts = {1: "Hello  wörld, it's 12 o'clock", 2: None, 3: " tail "}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plain = _plain("word_bpe_49k.json")
    for row in bpe.document_tokens(spark, str(tmp_path)).collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(plain.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_a_repeated_word_is_looked_up_once():
    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    encoder = _encoder("word_bpe_49k.json")
    encoder.words = Counted()
    encoder.held[id(encoder.words)] = 0
    r = random.Random(3)
    text = " ".join(r.choice(["one", "Two", "drei,", "vier4", "cinq!", "sechs'", "siète"]) for _ in range(5000))
    assert encoder.encode([text.encode()])[0].tolist() == _plain("word_bpe_49k.json").encode(text, add_special_tokens=False).ids
    assert encoder.words.lookups == 7


def test_kept_words_go_with_their_task():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    first = bpe.task_encoder(tokenizer)
    first.encode([b"some words of one document " * 40])
    second = bpe.task_encoder(tokenizer)
    assert first.words and first.chunks and not second.words and not second.chunks
    assert second.tokenizer is first.tokenizer
