"""Token files: exact round trips, and any token read on its own.

All texts are made up for the tests."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import jobs, token_files
from shoplens.llm.text_tokens import ByteTokenizer, WordTokenizer

TEXTS = [None, "", " ", "one", "Two  words\n\n  and\tmore", "<|endoftext|> inside", "naïve café 日本語 🙂 don't",
         "ab  cd " * 60_000, "x" * 5000, "same", "same"]


def _ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(jobs.byte_tokenizer_path())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("ids", [
    [], [0], [0] * 1000, [2 ** 32 - 1, 0, 5], list(range(1500)),
    np.random.default_rng(3).zipf(1.3, 5000).clip(0, 60_000).tolist()])
def test_every_token_can_be_read_on_its_own(ids):
    tokens = token_files.TokenFile(pa.PythonFile(io.BytesIO(token_files.encode_ids(np.array(ids, np.uint32))), "r"))
    assert len(tokens) == len(ids)
    assert tokens.read(0, len(ids)).tolist() == ids
    for i in range(0, len(ids), 37):
        assert tokens[i] == ids[i]
        assert tokens.read(i, min(i + 600, len(ids))).tolist() == ids[i:i + 600]


def test_frequent_small_ids_take_few_bits():
    ids = np.random.default_rng(1).geometric(0.05, 100_000).astype(np.uint32)
    assert len(token_files.encode_ids(ids)) < 100_000 * 8 / 8


def test_long_texts_are_coded_in_parts_like_the_whole():
    text = "Words of a long text, with  gaps and 12 numbers. " * 12_000
    coded = next(token_files.encode_texts([text], jobs.byte_tokenizer_path()))
    assert coded.tolist() == _ids(text)


def test_words_are_coded_once_and_give_the_ids_of_whole_texts(monkeypatch):
    rng = np.random.default_rng(7)
    parts = ["a", "Word.", "x,", " ", "  ", "\n", "\t", "\u3000", "\xa0", "\x1c", "\x01", "<|endoftext|>", "<|", "'s", "12",
             "e\u0301", "\u0301", "\u03a3", "\u0130", "\u0131x", "ÄÖ&&&", "\r\n", "\x85", "日本", "..."]
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 12, 4000)]
    for kind, path in ((ByteTokenizer, jobs.byte_tokenizer_path()), (WordTokenizer, jobs.tokenizer_path())):
        tokenizer = kind(path)
        assert list(tokenizer.encode(texts)) == [tokenizer._whole(t) for t in texts]
        coded: list[bytes] = []
        code = tokenizer._code
        monkeypatch.setattr(tokenizer, "_code", lambda words, code=code, coded=coded: coded.extend(words) or code(words))
        list(tokenizer.encode(["seldom words return " * 5000, "seldom words return"]))
        assert len(coded) == len(set(coded)) <= 5


@pytest.mark.parametrize("tokens_per_file", [5, 1 << 24])
def test_files_give_back_every_document_in_order(spark, scratch, tokens_per_file):
    ids = [9, 3, 7, -1, 12, 0, 5, 100, 101, 6, 6]
    docs = spark.createDataFrame(list(zip(ids, TEXTS, TEXTS)), "doc_id long, text string, start string").repartition(3)
    files = token_files.write_token_files(docs, scratch, jobs.byte_tokenizer_path(), tokens_per_file=tokens_per_file)
    got = sorted(token_files.read_token_files(spark, files, scratch, with_ids=True).collect(), key=lambda r: r["start"])
    start = 0
    for row, (name, text) in zip(got, sorted(zip(ids, TEXTS), key=lambda x: x[0]), strict=True):
        expected = _ids(text)
        raw = np.array(expected, "<u4").tobytes()
        assert (row["id"], row["start"], row["n_tokens"]) == (name, start, len(expected))
        assert (bytes(row["ids"]), row["ids_crc32"]) == (raw, zlib.crc32(raw))
        start += len(expected)
    assert files.agg(F.sum("n_tokens")).first()[0] == start
    assert {r["file"] for r in files.collect()} <= set(os.listdir(scratch))


def test_missing_ids_come_first_and_an_empty_table_has_no_files(spark, scratch):
    docs = spark.createDataFrame([(2, "b"), (None, "a"), (None, "c")], "doc_id long, text string")
    files = token_files.write_token_files(docs, scratch, jobs.byte_tokenizer_path())
    got = sorted(token_files.read_token_files(spark, files, scratch).collect(), key=lambda r: r["start"])
    assert [r["id"] for r in got] == [None, None, 2]
    none = token_files.write_token_files(docs.limit(0), scratch, jobs.byte_tokenizer_path())
    assert token_files.read_token_files(spark, none, scratch).count() == 0
