"""Token counts and token files against the tokenizer library itself."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from urbanpulse.llm.token_counts import counts_at_prefixes, prefix_token_counts
from urbanpulse.llm.token_files import BLOCK, decode_block, encode_blocks, read_token_files, write_token_files
from urbanpulse.llm.tokens import END_OF_DOCUMENT, encoder, tokenizer_path

# Made-up texts around everything that splits words: apostrophes, runs of white space, other scripts, marks, special tokens.
PARTS = ["the", " house", "'re", "'v", "  ", "\n\n", "\t", " ", "12345", " 7", "é", "é", "ß", " 漢字", "😀", " ", " ", "<|endoftext|>", "<unk>", "!!", " ...", "\x00", "Don't", "İ", "ǅ", " of", "\r\n", "　"]


@pytest.fixture(scope="module")
def texts():
    numbers = random.Random(11)
    made = ["".join(numbers.choices(PARTS, k=numbers.randint(1, 14))) for _ in range(400)]
    return [None, "", " ", "x" * 3000, *made, made[0]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_library(texts, name):
    library, encode = Tokenizer.from_file(tokenizer_path(name)), encoder(tokenizer_path(name))
    for text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids), repr(text)


def test_counts_of_all_prefixes(spark, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in prefix_token_counts(docs, path, budget=5).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        row, text = rows[doc_id], text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), count(text))
        if len(text) < 100:
            expected = [count(text[:i]) for i in range(len(text) + 1)]
            assert counts_at_prefixes(row.prefix_steps).tolist() == expected, repr(text)
            assert row.chars_within == max(i for i, n in enumerate(expected) if n <= 5)


def test_blocks_round_trip():
    numbers = np.random.default_rng(6)
    rows = [
        np.zeros(BLOCK), np.full(BLOCK, 2**32 - 1), numbers.integers(0, 50_000, BLOCK), numbers.integers(0, 2**32, BLOCK),
        np.where(np.arange(BLOCK) % 40 == 0, 2**32 - 1, 7), np.arange(BLOCK),
    ]
    ids = np.array(rows).astype(np.uint32)
    codes = encode_blocks(ids)
    assert [decode_block(code).tolist() for code in codes] == ids.tolist()
    assert len(codes[4]) < BLOCK  # a few large ids do not widen the others


def test_files_round_trip(spark, scratch, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    encode = encoder(path)
    rows = [(7 * i - 50, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string, start string")
    found = sorted(read_token_files(write_token_files(docs, scratch, path)).collect(), key=lambda r: r.doc_id)
    start = 0
    for (doc_id, text, _), row in zip(rows, found, strict=True):
        ids = encode(text) + END_OF_DOCUMENT.to_bytes(4, "little")
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids) // 4, ids)
        start += len(ids) // 4


def test_empty_tables(spark, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert prefix_token_counts(docs, path).collect() == []
    assert read_token_files(write_token_files(docs, os.path.join(scratch, "none"), path)).collect() == []


def test_folders_in_the_notation_of_spark():
    from urbanpulse.llm.token_files import plain_uri

    names = {"/data/x": "file:///data/x", "file:/data/x": "file:///data/x", "file:///data/x": "file:///data/x", "hdfs://n/x": "hdfs://n/x"}
    names |= {f"{scheme}://bucket/x": "s3://bucket/x" for scheme in ("s3", "s3a", "s3n")} | {"gs://bucket/s3a:x": "gs://bucket/s3a:x"}
    assert {uri: plain_uri(uri) for uri in names} == names
