"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: ordinary ones, copies of one of them, junk and empty ones."""
    numbers = random.Random(4)
    words = ["".join(numbers.choices("etaoinshrdlu", k=numbers.randint(2, 9))) for _ in range(800)]
    texts = [" ".join(numbers.choices(words, k=numbers.randint(80, 300))) for _ in range(300)]
    texts += [texts[0], texts[0].upper(), None, "", "# $ % " * 200]
    rows = [(i, t, "en", ["web", "books"][i % 2], len(t or "")) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    return path


def test_whole_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    assert ids <= set(range(300)) and len(ids) > 200
    assert all(0 < r.length <= 4096 for r in rows)


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in docs.select("doc_id").collect()} == set(range(300))


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.collect() == []
