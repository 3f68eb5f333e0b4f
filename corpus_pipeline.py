"""Turns a table of raw documents into packed training sequences.

Each stage works on everything that the stage before it kept.  All stages but
the last return documents with the columns they got, to which the mix adds
their position in training; the last returns the
pieces of documents with their token ids and their place in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.llm.curriculum import positioned_texts
from urbanpulse.llm.language_id import in_known_language
from urbanpulse.llm.outliers import typical_documents
from urbanpulse.llm.packing import pack_in_order
from urbanpulse.llm.simhash import without_near_duplicates
from urbanpulse.llm.tokens import tokenizer_path
from urbanpulse.session import materialize, run_folder
from urbanpulse.sources.tables import read_docs


def keep_typical(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops short, repetitive and outlying texts."""
    return typical_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts in no language that the labelled documents teach."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and thins out sources to their target weights, in training order."""
    return positioned_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences that follow the training order."""
    return pack_in_order(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_typical),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written as Parquet and read back."""
    folder, docs = run_folder(spark, "corpus_pipeline"), read_docs(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
