"""Benchmark overlap against a plain search for every window in every document."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from urbanpulse.llm import decontamination
from urbanpulse.llm.decontamination import decontaminated, document_contamination, with_overlap

DOCS = "items string, n_hit int, text string, doc_id long"
ITEMS = "item_id string, text string"


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for name, item in items:
        own = plain_words(item)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ()
        for i in range(len(words) - size + 1) if windows else ():
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(name)
    return len(words), len(hit), sorted(x for x in found if x is not None)


def made_up_rows():
    """Invented texts of few different words, with passages of the items set in; odd rows at the end."""
    dice = random.Random(3)
    vocabulary = ["a", "Bee", "ßen", "naïve", "7", "x1", "語", "zeta", "ÅNGSTRÖM", "mu"]
    some = lambda n: "".join(dice.choice(vocabulary) + dice.choice([" ", ", ", "\n", " - ", "!"]) for _ in range(n))
    items = [(str(i), some(dice.choice([3, 8, 9, 10, 11, 30]))) for i in range(40)]
    items += [("5", some(14)), (None, some(12)), ("60", None), ("61", " .,"), ("62", items[0][1].upper()), items[1], ("63", "mu " * 25)]
    texts = [some(dice.randrange(80)) + (dice.choice(items)[1] or "") + some(dice.randrange(80)) for _ in range(300)]
    return items, [*texts, None, "", "...", "mu " * 400, " " * 5000, "語" * 3000, items[7][1]]


@pytest.mark.parametrize("pass_bytes,piece_bytes", [(16 << 20, 1 << 20), (1500, 100)])
def test_equals_plain_search(spark, monkeypatch, pass_bytes, piece_bytes):
    """In one pass and in several, and with texts hashed in small pieces."""
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    monkeypatch.setattr(decontamination, "PIECE_BYTES", piece_bytes)
    items, texts = made_up_rows()
    docs = spark.createDataFrame([("kept", 7, text, i) for i, text in enumerate(texts)], DOCS).repartition(3)
    rows = with_overlap(docs, spark.createDataFrame(items, ITEMS)).collect()
    assert {(r["items"], r.n_hit) for r in rows} == {("kept", 7)}
    found = {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in rows}
    assert found == {i: plain_overlap(text, items) for i, text in enumerate(texts)}


def test_cuts_spans_or_drops_documents(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = ["Keep this. One, two three four five six seven eight nine TEN; eleven! And this.", "one two three", None]
    docs = spark.createDataFrame([("x", 1, t, i) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([("q", item)], ITEMS)
    assert sorted(r.doc_id for r in decontaminated(docs, benchmark).collect()) == [1, 2]
    cut = decontaminated(docs, benchmark, whole=False)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "Keep this! And this.", 1: "one two three", 2: None}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([("x", 1, "one", 0)], DOCS), spark.createDataFrame([], ITEMS)
    assert with_overlap(docs, items).first().overlap.asDict() == {"n_words": 1, "n_hit": 0, "spans": [], "items": []}
    assert with_overlap(docs.where("doc_id > 0"), items).collect() == []


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r.doc_id: tuple(r)[1:] for r in document_contamination(spark, folder).collect()}
    expected = {}
    for i, text in texts.items():
        n_words, n_hit, names = plain_overlap(text, [(str(name), item) for name, item in items])
        expected[i] = (n_words, n_hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), n_hit > 0)
    assert found == expected and any(r[-1] for r in found.values())
