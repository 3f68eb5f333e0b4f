"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import numpy as np

from urbanpulse.llm import vector_codes
from urbanpulse.llm.vector_codes import codebook_digest, decode, encode, learn_codebooks, nearest_entries

SCHEMA = "code string, vec_id long, embedding array<float>, label int"


def plain_codes(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    """Codebooks, and each vector's entries and error, by loops over single numbers."""
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, entry)), number) for number, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for own in cut.values():
                members.setdefault(nearest(own[p], book)[1], []).append(own[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*members[e])) if e in members else entry for e, entry in enumerate(book)]
    found = {i: [nearest(own[p], books[p]) for p in range(parts)] for i, own in cut.items()}
    return books, {i: ("".join(f"{n:02x}" for _, n in own), sum(d for d, _ in own)) for i, own in found.items()}


def test_equals_plain_version(spark, monkeypatch):
    """Few different values, so that parts repeat, share beginnings and tie; runs of leaves are short."""
    monkeypatch.setattr(vector_codes, "LEAVES", 16)
    numbers = np.random.default_rng(5)
    whole = {int(i): row.tolist() for i, row in zip(numbers.permutation(400), numbers.integers(-3, 4, (400, 12)))}
    rows = [("x", i, [(x + 0.5) / 256 for x in own], i % 3) for i, own in whole.items()]
    odd = [("x", -1, None, 1), ("x", -2, [None] * 12, 1), ("x", -3, [float("nan")] * 12, None), ("x", -4, [float("inf")] * 12, 1)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    books, codes = plain_codes(whole, 4, 10, 2)
    learned = learn_codebooks(table, 4, 10, 2)
    assert learned.tolist() == [[list(entry) for entry in book] for book in books]
    found = {r.vec_id: (r.code, r.error) for r in encode(table, learned).collect()}
    assert found == codes
    for i, (code, error) in found.items():
        assert ((decode(code, learned) - whole[i]) ** 2).sum() == error


def test_ties_go_to_the_lower_entry():
    parts, book = np.array([[0, 0], [0, 2]]), np.array([[0, 1], [0, 1], [0, 3]])
    assert [c.tolist() for c in nearest_entries(parts, book)] == [[0, 0], [1, 1]]


def test_few_repeated_and_no_vectors(spark):
    rows = [("x", 7, [1.0, 2.0], None), ("x", 7, [1.0, 2.0], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    books = learn_codebooks(table, 2)
    assert books.tolist() == [[[256], [256]], [[512], [512]]]
    assert [tuple(r) for r in encode(table, books, ["label"]).collect()] == [(7, None, "0000", 0)] * 2
    assert codebook_digest(books) == codebook_digest(books.copy())
    empty = table.where("vec_id < 0")
    assert encode(empty, learn_codebooks(empty, 2)).collect() == []


def test_label_errors_of_stored_embeddings(spark, data_root):
    rows = vector_codes.compressed_embeddings(spark, f"{data_root}/odd").toPandas()
    stored = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").select("vec_id", "label").toPandas()
    both = rows.merge(stored, on="vec_id")
    assert len(both) == len(rows) > 400 and rows.codebooks_sha256.nunique() == 1
    sums = both.groupby("label", dropna=False).error.transform("sum")
    assert (both.label_error == sums).all()
    assert both.code.str.len().eq(32).all()
