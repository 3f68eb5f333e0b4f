"""Mixing sources: words taken meet the targets, and schedules shape the order."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from urbanpulse.llm.curriculum import capped_targets, in_training_order, mix_sources, mixed_texts, positioned_texts

SCHEMA = "doc_id long, source string, size long, taken string"


def _docs(spark):
    rows = [(i, source, 1 + i % 37, "x") for i in range(900) for source in [["a", "b", None][i % 3]]]
    rows += [(9000 + i, "tiny", 3, "x") for i in range(4)] + [(9100, "a", 0, "x"), (9101, "wordless", 0, "x")]
    rows += [(9200, "b", 30_000, "x")] + [(9300, "a", 7, "x")] * 3
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_by_hand():
    assert capped_targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert capped_targets([10, 100, 190], [1, 1, 1]) == [30, 135, 135]
    assert capped_targets([0, 10], [5, 1]) == [0, 10]
    assert capped_targets([], []) == []


def test_words_taken_meet_the_targets(spark):
    rows = mix_sources(_docs(spark)).collect()
    assert len(rows) == 910
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size and r.taken == sum(t.words for t in r.takes)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert set(taken) == {"a", "b", "tiny", "wordless", None}
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    assert target["tiny"] == 36 and target["wordless"] == 0
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))


def test_reruns_agree(spark):
    docs = _docs(spark)
    read = lambda df: sorted((r.doc_id, r.taken, str(r.takes)) for r in mix_sources(df).collect())
    assert read(docs) == read(docs.repartition(7, "size"))


def test_fading_sources_come_early(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 10, None) for i in range(2000)], SCHEMA)
    rows = in_training_order(mix_sources(docs, lambda n: [(2.0, 0.0), (0.0, 2.0)])).collect()
    positions = [r.position for r in rows]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    early = sum(r.source == "a" for r in rows if r.position < 0.5)
    assert early == pytest.approx(750, abs=10)  # three quarters of the triangle's area


def test_texts_are_read_whole_or_not_at_all(spark):
    rows = [(1, "a b  c\nd " * 50, "x"), (2, "one two", "y"), (3, None, "y"), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixed_texts(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert dict((i, t) for i, t, _ in rows)[r.doc_id] == r.text
    # y takes three times its two words; 196 words are left for x, whose only text has 200.
    assert words == {1: 200, 2: 6}
    # Two thirds of x are due, so it is read; y is due once and a third, so it is read once.
    uneven = spark.createDataFrame([(1, "a " * 400, "x"), (2, "b " * 400, "y")], docs.schema)
    assert sorted(r.doc_id for r in mixed_texts(uneven).collect()) == [1, 2]


def test_columns_of_any_name_come_back(spark):
    names = ["bucket", "number", "position", "size", "words", "takes", "given", "document", "of", "w0", "before", "offset", "n", "target"]
    docs = spark.createDataFrame([(i, "ab"[i % 2], "one two three", *[f"{i} {n}" for n in names]) for i in range(40)], ["doc_id", "source", "text", *names])
    rows = mixed_texts(docs).collect()
    assert {r.doc_id for r in rows} <= set(range(40)) and len(rows) > 20
    assert all(r[name] == f"{r.doc_id} {name}" for r in rows for name in names)
    positioned = positioned_texts(docs)
    assert sorted(positioned.columns) == sorted(docs.columns) and 0 <= positioned.first().position <= 1
    mixed = mix_sources(docs.withColumn("size", F.lit(3)))
    assert all(r[name] == f"{r.doc_id} {name}" for r in mixed.collect() for name in names if name not in ("size", "takes", "target"))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs).collect() == []
