"""Near duplicates by SimHash against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from urbanpulse.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    """Unsigned majority of the shingle hashes, bit by bit."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values: list[int], radius: int) -> list[int]:
    """Smallest position that links lead to, from every pair."""
    labels = list(range(len(values)))
    while True:
        lower = [min(labels[j] for j, v in enumerate(values) if (u ^ v).bit_count() <= radius) for u in values]
        if lower == labels:
            return labels
        labels = lower


def chained_prints(n: int, seed: int) -> list[int]:
    """Random fingerprints, many of them a few bits from an earlier one."""
    numbers, values = random.Random(seed), [0, (1 << 64) - 1]
    while len(values) < n:
        value = numbers.getrandbits(64) if numbers.random() < 0.4 else numbers.choice(values)
        for bit in numbers.sample(range(64), numbers.randint(0, 4)):
            value ^= 1 << bit
        values.append(value)
    return list(dict.fromkeys(values))


@pytest.mark.parametrize("text", [None, "", " \t", "One", "one TWO", "Ä b c", "a b c d a b c d", "x y z\x1cq r", "w " * 500])
def test_fingerprint(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_bit_planes_find_all_links_of_a_group(radius):
    groups = [chained_prints(n, n) for n in (2, 64, 65, 150)]
    fps = np.array([v for g in groups for v in g], np.uint64)
    sizes = np.array([len(g) for g in groups])
    expected, first = [], 0
    for group in groups:
        expected += [first + label for label in plain_components(group, radius)]
        first += len(group)
    assert simhash.linked_groups(fps, sizes, radius).tolist() == expected


@pytest.mark.parametrize("share", [1024, 16])
def test_no_link_is_lost(spark, monkeypatch, share):
    monkeypatch.setattr(simhash, "BUCKET_SHARE", share)
    # The upper half is alike in most values, so that some buckets hold more than a share.
    values = list(dict.fromkeys([*chained_prints(150, 1), *(v & 0xFFFFFFFF for v in chained_prints(150, 2))]))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs.select("doc_id", "fp"))
    docs = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fp long")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(len(values))] == plain_components(values, 3)


def test_odd_documents(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, 1), (3, text.upper(), 2), (8, None, 3), (7, "", 4), (9, "something else entirely, in a few words", 5), (9, "something else entirely, in a few words", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp long")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert found == [(3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).collect() == []


def test_documents_without_a_name_of_their_own_stay(spark):
    texts = ["the first of them", "quite another text here", "and one more besides", "the last is different too"]
    rows = [(None, texts[0]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (None, texts[3]), (5, texts[0]), (None, None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, texts[1]), (4, texts[2]), (4, texts[3]), (5, texts[0])]
