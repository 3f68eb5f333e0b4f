"""Packing: every token lies in exactly one place, and the fit is the best there is."""

from __future__ import annotations

import random
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from urbanpulse.llm.packing import OpenSequences, pack_in_order, pack_sequences, token_windows
from urbanpulse.llm.tokens import END_OF_DOCUMENT, tokenizer_path

# Made-up texts: null, empty, blank, repeated, short and far longer than a sequence.
TEXTS = [None, "", "  \n", "one two three", "one two three", "Über naïve cafés, 12 + 30!", "word " * 3000, "a b\x00c ퟿"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path("word_bpe_49k.json")


def _packed(spark, vocabulary, texts, capacity):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    return pack_sequences(token_windows(docs, vocabulary, capacity), capacity).collect()


def test_pieces_give_back_all_ids(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    pieces = defaultdict(list)
    for row in _packed(spark, vocabulary, TEXTS, 512):
        assert 0 < row.length <= 512 and row.length == len(row.ids) // 4
        pieces[row.doc_id].append(row)
    for doc_id, text in enumerate(TEXTS):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT]
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        assert [r.start for r in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert list(struct.unpack(f"<{len(expected)}I", b"".join(r.ids for r in own))) == expected
        assert {r.doc_tokens for r in own} == {len(expected)}


def test_sequences_have_no_gaps_or_overlaps(spark, vocabulary):
    sequences = defaultdict(list)
    for row in _packed(spark, vocabulary, TEXTS * 20, 64):
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_sequences_follow_the_training_order(spark, vocabulary):
    """Every made-up document is read twice, half the training apart."""
    numbers = random.Random(9)
    texts = ["word " * numbers.randint(1, 90) for _ in range(400)]
    rows = [(i % 400, texts[i % 400], i / 800) for i in range(800)]
    numbers.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, position double")
    packed = pack_in_order(docs, vocabulary, 64, 8).collect()
    assert sum(r.length for r in packed) == sum(r.doc_tokens for r in packed if r.start == 0)
    place = {s: i for i, s in enumerate(sorted({r.sequence_id for r in packed}))}
    readings, filled = defaultdict(list), defaultdict(int)
    for r in packed:
        filled[r.sequence_id] += r.length
        if r.start == 0:
            readings[r.doc_id].append(place[r.sequence_id] / len(place))
    assert max(filled.values()) <= 64
    assert all(max(r) - min(r) == pytest.approx(0.5, abs=0.1) for r in readings.values())
    assert all(min(r) == pytest.approx(i / 800, abs=0.1) for i, r in readings.items())


def test_every_piece_goes_to_the_tightest_open_sequence():
    numbers = random.Random(5)
    tree, rooms = OpenSequences(100), []
    for length in sorted((numbers.randint(1, 100) for _ in range(2000)), reverse=True):
        fitting = [room for room in rooms if room >= length]
        sequence, offset = tree.place(length)
        if fitting:
            assert 100 - offset == min(fitting) == rooms[sequence]
            rooms[sequence] -= length
        else:
            assert (sequence, offset) == (len(rooms), 0)
            rooms.append(100 - length)


def test_empty_table(spark, vocabulary):
    assert _packed(spark, vocabulary, [], 64) == []
