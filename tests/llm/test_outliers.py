"""Quality rules: counts against plain Python, and junk among ordinary texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from urbanpulse.llm.outliers import STATISTICS, judge, robust_estimates, typical_documents, with_text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "a b c a b c", "a b c b c a b c", "x x x x x", "#tag <b>|</b>\n\nsame line\nsame line\n \nsame line", "  é ü 😀 $%&*", "p q r\r\np q r\r\n" * 4]


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def _ordinary(numbers: random.Random, n: int) -> str:
    """A made-up text of ``n`` words."""
    return " ".join("".join(numbers.choices("etaoinshrdlu", k=numbers.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    numbers = random.Random(3)
    rows = [(i, _ordinary(numbers, numbers.randint(80, 400)), "en", ["web", None][i % 2], 1) for i in range(600)]
    rows += [(1000, " ".join("".join(numbers.choices("#*$%&|<>", k=6)) for _ in range(300)), "en", "web", 1), (1001, _ordinary(numbers, 10), "en", "web", 1)]
    rows += [(1002, "buy it now " * 60, "en", "web", 1), (1003, None, None, None, 1), (1004, _ordinary(numbers, 100), "xx", "rare", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")


def test_statistics_match_plain_python(spark):
    numbers = random.Random(1)
    texts = ODD_TEXTS + [" ".join(numbers.choices("abc\n", k=numbers.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r[name] for name in STATISTICS) for r in with_text_statistics(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [plain_statistics(text) for text in texts]


def test_junk_goes_and_ordinary_texts_stay(corpus):
    kept = typical_documents(corpus)
    assert kept.columns == corpus.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {*range(600), 1004}


@pytest.mark.parametrize("copies", ["equal", "varied"])
def test_a_third_of_junk_does_not_become_the_norm(spark, copies):
    """Made-up junk of symbols makes up a third of a group, as copies of one text or with small changes."""
    numbers = random.Random(6)
    texts = [_ordinary(numbers, numbers.randint(80, 400)) for _ in range(400)]
    junk = ["".join(numbers.choices("#*$%&|<>", k=6)) for _ in range(300)]
    texts += [" ".join(junk[: 300 - (i % 40 if copies == "varied" else 0)]) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in typical_documents(docs).collect()} == set(range(400))


def test_junk_alone_in_its_source_goes(spark):
    """Made-up junk in a source of its own, and an ordinary text in another, beside a large source of the same language."""
    numbers = random.Random(9)
    rows = [(i, _ordinary(numbers, numbers.randint(80, 400)), "en", "web") for i in range(300)]
    rows += [(300, " ".join("".join(numbers.choices("#*$%&|<>", k=6)) for _ in range(300)), "en", "junk"), (301, _ordinary(numbers, 200), "en", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in typical_documents(docs).collect()} == {*range(300), 301}


def test_columns_of_any_name_come_back(corpus):
    names = ["x", "mean", "l00", "of_lang", "kept", "distance", "given", "document", "_words", "n_symbols"]
    named = corpus.select("*", *(F.concat_ws(" ", "doc_id", F.lit(name)).alias(name) for name in names))
    rows = typical_documents(named).collect()
    assert len(rows) == 601 and all(r[name] == f"{r.doc_id} {name}" for r in rows for name in names) and {r.n_words for r in rows} == {1}


def test_every_row_is_judged(corpus):
    statistics = with_text_statistics(corpus)
    rows = judge(statistics, robust_estimates(statistics)).collect()
    assert len(rows) == 605
    assert {r.doc_id for r in rows if r.base_failed} == {1001, 1002, 1003}
    assert all(r.distance is not None and r.kept is not None for r in rows)


def test_plan_runs_no_python(corpus, capsys):
    with_text_statistics(corpus).explain()
    statistics = with_text_statistics(corpus)
    judge(statistics, robust_estimates(statistics)).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert typical_documents(docs).collect() == []
