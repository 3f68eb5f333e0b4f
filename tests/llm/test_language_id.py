"""Language identification: accuracy on texts kept aside, and texts in no language."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from urbanpulse.llm import language_id
from urbanpulse.llm.language_id import DISCOUNT, identify_languages, in_known_language, train_language_models, trigrams

WORDS = {
    "en": "the house and water with which there would people their about should through after light where world thing".split(),
    "de": "das haus und wasser mit welche dort würde leute über sollte durch nach licht wohin welt ding nicht zwischen".split(),
    "es": "la casa y agua con cual había gente sobre debería través después luz donde mundo cosa también según niño".split(),
}


def _text(numbers: random.Random, lang: str, n: int = 40) -> str:
    """A made-up text of common words."""
    return " ".join(numbers.choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def labelled(spark):
    numbers = random.Random(2)
    rows = [(i, _text(numbers, lang), lang) for i in range(300) for lang in [["en", "de", "es"][i % 3]]]
    rows += [(900, None, "en"), (901, "", "de"), (902, _text(numbers, "en"), None), (903, "123 !!", "es")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_accuracy_on_unseen_texts(spark, labelled):
    models, numbers = train_language_models(labelled), random.Random(7)
    rows = [(i, _text(numbers, lang, 12), lang, "x") for i in range(150) for lang in [["en", "de", "es"][i % 3]]]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"), models).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 149
    assert not any(r.lang_rejected for r in found)
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_in_no_language(spark, labelled):
    texts = [None, "", "12 + 3 = 15", "ЖДЩ чшъ эюф " * 30, "xqzj vkqx zzxq jqvk " * 30, "the water and the house"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(docs, train_language_models(labelled)).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3 and found[0].score == 0
    assert [found[i].lang_rejected for i in range(6)] == [True] * 5 + [False]


def test_the_limit_learns_from_all_documents(labelled):
    few, all_ = train_language_models(labelled, calibration_docs=2), train_language_models(labelled)
    assert np.isfinite(few.typical).all() and np.isfinite(few.limit)
    assert few.typical.tolist() == all_.typical.tolist() and few.limit == all_.limit


def test_filter_keeps_rows_and_columns(labelled):
    kept = in_known_language(labelled)
    assert kept.columns == labelled.columns
    assert {r.doc_id for r in kept.collect()} == {*range(300), 902}


def test_probabilities_add_up(labelled):
    """Over all continuations of a context, seen or not, each model's probabilities sum to one."""
    models = train_language_models(labelled)
    for context in ("th", "zz", " d"):
        first, second = (ord(c) if c.isalpha() else 0 for c in context)
        keys = np.array([first << 16 | second << 8 | c for c in range(256)], np.uint32)
        total = np.exp([-models.cross_entropies(keys[i : i + 1]) for i in range(256)]).sum(0)
        assert total == pytest.approx(np.ones(3), abs=1e-3)


def test_models_match_a_plain_calculation(spark):
    """Interpolated Kneser-Ney worked out from sets and counters, on made-up texts."""
    texts = {"a": ["abba abc", "cab b"], "b": ["bcb", "abc abc abc"]}
    models = train_language_models(spark.createDataFrame([(t, lang) for lang, of in texts.items() for t in of], "text string, lang string"))
    asked = trigrams("abc bab zab")
    for lang, found in zip(models.languages, models.cross_entropies(asked)):
        seen = Counter((k >> 16, k >> 8 & 255, k & 255) for t in texts[lang] for k in trigrams(t).tolist())
        pairs = Counter((b, c) for _, b, c in seen)
        letters = Counter(c for _, c in pairs)
        total = 0.0
        for key in asked.tolist():
            a, b, c = key >> 16, key >> 8 & 255, key & 255
            p = 0.99 * letters[c] / len(pairs) + 0.01 / 256
            for counts, context, whole in ((pairs, (b,), (b, c)), (seen, (a, b), (a, b, c))):
                after = [n for of, n in counts.items() if of[:-1] == context]
                if after:
                    p = max(counts[whole] - DISCOUNT, 0) / sum(after) + DISCOUNT * len(after) / sum(after) * p
            total -= math.log(p)
        assert found == pytest.approx(total / len(asked), rel=1e-5)


def test_models_too_large_for_a_worker(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_ENTRIES", 10)
    with pytest.raises(ValueError, match="trigrams"):
        train_language_models(labelled)


def test_trigrams():
    split = lambda text: ["".join(chr(k >> s & 255) for s in (16, 8, 0)) for k in trigrams(text).tolist()]
    assert split("Ab, 1 c") == ["\0\0a", "\0ab", "ab\0", "b\0c", "\0c\0"] or split("Ab, 1 c") == ["\0ab", "ab\0", "b\0c", "\0c\0"]
    assert len(trigrams("1 2")) == 0


def test_nothing_labelled(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[3:] for r in identify_languages(docs, train_language_models(docs)).collect()] == [("und", 0.0, True)]
    assert in_known_language(docs.limit(0)).collect() == []
