"""Language identification with interpolated Kneser-Ney character models.

One trigram model per language says how well it predicts a text letter by
letter; the text gets the language with the lowest cross-entropy per letter.
A text that even the best model predicts much worse than that language's own
texts is rejected, by a limit calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from urbanpulse.session import checkpoint_root
from urbanpulse.sources.tables import read_docs
from urbanpulse.workers import map_batches

UNKNOWN = "und"
DISCOUNT = 0.75
#: Labelled documents on which the sharpness of scores is calibrated; the models and the limit learn from all.
CALIBRATION_DOCS = 10_000
#: Share of a language's own documents within the limit, and how much further a text may lie.
TYPICAL_SHARE, TOLERANCE = 0.999, 4.0
#: Accuracy of approximate percentiles: ranks are off by at most one part in so many.
_RANKS = 100_000
_CHUNK = 1 << 20
#: Different trigrams of all languages together that a model may hold; each takes 8 bytes in every worker.
MAX_ENTRIES = 50_000_000


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """Class of every code point: 0 for all but letters, Latin-1 letters as themselves, the rest hashed to a byte."""
    points = np.arange(0x110000, dtype=np.uint64)
    hashed = 1 + (points * np.uint64(2654435761) >> np.uint64(16)) % np.uint64(255)
    classes = np.where(points < 256, points, hashed).astype(np.uint8)
    classes[[not chr(p).isalpha() for p in range(0x110000)]] = 0
    return classes


def trigrams(text: str | None) -> np.ndarray:
    """A text's letter trigrams as 24-bit keys; runs of other characters count as one gap.

    Empty if the text has no letter.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.concatenate([[0, 0], _letter_classes()[points], [0]]).astype(np.uint32)
    gap = classes == 0
    if gap.all():
        return np.empty(0, np.uint32)
    keep = ~(gap & np.r_[False, gap[:-1]])
    classes = np.r_[np.uint32(0), classes[keep]]
    return classes[:-2] << np.uint32(16) | classes[1:-1] << np.uint32(8) | classes[2:]


class LanguageModels:
    """Log probabilities of the trigrams that each language's texts hold, in arrays sorted by trigram.

    Their size follows the number of different trigrams per language, at most
    2^24, plus 65,536 letter pairs for each language.
    """

    def __init__(self, languages: list[str], of: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        """``counts[i]`` says how often language number ``of[i]`` has trigram ``keys[i]``; each pair comes once."""
        self.languages, width = languages, len(languages)
        ends, contexts = keys & 0xFFFF, keys >> 8

        def per_pair(codes: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(codes * width + of, values, width << 16).reshape(1 << 16, width) if width else np.zeros((1 << 16, 0))

        pairs = per_pair(ends)  # different letters before each pair
        by_letters = pairs.reshape(256, 256, width)
        letters, after, kinds = (by_letters > 0).sum(0), by_letters.sum(1), (by_letters > 0).sum(1)
        single = 0.99 * letters / np.maximum(letters.sum(0), 1) + 0.01 / 256
        held = np.where(after > 0, DISCOUNT * kinds / np.maximum(after, 1), 1.0)
        double = (np.maximum(by_letters - DISCOUNT, 0) / np.maximum(after, 1)[:, None] + held[:, None] * single).reshape(1 << 16, width)
        total, follow = per_pair(contexts, counts), per_pair(contexts)
        back = np.where(total > 0, DISCOUNT * follow / np.maximum(total, 1), 1.0)
        self.double, self.back = np.log(double).astype(np.float32), np.log(back).astype(np.float32)

        order = np.lexsort((of, keys))
        of, ends, contexts, counts = of[order], ends[order], contexts[order], counts[order]
        self.keys, first = np.unique(keys[order], return_index=True)
        self.first, self.of = np.r_[first, len(of)], of.astype(np.int32)
        shorter = back[contexts, of] * double[ends, of]
        #: What having seen the whole trigram adds to the estimate from its shorter parts.
        self.gain = np.log1p(np.maximum(counts - DISCOUNT, 0) / np.maximum(total[contexts, of], 1) / shorter).astype(np.float32)
        self.sharpness, self.typical, self.limit = 1.0, np.full(width, np.inf), np.inf

    def cross_entropies(self, keys: np.ndarray) -> np.ndarray:
        """Mean negative log probability per letter under each language."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(keys), _CHUNK):
            part, times = np.unique(keys[start : start + _CHUNK], return_counts=True)
            total += times @ (self.back[part >> 8] + self.double[part & 0xFFFF]).astype(np.float64)
            at = np.minimum(np.searchsorted(self.keys, part), len(self.keys) - 1)
            known = self.keys[at] == part
            at, times = at[known], times[known]
            n = self.first[at + 1] - self.first[at]
            entries = np.arange(n.sum()) + np.repeat(self.first[at] - np.cumsum(n) + n, n)
            total += np.bincount(self.of[entries], self.gain[entries] * np.repeat(times, n), len(total))
        return -total / len(keys)

    def calibrate(self, own: np.ndarray, lengths: np.ndarray, entropies: np.ndarray) -> None:
        """Fits the sharpness of scores to texts of known language (an index into ``languages``)."""
        losses = {s: -np.log(self._shares(entropies, lengths, s)[np.arange(len(own)), own] + 1e-9).mean() for s in 2.0 ** np.arange(-3, 5)}
        self.sharpness = min(losses, key=losses.get)

    @staticmethod
    def _shares(entropies: np.ndarray, lengths, sharpness: float) -> np.ndarray:
        weights = -sharpness * np.sqrt(np.asarray(lengths))[..., None] * entropies
        weights = np.exp(weights - weights.max(-1, keepdims=True))
        return weights / weights.sum(-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the text is rejected."""
        keys = trigrams(text)
        if not len(keys) or not self.languages:
            return UNKNOWN, 0.0, True
        entropies = self.cross_entropies(keys)
        best = int(entropies.argmin())
        score = float(self._shares(entropies, len(keys), self.sharpness)[best])
        return self.languages[best], score, bool((entropies[best] - self.typical[best]) * np.sqrt(len(keys)) > self.limit)


def train_language_models(labelled: DataFrame, calibration_docs: int = CALIBRATION_DOCS) -> LanguageModels:
    """Learns one model per value of ``lang`` from all rows with a text and a language.

    Reads ``text`` and ``lang``.  Without any such row the models know no
    language and reject everything.  Languages with more than ``MAX_ENTRIES``
    different trigrams together raise an error.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                by_language: dict[str, list[np.ndarray]] = {}
                for text, lang in zip(part.column(0), part.column(1).to_pylist()):
                    by_language.setdefault(lang, []).append(trigrams(text.as_py()))
                for lang, found in by_language.items():
                    keys, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n)], names=["lang", "key", "n"])

    grouped = map_batches(labelled, count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    checkpoint_root(labelled.sparkSession)
    counted = grouped.checkpoint()
    if (size := counted.count()) > MAX_ENTRIES:
        raise ValueError(f"the languages have {size} trigrams, more than the {MAX_ENTRIES} that fit a model held by every task")
    numbers = {row.lang: i for i, row in enumerate(counted.select("lang").distinct().orderBy("lang").collect())}
    languages = list(numbers)
    named = labelled.sparkSession.createDataFrame(list(numbers.items()), "lang string, of long")
    entries = counted.join(F.broadcast(named), "lang").select("of", "key", "n").toArrow()
    models = LanguageModels(languages, *(entries[c].to_numpy() for c in ("of", "key", "n")))
    if not languages:
        return models

    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lang, sampled in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if len(k := trigrams(text.as_py())):
                    h = shared.value.cross_entropies(k)
                    rows.append((lang, len(k), h[numbers[lang]], h.tolist() if sampled else None))
            columns = list(zip(*rows)) or [[], [], [], []]
            types = (pa.string(), pa.int64(), pa.float64(), pa.list_(pa.float64()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "n", "own", "h"])

    share = min(1.0, calibration_docs / max(1, labelled.count()))
    # By hash, so that the sample does not depend on how the table is split.
    chosen = labelled.withColumn("sampled", F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    measured = map_batches(chosen, measure, "lang string, n long, own double, h array<double>").checkpoint()
    typical = measured.groupBy("lang").agg(F.percentile_approx("own", 0.5, _RANKS).alias("typical")).checkpoint()
    for row in typical.collect():
        models.typical[numbers[row.lang]] = row.typical
    excess = (F.col("own") - F.col("typical")) * F.sqrt("n")
    highest = measured.join(F.broadcast(typical), "lang").agg(F.percentile_approx(excess, TYPICAL_SHARE, _RANKS)).first()[0]
    models.limit = TOLERANCE * max(1.0, highest)
    sample = measured.where("h is not null").select("lang", "n", "h").distinct().toPandas()
    if len(sample):
        models.calibrate(sample["lang"].map(numbers).to_numpy(), sample["n"].to_numpy(), np.array(sample["h"].tolist()))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``lang_rejected`` to documents; only ``text`` counts.

    A text that is null or has no letter gets ``und``, score 0, and is
    rejected.  Languages that predict a text equally well tie, and the first
    in code point order wins.  Columns named like those added are replaced.
    """
    added = ["lang_pred", "score", "lang_rejected"]
    docs = docs.drop(*added)
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(at)]
            columns = list(zip(*found)) or [[], [], []]
            new = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([*batch.columns, *new], names=[*batch.schema.names, *added])

    new_fields = [StructField(name, kind) for name, kind in zip(added, (StringType(), DoubleType(), BooleanType()))]
    return map_batches(docs, predict, StructType([*docs.schema, *new_fields]))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is in a language that the labelled ones among them teach."""
    return identify_languages(docs, train_language_models(docs)).where("not lang_rejected").select(*docs.columns)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    ``held_out`` marks the other third, on which accuracy can be measured.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = read_docs(spark, sf_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    models = train_language_models(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), models).drop("text")
