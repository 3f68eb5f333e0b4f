"""Exact token counts at every prefix of a text, for budgets and truncation.

Whether a text fits a context window, or how much of it does, usually means
encoding it again.  Here one pass stores the token count of every prefix, by
dynamic programming over the tokens that can end there: a byte-pair encoding
is the one sequence in which every two neighbours encode to themselves, so the
last token of a prefix follows from the last tokens of shorter prefixes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.tokens import Memo, Vocabulary, byte_characters, pieces, tokenizer_path
from urbanpulse.sources.tables import read_docs
from urbanpulse.workers import map_batches

TOKEN_LIMIT = 1024
COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, chars_within long, prefix_steps binary"


_HEAD = 6
_RUN = regex.compile(r"\s\s+")


def _as_steps(counts: list[int]) -> bytes:
    return struct.pack(f"<{len(counts)}h", *map(sub, counts, [0, *counts]))


class PrefixCounts:
    """Token counts of all prefixes under a byte-level BPE vocabulary.

    The vocabulary must have no word-end marks and no normaliser, as byte-level
    files have: otherwise a prefix would not be spelled like the text it starts.
    """

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        model, self.library = self.vocabulary.model, self.vocabulary.library
        if model.end_of_word_suffix or model.continuing_subword_prefix or self.library.normalizer:
            raise ValueError(f"{path} is no plain byte-level vocabulary")
        tokens = self.library.get_vocab(with_added_tokens=False)
        self.starts = {t for t in tokens if self._encodes_to(t, [t])}
        self.reach: dict[str, int] = {}  # length of the longest token with these last three characters
        for t in self.starts:
            if len(t) > 2:
                self.reach[t[-3:]] = max(len(t), self.reach.get(t[-3:], 0))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.heads: dict[str, tuple[list[str], list[int]]] = {}
        self.by_word = Memo(self._word)
        self.by_piece = Memo(self._piece)

    def _encodes_to(self, text: str, tokens: list[str]) -> bool:
        return [t.value for t in self.vocabulary.model.tokenize(text)] == tokens

    def _neighbours(self, left: str, right: str) -> bool:
        found = self._encodes_to(left + right, [left, right])
        if len(self.pairs) < 1_000_000:
            self.pairs[left, right] = found
        return found

    def byte_counts(self, word: str) -> list[int]:
        """Token counts of every prefix of a word given in byte characters, from the empty one on.

        Words that begin alike go on from the stored state of their first characters.
        """
        head = word[:_HEAD]
        state = self.heads.get(head)
        if state is None:
            state = self._extend(head, [""], [0])
            if len(self.heads) < 200_000:
                self.heads[head] = state
        return self._extend(word, *map(list, state))[1] if len(word) > _HEAD else state[1]

    def _extend(self, word: str, last: list[str], counts: list[int]) -> tuple[list[str], list[int]]:
        """Adds the last token and the count of each longer prefix, up to the whole word."""
        starts, pairs, reach = self.starts, self.pairs, self.reach
        for end in range(len(last), len(word) + 1):
            for start in range(max(0, end - reach.get(word[max(0, end - 3) : end], 2)), end):
                token = word[start:end]
                if token in starts:
                    fits = pairs.get((last[start], token)) if start else True
                    if fits or fits is None and self._neighbours(last[start], token):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
        return last, counts

    def _word(self, word: str) -> bytes:
        """Steps of one word."""
        if word in ("'re", "'ve", "'ll"):  # one unit only when complete
            return _as_steps([1, 2, 1])
        if word.isascii():
            return _as_steps(self.byte_counts(byte_characters(word))[1:])
        counts = self.byte_counts(byte_characters(word))
        return _as_steps([counts[i] for i in accumulate(len(c.encode()) for c in word)])

    def _plain(self, text: str) -> bytes:
        """Steps of a text without added tokens."""
        words = self.vocabulary.words(text)
        if words is None:
            words = [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        steps = b"".join(map(self.by_word.__getitem__, words))
        runs = [m.span() for m in _RUN.finditer(text)] if _RUN.search(text) else ()
        if runs:  # a prefix that ends in white space has its last run as one word
            counts = counts_at_prefixes(steps)
            for start, end in runs:
                counts[start : end + 1] = counts[start] + counts_at_prefixes(self._word(text[start:end]))
            steps = _as_steps(counts[1:].tolist())
        return steps

    def _piece(self, piece: str) -> bytes:
        if not any(token in piece for token in self.vocabulary.added):
            return self._plain(piece)
        counts, before, rest = [], 0, piece
        while found := [(rest.find(t), t) for t in self.vocabulary.added if t in rest]:
            at, token = min(found)
            own = counts_at_prefixes(self._plain(rest[: at + len(token)])).tolist()
            counts += [before + n for n in own[1:-1]]
            before += own[at] + 1
            counts.append(before)
            rest = rest[at + len(token) :]
        counts += [before + n for n in counts_at_prefixes(self._plain(rest)).tolist()[1:]] if rest else []
        return _as_steps(counts)

    def steps(self, text: str | None) -> bytes:
        """How the count changes with each character, as little-endian signed 16-bit integers."""
        return b"".join(map(self.by_piece.__getitem__, pieces(text))) if text else b""


def counts_at_prefixes(steps: bytes) -> np.ndarray:
    """Token counts of the prefixes of 0, 1, 2 ... characters, from stored steps."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, "<i2"), dtype=np.int64)])


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounts:
    return PrefixCounts(path)


def prefix_token_counts(docs: DataFrame, tokenizer: str, budget: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts of every document and of all its prefixes.

    Reads ``doc_id`` and ``text``; a null text counts as empty, with no tokens.
    Returns one row per input row: ``chars_within`` is the length of the
    longest prefix of at most ``budget`` tokens, and ``prefix_steps`` answers
    any other budget through :func:`counts_at_prefixes`.  Strings that spell an
    added token count as that token, as in the library.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = part.column(1).to_pylist()
                steps = [counter.steps(text) for text in texts]
                counts = [np.cumsum(np.frombuffer(s, "<i2"), dtype=np.int32) for s in steps]
                within = [len(c) if not len(c) or c.max() <= budget else len(c) - int(np.argmax(c[::-1] <= budget)) for c in counts]
                within = [0 if len(c) and c.min() > budget else n for c, n in zip(counts, within)]
                columns = [
                    part.column(0),
                    pa.array([len(text.encode()) if text else 0 for text in texts], pa.int64()),
                    pa.array([int(c[-1]) if len(c) else 0 for c in counts], pa.int64()),
                    pa.array(within, pa.int64()),
                    pa.array(steps, pa.binary()),
                ]
                yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_tokens", "chars_within", "prefix_steps"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), count, COUNT_SCHEMA)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context limit."""
    counts = prefix_token_counts(read_docs(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "chars_within")
