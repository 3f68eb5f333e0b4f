"""Exact tokenizer output at the cost of one encoding per distinct word.

Texts repeat their words, while the ``tokenizers`` library pays for splitting
and normalising each one anew.  The encoders here cut a text where no token
can cross, ask the library's model for each distinct piece once per worker
process, and join the stored answers.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import regex

END_OF_DOCUMENT = 2

#: White space, after a space: there the next token depends on more than one character.
_RUNS = tuple(" " + c for c in map(chr, range(0x3001)) if c.isspace())
_ASCII_RUNS = tuple(run for run in _RUNS if run.isascii())
_PIECE = regex.compile(r"\s*\S+|\s+")
#: How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_CHARS = {b: 0x100 + i for i, b in enumerate(_HIDDEN)}
_SPACE = chr(_BYTE_CHARS[0x20])
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or, by default, in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """Cuts a text before white space that follows a word; no token crosses a cut."""
    runs = _ASCII_RUNS if text.isascii() else _RUNS
    if "\0" in text or any(run in text for run in runs) or text.endswith(" "):
        return _PIECE.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def byte_characters(word: str) -> str:
    """A word as a byte-level vocabulary writes it: one character for each UTF-8 byte."""
    return word.encode().decode("latin-1").translate(_BYTE_CHARS)


class Vocabulary:
    """A ``tokenizers`` file, with a short way for words of plain Latin letters.

    The short way splits with the file's own pattern and calls the file's own
    BPE model.  It covers Latin-1 text, where normalisation changes nothing
    but case and character classes are the same in every Unicode version.
    Anything else, added tokens included, goes through the library whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        config = json.loads(self.library.to_str())
        self.added = tuple(t["content"] for t in config["added_tokens"])
        self.shortest_added = min(map(len, self.added), default=0)
        split = config["pre_tokenizer"]
        normalizer = json.dumps(config["normalizer"])
        self.lower = "Lowercase" in normalizer
        self.pattern = None
        if split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and config["normalizer"] is None:
            self.pattern = regex.compile(_BYTE_LEVEL_SPLIT)
        elif split["type"] == "Sequence" and [s["type"] for s in split["pretokenizers"]] == ["Split", "ByteLevel"]:
            first = split["pretokenizers"][0]
            if first["behavior"] == "Removed" and first["invert"] and "Regex" in first["pattern"]:
                self.pattern = regex.compile(first["pattern"]["Regex"])

    def words(self, piece: str) -> list[str] | None:
        """The units that the model merges within; None if only the library can tell."""
        if self.pattern is None or not (piece.isascii() or max(piece) < "Ā"):
            return None
        if len(piece) >= self.shortest_added and any(token in piece for token in self.added):
            return None
        return self.pattern.findall(piece.lower() if self.lower else piece)

    def merged(self, word: str) -> list:
        """The model's tokens of one such unit."""
        if word.isascii() and word.isprintable():
            return self.model.tokenize(word.replace(" ", _SPACE))
        return self.model.tokenize(byte_characters(word))

    def ids(self, piece: str) -> list[int]:
        """Token ids of a piece, as the library gives them."""
        return self.library.encode(piece, add_special_tokens=False).ids


class Memo(dict):
    """Answers by piece, computed when first asked for and kept up to ``size``.

    The most frequent words come early, so those kept answer nearly all calls.
    """

    def __init__(self, answer, size: int = 200_000):
        super().__init__()
        self.answer, self.size = answer, size

    def __missing__(self, piece: str) -> bytes:
        found = self.answer(piece)
        if len(self) < self.size and len(piece) <= 64:
            self[piece] = found
        return found


@lru_cache(maxsize=2)
def encoder(path: str):
    """A function from text to its ids as little-endian unsigned 32-bit integers."""
    vocabulary = Vocabulary(path)

    def packed(ids) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(piece: str) -> bytes:
        words = vocabulary.words(piece)
        if words is None:
            return packed(vocabulary.ids(piece))
        if words == [piece]:
            return packed([token.id for token in vocabulary.merged(piece)])
        return b"".join(map(known.__getitem__, words))

    # Most pieces are single words, so pieces and the words within them share one store.
    known = Memo(encode, 600_000)
    return lambda text: b"".join(map(known.__getitem__, pieces(text))) if text else b""
