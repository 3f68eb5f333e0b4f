"""Names as people compare them: without case, accents and stray white space."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _accented() -> tuple[str, str]:
    """All characters that are one letter with marks, and those letters."""
    letters = {}
    for c in map(chr, range(0xC0, 0x2000)):
        plain = "".join(part for part in unicodedata.normalize("NFD", c) if not unicodedata.combining(part))
        if len(plain) == 1 and plain != c:
            letters[c] = plain
    return "".join(letters), "".join(letters.values())


def plain_name(name: Column | str) -> Column:
    """A name in lower case, without accents, with single spaces and none at its ends."""
    unmarked = F.regexp_replace(F.translate(F.lower(name), *_accented()), r"\p{M}+", "")
    return F.btrim(F.regexp_replace(unmarked, r"(?U)\s+", " "))
