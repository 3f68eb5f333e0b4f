"""Splitting delimited lines and converting their fields.

Feeds are written without any quoting, so a line is split on every
separator.  Conversions are lenient in the way the feeds need: a field that
does not hold the expected kind of value becomes null instead of failing the
job, which also works with ANSI mode on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, digits, blanks around it ("12.0" and "" fail).
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?\d+\s*$"

# A decimal number: digits with an optional fraction and exponent, blanks around it.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Empty or only white space (a lone carriage return counts as blank).
BLANK_PATTERN = r"^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Split a line on a literal separator, keeping empty trailing fields."""
    return F.split(_col(line), re.escape(sep), -1)


def field(fields: Column | str, index: int) -> Column:
    """Zero-based field of a split line; null when the line is too short."""
    return F.get(_col(fields), index)


def whole_number(text: Column | str) -> Column:
    """Parse a whole number (sign and surrounding blanks allowed) as bigint.

    Anything else, such as ``12.0``, ``None``, an empty field or a number
    beyond 64 bits, gives null.
    """
    text = _col(text)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))


def decimal_number(text: Column | str) -> Column:
    """Parse a decimal number (``4``, ``3.5``, ``3.50``, ``1e3``) as double."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"))


def is_blank(text: Column | str) -> Column:
    """True for an empty line or one holding only white space."""
    return _col(text).rlike(BLANK_PATTERN)
