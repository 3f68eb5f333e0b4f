"""Text renderings of results: key/value lines and ``None`` for nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_value(c: Column | str) -> Column:
    """JSON text of one scalar column (``null`` for null).

    Each field is encoded on its own: encoding a mixed list at once would
    widen ``2`` to ``2.0``.
    """
    listed = F.to_json(F.array(_col(c)))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def _json_of(cols: Sequence[Column | str]) -> Column:
    if len(cols) == 1:
        return json_value(cols[0])
    return F.concat(F.lit("["), F.concat_ws(", ", *[json_value(c) for c in cols]), F.lit("]"))


def key_value_line(keys: Sequence[Column | str], values: Sequence[Column | str], sep: str = "\t") -> Column:
    """``key<sep>value`` with each side JSON: a scalar, or a list when several."""
    return F.concat(_json_of(keys), F.lit(sep), _json_of(values))


def text_or_none(c: Column | str) -> Column:
    """The value as text, or ``None`` when it is null."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))
