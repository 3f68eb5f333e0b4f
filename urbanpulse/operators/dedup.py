"""De-duplication: first document per key, and copies of repeated readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order``.

    The kept row's values are taken even when they are null.  ``min_by``
    keeps a fixed-width buffer, so this is a partial/final hash aggregation.
    """
    aggs = [F.min_by(v, order).alias(v) for v in values]
    return df.groupBy(*keys).agg(*aggs, F.min(order).alias(order))


def count_copies(df: DataFrame, cols: Sequence[str], name: str = "n_copies") -> DataFrame:
    """Distinct rows over ``cols`` with how many times each occurs."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
