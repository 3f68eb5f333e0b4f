"""Ordered previews of results, and numbers for ordered values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.session import checkpoint_root


def first_rows(df: DataFrame, order: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``, e.g. the first 30 days of a daily series.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its
    own ``n`` best rows, so nothing else is sorted or moved.
    """
    return df.orderBy(*order).limit(n)


def numbered(df: DataFrame, column: str, name: str = "number") -> DataFrame:
    """The distinct values of ``column``, numbered from 0 in their order.

    The values are sorted in ranges; only the number of values per range meets
    in one task.
    """
    checkpoint_root(df.sparkSession)
    placed = df.select(column).distinct().orderBy(column).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    part, within = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return placed.withColumn("part", part).join(F.broadcast(parts), "part").select(column, (within + F.col("before")).alias(name))
