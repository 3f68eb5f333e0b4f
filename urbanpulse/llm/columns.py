"""Keeping a caller's columns apart from those that an operator adds for itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, with all columns but ``text`` in the struct ``document``, where no name can clash."""
    return docs.select(*used, F.struct(*(c for c in docs.columns if c != "text")).alias("document"))


def given(columns: Sequence[str]) -> list[Column]:
    """The columns that ``set_aside`` put away, as they were, and the present ``text``."""
    return [F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in columns]
