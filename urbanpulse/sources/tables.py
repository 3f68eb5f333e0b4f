"""Locating the stored feed tables under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.sources.lines import read_line_table


def table_path(base_dir: str, name: str) -> str:
    """Location of a feed table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored line table of a text feed."""
    return read_line_table(spark, table_path(base_dir, name))


def read_docs(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored document table."""
    return spark.read.parquet(table_path(base_dir, name))
