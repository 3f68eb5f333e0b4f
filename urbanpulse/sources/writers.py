"""Sinks: key/value text lines, CSV exports, tables, and published datasets.

Every writer takes its target as a URI, so the same call writes to a local
folder, HDFS or an object store, whichever connector the session carries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions import key_value_line

#: Keeps text in CSV files as stored; Spark trims it otherwise.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` (Parquet); re-running gives the same table."""
    df.write.mode("overwrite").parquet(path)


def kept_lines(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` and ``is_reading`` of all but blank lines; rejected ones keep their raw ``line``."""
    raw = F.when(~F.col("is_reading"), F.col("line")).alias("line")
    return classified.filter(F.col("is_reading") | ~F.col("is_blank")).select(*columns, raw, "is_reading")


def write_classified_lines(classified: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Stores readings and rejected lines in one pass; returns the readings read back.

    They are two partitions of one table: ``path/is_reading=true`` holds
    ``columns``, ``path/is_reading=false`` is the quarantine and also keeps
    the raw ``line``.  Blank lines are left out.  Replaces earlier output.
    """
    rows = kept_lines(classified, columns)
    rows.write.mode("overwrite").partitionBy("is_reading").parquet(path)
    stored = classified.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.filter("is_reading").select(*columns)


def write_key_value_lines(df: DataFrame, path: str, keys: Sequence[str], values: Sequence[str], sep: str = "\t") -> None:
    """One text line per row: JSON of the key, ``sep``, JSON of the value."""
    df.select(key_value_line(keys, values, sep).alias("value")).write.mode("overwrite").text(path)


def write_ordered_lines(df: DataFrame, path: str, order: Sequence[str], parts: Sequence[str], sep: str = " ") -> None:
    """Plain text lines of ``parts`` joined by ``sep``, in global ``order``.

    The sort range-partitions the rows, so part files follow each other in
    order and no single task holds the whole output.
    """
    df.orderBy(*order).select(F.concat_ws(sep, *[F.col(p).cast("string") for p in parts]).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def write_text_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """A single string column as headerless text, replacing earlier output."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_csv_with_header(df: DataFrame, path: str, header_names: Sequence[str] | None = None) -> None:
    """CSV with a header row, no index column, nulls as empty fields.

    Values are written as stored: Spark's default trimming of leading and
    trailing white space on write is turned off.
    """
    out = df
    if header_names:
        out = df.toDF(*header_names)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .options(**EXACT_TEXT)
        .csv(path)
    )


def file_manifest(df_written: DataFrame, path: str) -> DataFrame:
    """Rows per file under ``path``: ``file_path, n_rows``, from the file metadata.

    ``df_written`` reads the same files.  Those without rows count too: they
    are found by listing, which opens none of them.
    """
    file_path = F.col("_metadata.file_path").alias("file_path")
    counts = df_written.groupBy(file_path).agg(F.count(F.lit(1)).alias("n_rows"))
    files = df_written.sparkSession.read.format("binaryFile").load(path).select(file_path)
    return files.join(counts, "file_path", "left").select("file_path", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
