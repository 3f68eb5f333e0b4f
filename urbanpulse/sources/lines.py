"""Line sources: tables of ``(file_name, line_no, line)`` and folders of text files.

Every text feed is handled as lines with their file and 0-based position, so
the same parsers serve a Parquet line table, a folder of snapshot files read
in batch, and files streaming into a landing folder.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["file_name", "line_no", "line"]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored line table (Parquet with ``file_name``, ``line_no``, ``line``)."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def base_name(file_name: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", -1)


def excluding_files(lines: DataFrame, names: Iterable[str]) -> DataFrame:
    """Leave out the files whose base name is listed.

    Written as ``endswith``/equality tests on ``file_name`` so the predicate
    reaches the scan and row groups of excluded files can be skipped.
    """
    names = [n for n in names if n]
    if not names:
        return lines
    hit = None
    for n in names:
        cond = F.col("file_name").endswith("/" + n) | (F.col("file_name") == n)
        hit = cond if hit is None else hit | cond
    return lines.filter(~hit)


def without_first_line(lines: DataFrame) -> DataFrame:
    """Drop line 0 of every file, header or not."""
    return lines.filter(F.col("line_no") > 0)


def _decoded(path: Column) -> Column:
    """A path from the file metadata, which percent-encodes it; a plus sign stands for itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _below(path: Column, root: str) -> Column:
    """The path relative to ``root`` of a path from the file metadata."""
    above = root.rstrip("/").replace("file://", "").replace("file:", "") + "/"
    path = _decoded(path)
    return F.substr(path, F.instr(path, above) + F.lit(len(above)))


def scanned_lines(files: DataFrame, root: str) -> DataFrame:
    """``file_name``, ``block`` and ``line`` of a text scan.

    ``file_name`` is the path relative to ``root`` and ``block`` where the
    split of the file starts that a line was read with.
    """
    return files.select(
        _below(F.col("_metadata.file_path"), root).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def numbered_lines(scanned: DataFrame, name: Column | None = None) -> DataFrame:
    """``file_name``, 0-based ``line_no`` and ``line`` of scanned lines.

    Lines are counted within each split of a file, then moved by the number
    of lines in the splits before it, so a file of any size is read by many
    tasks.  Only one row per split goes to the lines, which stay where they
    were read; ``name`` gives files another name at the same time.
    """
    placed = scanned.select(F.col("file_name").alias("file"), "block", "line", F.monotonically_increasing_id().alias("row"))
    blocks = placed.groupBy("file", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    named = blocks.withColumn("file_name", F.col("file")).select("file", "block", shift.alias("shift"), (F.col("file_name") if name is None else name).alias("file_name"))
    return placed.join(F.broadcast(named), ["file", "block"]).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def hidden_files(spark: SparkSession, root: str) -> list[str]:
    """Files with content under ``root`` that Spark's readers pass over because of their name or folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    above, found = len(path.toUri().getPath().rstrip("/")), []
    while listed.hasNext():
        file = listed.next()
        name = file.getPath().toUri().getPath()[above:]
        if re.search(r"/[_.]", name) and file.getLen():
            found.append(name.lstrip("/"))
    return found


def read_text_folder(spark: SparkSession, root: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Numbered lines of every file under ``root``, subfolders included.

    Lines end with ``\\n``; a carriage return stays part of its line.  Files
    whose base name is in ``exclude`` are left out by their metadata and
    never opened.
    """
    files = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).load(root)
    names = [n for n in exclude if n]
    if names:
        files = files.filter(~_decoded(F.col("_metadata.file_name")).isin(names))
    lines = files.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    # A name is worked out once per split, not for every line.
    return numbered_lines(lines, _below(F.col("file_name"), root))
