"""Series of values, and comparing all their pairs in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from urbanpulse.session import materialize, run_folder
from urbanpulse.workers import map_batches, share_package

#: Smaller tables are cut into up to this many blocks of at least so many rows, to keep several tasks busy.
_SPREAD, _LEAST_ROWS = 8, 128


def series(df: DataFrame, name: str, at: Column, value: str) -> DataFrame:
    """One row per ``name``: the name, and its ``values`` at every ``at`` of the table in ascending order.

    ``df`` has one ``value`` per ``name`` and whole number ``at``.  Values are
    packed as 64-bit floats, NaN where there is none.  The table is read once.
    """
    spark = df.sparkSession
    known = F.collect_list(F.struct(at.cast("long").alias("at"), F.col(value).cast("double").alias("value"))).alias("known")
    lists = materialize(df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(known), run_folder(spark, "series"))
    # As many as a series has values.
    places = np.sort(lists.select(F.explode("known.at").alias("at")).distinct().toArrow()["at"].to_numpy())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch["known"]
            entries, rows = known.flatten(), np.repeat(np.arange(len(known)), known.value_lengths().to_numpy(zero_copy_only=False))
            values = np.full((len(known), len(places)), np.nan)
            values[rows, np.searchsorted(places, entries.field("at").to_numpy())] = entries.field("value").to_numpy(zero_copy_only=False)
            yield pa.record_batch([batch["name"], pa.array([row.tobytes() for row in values], pa.binary())], names=["name", "values"])

    return map_batches(lists, pack, "name string, values binary")


def compare_pairs(rows: DataFrame, compare: Callable[..., pa.Table], schema: pa.Schema, block_rows: int) -> DataFrame:
    """Compares every row of ``series`` with every other, block by block.

    ``compare`` gets the names and the values of two blocks, and for a block
    that meets itself None as the second.  It answers for both directions, as
    every two blocks meet in one task only.
    """
    share_package(rows.sparkSession)
    n = rows.count()
    blocks = max(-(-n // block_rows), min(_SPREAD, -(-n // _LEAST_ROWS)), 1)
    own = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")

    def dealt(first: Column, second: Column) -> DataFrame:
        # Named anew, as both sides come from the same rows.
        copies = rows.select(F.col("name").alias("of"), F.col("values").alias("series"), own.alias("own"))
        copies = copies.select("of", "series", "own", F.explode(F.sequence(first, second)).alias("other"))
        return copies.select("of", "series", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))

    def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        packed = b"".join(table["series"].to_pylist())
        return np.array(table["of"].to_pylist(), object), np.frombuffer(packed).reshape(table.num_rows, -1)

    def meet(key: tuple, first: pa.Table, second: pa.Table) -> pa.Table:
        if not (first.num_rows and second.num_rows):  # a block may be empty
            return schema.empty_table()
        same = key[0].as_py() == key[1].as_py()
        return compare(*unpacked(first), *((None, None) if same else unpacked(second)))

    sides = (dealt(F.col("own"), F.lit(blocks - 1)), dealt(F.lit(0), F.col("own")))
    left, right = (side.repartition(blocks * (blocks + 1) // 2, "first", "second").groupBy("first", "second") for side in sides)
    return left.cogroup(right).applyInArrow(meet, from_arrow_schema(schema))
