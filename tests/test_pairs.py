"""Series of values and the blocks in which they are compared."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from urbanpulse.operators.pairs import compare_pairs, series
from urbanpulse.plans.companions import companions
from urbanpulse.plans.peak_orders import peak_orders


def counted(table):
    """The table, and how many of its rows have been read."""
    n = table.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            n.add(batch.num_rows)
            yield batch

    return table.mapInArrow(count, table.schema), n


@pytest.mark.parametrize("block_rows", [3, 100])
def test_every_two_rows_meet_once(spark, block_rows):
    def compare(names, values, others, other_values):
        others = names if others is None else others
        return pa.table({"a": [a for a in names for _ in others], "b": [b for _ in names for b in others]})

    table = spark.range(20).select(F.format_string("%02d", "id").alias("name"), F.lit(1).alias("at"), F.col("id").alias("value"))
    schema = pa.schema({"a": pa.string(), "b": pa.string()})
    met = [tuple(r) for r in compare_pairs(series(table, "name", F.col("at"), "value"), compare, schema, block_rows).collect()]
    names = [f"{i:02}" for i in range(20)]
    assert len(set(met)) == len(met)
    assert {frozenset(pair) for pair in met} == {frozenset((a, b)) for a in names for b in names}


def test_companions_read_the_hourly_values_once(spark):
    table, n = counted(spark.range(300).selectExpr("cast(id % 10 as string) as sensor", "id div 10 as hour", "cast(id * id % 17 as double) as value"))
    assert companions(table, 1).count() == 10
    assert n.value == 300


def test_peak_orders_read_the_peaks_once(spark):
    table, n = counted(spark.range(300).selectExpr("cast(id % 10 as string) as sensor", "date_add(date'2023-05-01', cast(id div 10 as int)) as date", "cast(id % 2 as int) as hour"))
    assert peak_orders(table, 20).count() == 25
    assert n.value == 300
