"""Data-quality counts for the traffic feed and the station documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.operators.validity import ERROR_CODE, SATURATED
from urbanpulse.sources.documents import readings_array


def validity_summary(readings: DataFrame) -> DataFrame:
    """Per sensor: readings, error codes, saturated and out-of-range values."""
    v = F.col("intensity")
    return readings.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(v == ERROR_CODE).alias("n_minus_one"),
        F.count_if(v == SATURATED).alias("n_5000"),
        F.count_if(v > SATURATED).alias("n_above_5000"),
        F.count_if((v < 0) & (v != ERROR_CODE)).alias("n_other_negative"),
        F.count_if((v != ERROR_CODE) & (v <= SATURATED)).alias("n_range_valid"),
    )


def file_audit(classified: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, readings and the span of reading times.

    A reading time far from the file's own interval exposes late rows.
    """
    reading_time = F.when(F.col("is_reading"), F.col("time"))
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_blank").alias("n_blank"),
        F.count_if("is_reading").alias("n_readings"),
        F.min(reading_time).alias("first_time"),
        F.max(reading_time).alias("last_time"),
    )


def station_docs_quality(docs: DataFrame) -> DataFrame:
    """Per collection: documents and readings the flattening keeps, drops or nulls.

    Readings are counted within each document's array, so every document is
    parsed once and the counts are summed in one aggregation.
    """

    def has(reading: Column, key: str) -> Column:
        return F.coalesce(F.map_contains_key(reading, key), F.lit(False))

    def number(condition) -> Column:
        return F.coalesce(F.size(F.filter("readings", condition)), F.lit(0))

    per_doc = docs.select("coleccion", "nombre", "lecturas", readings_array("lecturas").alias("readings")).select(
        "coleccion",
        F.col("nombre").isNull().alias("no_name"),
        (F.col("lecturas").isNull() | (F.col("readings").isNotNull() & (F.size("readings") == 0))).alias("empty"),
        number(lambda r: F.lit(True)).alias("n_readings"),
        number(lambda r: ~(has(r, "FECHA_COMPLETA") & has(r, "NO2"))).alias("n_missing_key"),
        number(lambda r: has(r, "NO2") & r["NO2"].isNull()).alias("n_null_no2"),
    )
    return per_doc.groupBy("coleccion").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if("empty").alias("n_empty"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_missing_key").alias("n_missing_key"),
        F.sum("n_null_no2").alias("n_null_no2"),
        F.count_if("no_name").alias("n_no_name"),
    )
