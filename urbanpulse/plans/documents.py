"""Jobs over the document feeds.

Traffic documents are de-duplicated to one reading per sensor and absolute
instant, the earliest stored document (smallest ``doc_id``) winning even
when its value is null; re-ingested copies, often in the other time
notation, never replace it.

Station documents hold a JSON list of hourly readings each; they are merged
across collections, unnested and flattened to ``(nombre, fecha, no2)`` rows
for export.  Flat NO2 documents are one reading each.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions import day_of_month, local_day_of_instant, text_or_none
from urbanpulse.functions.calendar import LOCAL_OFFSET_SECONDS, utc_date
from urbanpulse.operators.aggregates import grouped_mean, peak
from urbanpulse.operators.dedup import first_per_key
from urbanpulse.operators.quality import station_docs_quality
from urbanpulse.plans.common import offset_readings, output_folder, persist, traffic_documents
from urbanpulse.sources.documents import (
    STATION_DOC_SCHEMA,
    STATION_DOC_ELEMENTS_SQL,
    STATION_DOC_FLAT_SQL,
    STATION_DOC_READINGS_SQL,
    TRAFFIC_DOC_FIRSTS_SQL,
    classify_traffic_documents,
    flatten_station_docs,
    scan_documents,
    station_doc_readings,
)
from urbanpulse.sources.no2 import (
    NO2_DOC_READINGS_SQL,
    NO2_HOURLY_READINGS_SQL,
    NO2_LINE_READINGS_SQL,
    no2_doc_readings,
    no2_hourly_readings,
    no2_line_readings,
)
from urbanpulse.sources.tables import read_docs, read_lines, table_path
from urbanpulse.sources.traffic import TRAFFIC_READINGS_SQL
from urbanpulse.sources.writers import write_classified_lines, write_csv_with_header, write_ordered_lines, write_table, write_text_lines
from urbanpulse.streaming.first_wins import merge_batches, read_first_wins

_log = logging.getLogger(__name__)

# --------------------------------------------------------- traffic documents


def first_documents(docs: DataFrame) -> DataFrame:
    """``sensor, instant, intensity, doc_id``: the earliest document per key."""
    return first_per_key(docs, ["sensor", "instant"], "doc_id", ["intensity"]).select(
        "sensor", "instant", "intensity", "doc_id"
    )


def dedup_first_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reading per sensor and absolute instant: the earliest stored document."""
    return first_documents(traffic_documents(spark, base_dir))


DEDUP_FIRST_SQL = TRAFFIC_DOC_FIRSTS_SQL


def dedup_mean_truncated(firsts: DataFrame) -> DataFrame:
    """Integer mean of the kept non-null values per sensor; every value counts."""
    return grouped_mean(firsts, ["sensor"], "intensity", truncate=True)


def dedup_mean_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Per-sensor integer mean, also written as ``mean sensor`` lines ordered by sensor."""
    folder = output_folder(spark, "traffic_docs_dedup_mean", output)
    result = persist(dedup_mean_truncated(first_documents(traffic_documents(spark, base_dir))), folder)
    write_ordered_lines(result, f"{folder}/lines", ["sensor"], ["mean", "sensor"], sep=" ")
    return result


DEDUP_MEAN_SQL = f"""
SELECT sensor, CAST(trunc(avg(intensity)) AS BIGINT) AS mean FROM ({TRAFFIC_DOC_FIRSTS_SQL})
WHERE intensity IS NOT NULL GROUP BY sensor
"""


def mean_null_as_zero(firsts: DataFrame) -> DataFrame:
    """Mean per sensor over kept documents, a null value counting as zero."""
    return firsts.groupBy("sensor").agg(F.avg(F.coalesce("intensity", F.lit(0))).cast("double").alias("mean"))


def mean_null_as_zero_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per sensor over de-duplicated documents, a null reading counting as zero."""
    return mean_null_as_zero(first_documents(traffic_documents(spark, base_dir)))


MEAN_NULL_AS_ZERO_SQL = f"""
SELECT sensor, avg(coalesce(intensity, 0)) AS mean FROM ({TRAFFIC_DOC_FIRSTS_SQL}) GROUP BY sensor
"""


def reading_lists(firsts: DataFrame) -> DataFrame:
    """Each sensor's kept non-null values as one ascending list, repeats kept.

    Values are first counted per (sensor, value), which is partial-aggregated
    on every partition, so a hot sensor ships distinct values with counts,
    not every reading; the list is expanded from those counts at the end.
    """
    counted = (
        firsts.filter(F.col("intensity").isNotNull())
        .groupBy("sensor", "intensity")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    pairs = counted.groupBy("sensor").agg(F.sort_array(F.collect_list(F.struct("intensity", "_n"))).alias("_p"))
    expanded = F.flatten(F.transform("_p", lambda p: F.array_repeat(p["intensity"], p["_n"].cast("int"))))
    return pairs.select("sensor", expanded.alias("readings"))


def reading_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's de-duplicated non-null readings as one ascending list."""
    return reading_lists(first_documents(traffic_documents(spark, base_dir)))


READING_LISTS_SQL = f"""
SELECT sensor, list(intensity ORDER BY intensity) AS readings FROM ({TRAFFIC_DOC_FIRSTS_SQL})
WHERE intensity IS NOT NULL GROUP BY sensor
"""


def docs_sensor_daily_mean(firsts: DataFrame, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> DataFrame:
    """Mean of kept non-null values per (sensor, local day of the instant)."""
    keyed = firsts.withColumn("day", local_day_of_instant("instant", offset_seconds))
    return grouped_mean(keyed, ["sensor", "day"], "intensity")


def docs_sensor_daily_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per sensor and local (+02:00) day from de-duplicated documents."""
    return docs_sensor_daily_mean(first_documents(traffic_documents(spark, base_dir)))


DOCS_SENSOR_DAILY_MEAN_SQL = f"""
SELECT sensor, CAST(day(instant + INTERVAL 2 HOUR) AS INTEGER) AS day, avg(intensity) AS mean
FROM ({TRAFFIC_DOC_FIRSTS_SQL}) WHERE intensity IS NOT NULL GROUP BY 1, 2
"""


def sources_daily_reconcile(text_readings: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per (sensor, day) the text-feed mean beside the document mean.

    Both sides are reduced to one row per (sensor, day) before a full outer
    join on those keys; the side without the pair is null.
    """
    text = grouped_mean(text_readings.withColumn("day", day_of_month("time")), ["sensor", "day"], "intensity", name="text_mean")
    docs = docs_sensor_daily_mean(firsts).withColumnRenamed("mean", "doc_mean")
    return text.join(docs, ["sensor", "day"], "full_outer").select("sensor", "day", "text_mean", "doc_mean")


def sources_daily_reconcile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text-feed and document means side by side per sensor and day."""
    return sources_daily_reconcile(offset_readings(spark, base_dir), first_documents(traffic_documents(spark, base_dir)))


SOURCES_DAILY_RECONCILE_SQL = f"""
WITH t AS (SELECT sensor, CAST(day(time) AS INTEGER) AS day, avg(intensity) AS text_mean
           FROM ({TRAFFIC_READINGS_SQL}) GROUP BY 1, 2),
d AS (SELECT sensor, day, mean AS doc_mean FROM ({DOCS_SENSOR_DAILY_MEAN_SQL}))
SELECT sensor, day, text_mean, doc_mean FROM t FULL OUTER JOIN d USING (sensor, day)
"""


def ingest_traffic_documents(spark: SparkSession, export: str, output: str | None = None) -> DataFrame:
    """Loads traffic documents exported as JSON Lines into a typed table.

    No document is dropped.  The table ``output/traffic_docs.parquet`` also
    holds, as a partition of its own (``is_reading=false``), the non-blank
    lines that are no JSON object; having no sensor, they do not count in the
    jobs that read traffic documents from ``output``.
    """
    folder = output_folder(spark, "ingest_traffic_documents", output)
    lines = spark.read.option("lineSep", "\n").text(export).withColumnRenamed("value", "line")
    columns = ["doc_id", "hora", "sensor", "intensidad", "instant"]
    return write_classified_lines(classify_traffic_documents(lines), table_path(folder, "traffic_docs"), columns)


# --------------------------------------------------------- station documents


def union_collections(collections: Sequence[DataFrame]) -> DataFrame:
    """Merge separately stored collections, keeping duplicates.

    Collections may differ in their fields; a missing field is null.
    """
    merged = collections[0]
    for other in collections[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    return merged


def merge_collections_job(
    spark: SparkSession, root: str, collections: Sequence[str] | None = None, output: str | None = None
) -> DataFrame:
    """Merges station collections that are stored apart, as JSON Lines in ``root/coleccion=<name>``.

    Takes all collections or only the named ones, whose folders alone are
    read.  A field that a collection lacks is null; every document stays.
    Replaces ``output/station_docs.parquet``, so the station document jobs can
    run on ``output``, and logs the number of documents.
    """
    folder = output_folder(spark, "station_collections_merge", output)
    docs = scan_documents(spark, root, STATION_DOC_SCHEMA, ["coleccion", "doc_id", "nombre", "lecturas"])
    if collections is not None:
        docs = docs.filter(F.col("coleccion").isin(list(collections)))
    merged = persist(docs, folder, "station_docs.parquet")
    _log.info("merged station documents: %d", merged.count())
    return merged


def station_docs_count(docs: DataFrame) -> DataFrame:
    """Exact number of merged documents (repeats, empty and unnamed included)."""
    return docs.agg(F.count(F.lit(1)).alias("n"))


def station_docs_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of station documents across all collections."""
    return station_docs_count(read_docs(spark, base_dir, "station_docs"))


STATION_DOCS_COUNT_SQL = "SELECT count(*) AS n FROM station_docs"


def flatten_export_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Merge the collections, unnest their readings and export flat rows as CSV.

    Steps: the merged collections are saved as one table (replacing any
    earlier one) and counted; readings are flattened to
    ``(nombre, fecha, no2)``; the CSV has header ``nombre,fecha,NO2``, no index
    column and empty fields for nulls, so the NO2 text reader can read it
    back.  Returns the flat rows.
    """
    folder = output_folder(spark, "station_docs_export", output)
    write_table(read_docs(spark, base_dir, "station_docs"), f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    write_table(station_docs_count(merged), f"{folder}/merged_count")
    _log.info("merged station documents: %d", spark.read.parquet(f"{folder}/merged_count").first().n)
    flat = persist(flatten_station_docs(merged), folder, "flat")
    write_csv_with_header(flat, f"{folder}/csv", ["nombre", "fecha", "NO2"])
    return flat


FLATTEN_EXPORT_SQL = STATION_DOC_FLAT_SQL


def station_docs_peak_day(docs: DataFrame) -> DataFrame:
    """Most polluted day per station name from the documents; ties to the largest day."""
    readings = station_doc_readings(docs).withColumn("day", day_of_month("time"))
    daily = grouped_mean(readings, ["station", "day"], "no2")
    return peak(daily, ["station"], "mean", "day", ties="largest")


def station_docs_peak_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most polluted day per station name, from the station documents."""
    return station_docs_peak_day(read_docs(spark, base_dir, "station_docs"))


STATION_DOCS_PEAK_DAY_SQL = f"""
SELECT station, mean, day FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY mean DESC, day DESC) AS rn FROM (
    SELECT station, CAST(day(time) AS INTEGER) AS day, avg(no2) AS mean FROM ({STATION_DOC_READINGS_SQL}) GROUP BY 1, 2)
) WHERE rn = 1
"""


def station_docs_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collection, documents and readings the flattening keeps, drops or nulls."""
    return station_docs_quality(read_docs(spark, base_dir, "station_docs"))


STATION_DOCS_QUALITY_SQL = f"""
WITH d AS (
  SELECT coleccion, count(*) AS n_docs,
    count(*) FILTER (WHERE lecturas IS NULL OR (json_valid(w) AND json_type(w) = 'ARRAY' AND json_array_length(w) = 0)) AS n_empty,
    count(*) FILTER (WHERE nombre IS NULL) AS n_no_name
  FROM (SELECT *, CASE WHEN regexp_matches(lecturas, '^\\s*\\{{') THEN '[' || lecturas || ']' ELSE lecturas END AS w FROM station_docs)
  GROUP BY coleccion),
e AS (
  SELECT coleccion, count(*) AS n_readings,
    count(*) FILTER (WHERE NOT has_keys) AS n_missing_key,
    count(*) FILTER (WHERE null_no2) AS n_null_no2
  FROM ({STATION_DOC_ELEMENTS_SQL}) GROUP BY coleccion)
SELECT coleccion, n_docs, n_empty, coalesce(n_readings, 0) AS n_readings,
  coalesce(n_missing_key, 0) AS n_missing_key, coalesce(n_null_no2, 0) AS n_null_no2, n_no_name
FROM d LEFT JOIN e USING (coleccion)
"""


# ------------------------------------------------------------ flat NO2 docs


def no2_docs_export_lines(docs: DataFrame) -> DataFrame:
    """One ``id_est,fecha,no2`` line per document, nulls written ``None``."""
    parts = [text_or_none("id_est"), text_or_none("fecha"), text_or_none("no2")]
    return docs.select(F.concat_ws(",", *parts).alias("line"))


def no2_docs_export_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Headerless CSV-style export of the flat NO2 documents (replaces earlier output)."""
    folder = output_folder(spark, "no2_docs_export", output)
    lines = no2_docs_export_lines(read_docs(spark, base_dir, "no2_docs"))
    write_text_lines(lines, f"{folder}/export")
    return spark.read.text(f"{folder}/export", lineSep="\n").withColumnRenamed("value", "line")


NO2_DOCS_EXPORT_SQL = """
SELECT coalesce(id_est, 'None') || ',' || coalesce(fecha, 'None') || ',' || coalesce(CAST(no2 AS VARCHAR), 'None') AS line
FROM no2_docs
"""


def no2_docs_station_daily_mean(readings: DataFrame) -> DataFrame:
    """Mean and count per (station code, day of month); every document counts."""
    return grouped_mean(readings.withColumn("day", day_of_month("time")), ["station", "day"], "no2", count_name="n")


def no2_docs_station_daily_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean NO2 and count per station code and day, from the flat documents."""
    return no2_docs_station_daily_mean(no2_doc_readings(read_docs(spark, base_dir, "no2_docs")))


NO2_DOCS_STATION_DAILY_MEAN_SQL = f"""
SELECT station, CAST(day(time) AS INTEGER) AS day, avg(no2) AS mean, count(*) AS n FROM ({NO2_DOC_READINGS_SQL}) GROUP BY 1, 2
"""


# ------------------------------------------------------------ unified NO2


def unified_no2_readings(station_docs: DataFrame, no2_docs: DataFrame, no2_lines: DataFrame, hourly_lines: DataFrame) -> DataFrame:
    """All four NO2 sources as one ``source, station, time, no2`` table, repeats kept."""
    cols = ["station", "time", "no2"]
    parts = [
        station_doc_readings(station_docs).select(F.lit("station_docs").alias("source"), *cols),
        no2_doc_readings(no2_docs).select(F.lit("no2_docs").alias("source"), *cols),
        no2_line_readings(no2_lines).select(F.lit("no2_lines").alias("source"), *cols),
        no2_hourly_readings(hourly_lines).select(F.lit("no2_hourly_lines").alias("source"), *cols),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unified_no2_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the combined NO2 readings table and return it."""
    folder = output_folder(spark, "no2_unified", output)
    table = unified_no2_readings(
        read_docs(spark, base_dir, "station_docs"),
        read_docs(spark, base_dir, "no2_docs"),
        read_lines(spark, base_dir, "no2_lines"),
        read_lines(spark, base_dir, "no2_hourly_lines"),
    )
    write_table(table, f"{folder}/readings")
    return spark.read.parquet(f"{folder}/readings")


UNIFIED_NO2_SQL = f"""
SELECT 'station_docs' AS source, station, time, no2 FROM ({STATION_DOC_READINGS_SQL})
UNION ALL SELECT 'no2_docs', station, time, no2 FROM ({NO2_DOC_READINGS_SQL})
UNION ALL SELECT 'no2_lines', station, time, no2 FROM ({NO2_LINE_READINGS_SQL})
UNION ALL SELECT 'no2_hourly_lines', station, time, no2 FROM ({NO2_HOURLY_READINGS_SQL})
"""



# ------------------------------------------------------- first-wins upsert


#: Documents merged at a time.
BATCH_ROWS = 50_000_000


def doc_id_batches(docs: DataFrame, batch_rows: int = BATCH_ROWS) -> list[tuple[int, Callable[[], DataFrame]]]:
    """Split a document backlog into consecutive ``doc_id`` ranges of about ``batch_rows`` documents."""
    n = -(-docs.count() // batch_rows)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)])).first()[0] if n > 1 else []

    def make(low: int | None, high: int | None) -> Callable[[], DataFrame]:
        above = F.lit(True) if low is None else F.col("doc_id") > low
        return lambda: docs.filter(above if high is None else above & (F.col("doc_id") <= high))

    edges = [None, *sorted(set(cuts)), None]
    return [(i, make(*pair)) for i, pair in enumerate(zip(edges, edges[1:]))] if n else []


def upsert_documents_job(
    spark: SparkSession, base_dir: str, batch_rows: int = BATCH_ROWS, output: str | None = None
) -> DataFrame:
    """Merge traffic documents into a stored current-readings table, batch by batch.

    Batches are consecutive ``doc_id`` ranges merged in order; each keeps the
    first document per (sensor, instant) that no earlier batch stored.  A
    rerun skips committed batches, and re-applying one leaves the table as
    it was.  Returns the stored table.
    """
    folder = output_folder(spark, "traffic_docs_upsert", output)
    docs = traffic_documents(spark, base_dir)
    merge_batches(
        spark, doc_id_batches(docs, batch_rows), f"{folder}/current", ["sensor", "instant"], "doc_id", ["intensity"], ("date", utc_date("instant"))
    )
    stored = read_first_wins(spark, f"{folder}/current", ["sensor", "instant"], "doc_id", ["intensity"])
    return first_documents(docs).limit(0) if stored is None else stored


UPSERT_DOCUMENTS_SQL = TRAFFIC_DOC_FIRSTS_SQL
