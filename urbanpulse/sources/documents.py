"""Document feeds: traffic readings and NO2 station documents.

Traffic documents carry ``hora`` as text; only times with ``Z`` or an
offset are kept, converted to the absolute instant so that ``08:00+02:00``
and ``06:00Z`` are the same reading.

Station documents hold ``lecturas`` as JSON text: normally an array of
hourly objects, sometimes a single object, ``[]`` or null.  The readings are
parsed as maps so that a missing key (reading dropped) stays distinguishable
from an explicit null (reading kept with a null value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions import absolute_instant, fractional_time, whole_number


# Stored layouts of the document feeds.
TRAFFIC_DOC_SCHEMA = "doc_id bigint, hora string, sensor string, intensidad bigint"
STATION_DOC_SCHEMA = "doc_id bigint, coleccion string, nombre string, lecturas string"
NO2_DOC_SCHEMA = "doc_id bigint, id_est string, fecha string, no2 bigint"


def scan_documents(
    spark: SparkSession, path: str, schema: str, fields: Sequence[str] | None = None, fmt: str = "json"
) -> DataFrame:
    """Scan a document collection exported as JSON Lines (or Parquet, ORC...).

    The schema is declared, never inferred; only ``fields`` are kept, which
    prunes the other columns at the scan.
    """
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select(*fields) if fields else df


def classify_traffic_documents(lines: DataFrame) -> DataFrame:
    """Typed traffic documents of JSON text in ``line``, one object per line.

    Returns the fields of the traffic document table, ``instant`` (null unless
    ``HORA`` is a valid time with ``Z`` or an offset), the raw ``line``,
    ``is_reading`` (the line is a JSON object) and ``is_blank``.
    """
    line = F.col("line")
    parsed = lines.select("line", F.from_json(F.when(line.rlike(r"^\s*\{"), line), "map<string,string>").alias("doc"))
    return parsed.select(
        whole_number(F.col("doc")["doc_id"]).alias("doc_id"),
        F.col("doc")["HORA"].alias("hora"),
        F.col("doc")["sensor"].alias("sensor"),
        whole_number(F.col("doc")["intensidad"]).alias("intensidad"),
        "line",
        F.col("doc").isNotNull().alias("is_reading"),
        line.rlike(r"^\s*$").alias("is_blank"),
    ).withColumn("instant", absolute_instant("hora"))


def traffic_doc_readings(docs: DataFrame) -> DataFrame:
    """``doc_id, sensor, instant, intensity`` of usable traffic documents."""
    return (
        docs.select("doc_id", "sensor", absolute_instant("hora").alias("instant"), F.col("intensidad").alias("intensity"))
        .filter(F.col("sensor").isNotNull() & F.col("instant").isNotNull())
    )


def readings_array(lecturas: Column | str) -> Column:
    """Parse ``lecturas`` into ``array<map<string,string>>``.

    A single object is wrapped in ``[ ]`` first, so it becomes one reading
    instead of being lost.  Elements are parsed one by one: one that is no
    object becomes a null map and leaves the others alone.
    """
    text = F.col(lecturas) if isinstance(lecturas, str) else lecturas
    wrapped = F.when(text.rlike(r"^\s*\{"), F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    return F.transform(F.from_json(wrapped, "array<string>"), lambda element: F.from_json(element, "map<string,string>"))


def station_doc_reading_maps(docs: DataFrame) -> DataFrame:
    """One row per reading element: ``doc_id, coleccion, nombre, reading``.

    Empty and null ``lecturas`` give no row.
    """
    return docs.select("doc_id", "coleccion", "nombre", F.explode(readings_array("lecturas")).alias("reading"))


def flatten_station_docs(docs: DataFrame) -> DataFrame:
    """Flat ``(nombre, fecha, no2)`` rows, as exported for the NO2 text reader.

    Documents without a name are dropped; a reading lacking
    ``FECHA_COMPLETA`` or ``NO2`` is dropped; an explicit null NO2 stays.
    ``fecha`` is the stored text unchanged.
    """
    r = F.col("reading")
    return (
        station_doc_reading_maps(docs)
        .filter(
            F.col("nombre").isNotNull()
            & F.map_contains_key(r, "FECHA_COMPLETA")
            & F.map_contains_key(r, "NO2")
        )
        .select("nombre", r["FECHA_COMPLETA"].alias("fecha"), whole_number(r["NO2"]).alias("no2"))
    )


def station_doc_readings(docs: DataFrame) -> DataFrame:
    """Usable station readings ``(station, time, no2)``: non-null NO2, valid time."""
    return (
        flatten_station_docs(docs)
        .select(F.col("nombre").alias("station"), fractional_time("fecha").alias("time"), "no2")
        .filter(F.col("time").isNotNull() & F.col("no2").isNotNull())
    )


# DuckDB SQL over ``traffic_docs``: usable documents with their UTC instant
# (as a naive UTC timestamp).
TRAFFIC_DOC_READINGS_SQL = r"""
SELECT doc_id, sensor, timezone('UTC', TRY_CAST(hora AS TIMESTAMPTZ)) AS instant, intensidad AS intensity
FROM traffic_docs
WHERE sensor IS NOT NULL
  AND regexp_full_match(hora, '\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)')
  AND TRY_CAST(hora AS TIMESTAMPTZ) IS NOT NULL
"""

# The first stored document per (sensor, instant), by smallest doc_id.
TRAFFIC_DOC_FIRSTS_SQL = r"""
SELECT sensor, instant, intensity, doc_id FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor, instant ORDER BY doc_id) AS rn
  FROM (""" + TRAFFIC_DOC_READINGS_SQL + r""")
) WHERE rn = 1
"""

# Station documents unnested: one row per reading element, with key flags.
STATION_DOC_ELEMENTS_SQL = r"""
SELECT doc_id, coleccion, nombre, e,
       json_type(e, '$.FECHA_COMPLETA') IS NOT NULL AND json_type(e, '$.NO2') IS NOT NULL AS has_keys,
       e->>'FECHA_COMPLETA' AS fecha,
       CASE WHEN regexp_full_match(e->>'NO2', '\s*[+-]?\d+\s*') THEN TRY_CAST(e->>'NO2' AS BIGINT) END AS no2,
       json_type(e, '$.NO2') = 'NULL' AS null_no2
FROM (
  SELECT doc_id, coleccion, nombre,
         unnest(from_json(w, '["JSON"]')) AS e
  FROM (
    SELECT doc_id, coleccion, nombre,
           CASE WHEN regexp_matches(lecturas, '^\s*\{') THEN '[' || lecturas || ']' ELSE lecturas END AS w
    FROM station_docs
  ) WHERE json_valid(w) AND json_type(w) = 'ARRAY'
)
"""

# Flat export rows: named documents, readings holding both keys.
STATION_DOC_FLAT_SQL = r"""
SELECT nombre, fecha, no2 FROM (""" + STATION_DOC_ELEMENTS_SQL + r""")
WHERE nombre IS NOT NULL AND has_keys
"""

# Usable station readings: non-null NO2 and a valid fractional time.
STATION_DOC_READINGS_SQL = r"""
SELECT nombre AS station, try_strptime(fecha, '%Y-%m-%dT%H:%M:%S.%f') AS time, no2
FROM (""" + STATION_DOC_FLAT_SQL + r""")
WHERE no2 IS NOT NULL
  AND regexp_full_match(fecha, '\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}')
  AND try_strptime(fecha, '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL
"""
