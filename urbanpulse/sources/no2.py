"""NO2 feeds -> typed readings ``(station, time, no2)``.

* Text export: ``station,time,value`` with a mandatory time fraction.
* Hourly text: ``value,D/M/YYYYHh,station``.
* Flat documents: ``id_est``, ``fecha`` (``YYYY-MM-DDTHH:MM:SS.fff``), ``no2``.

Lines are split on ``,`` with no quoting, so a quoted name holding a comma
splits into extra fields and its line is rejected, as the text readers do.
NO2 has no range rule: negative values count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions import (
    day_hour_time,
    field,
    fractional_time,
    is_blank,
    millisecond_time,
    split_fields,
    whole_number,
)

READING_COLUMNS = ["file_name", "line_no", "station", "time", "no2"]


def _finish(parsed: DataFrame, ok) -> DataFrame:
    return parsed.select(
        "file_name", "line_no", "line", "station", "time", "no2",
        F.coalesce(ok, F.lit(False)).alias("is_reading"),
        is_blank("line").alias("is_blank"),
    )


def classify_no2_lines(lines: DataFrame) -> DataFrame:
    """Text export lines with parsed fields and an ``is_reading`` flag."""
    parts = split_fields("line", ",")
    parsed = lines.select(
        "file_name", "line_no", "line",
        F.size(parts).alias("_n"),
        field(parts, 0).alias("station"),
        fractional_time(field(parts, 1)).alias("time"),
        whole_number(field(parts, 2)).alias("no2"),
    )
    ok = (F.col("_n") >= 3) & F.col("time").isNotNull() & F.col("no2").isNotNull()
    return _finish(parsed, ok)


def no2_line_readings(lines: DataFrame) -> DataFrame:
    """Reading lines of the text export: ``file_name, line_no, station, time, no2``."""
    return classify_no2_lines(lines).filter("is_reading").select(*READING_COLUMNS)


def classify_no2_hourly_lines(lines: DataFrame) -> DataFrame:
    """Hourly text lines with parsed fields and an ``is_reading`` flag."""
    parts = split_fields("line", ",")
    parsed = lines.select(
        "file_name", "line_no", "line",
        F.size(parts).alias("_n"),
        field(parts, 2).alias("station"),
        day_hour_time(field(parts, 1)).alias("time"),
        whole_number(field(parts, 0)).alias("no2"),
    )
    ok = (F.col("_n") >= 3) & F.col("time").isNotNull() & F.col("no2").isNotNull()
    return _finish(parsed, ok)


def no2_hourly_readings(lines: DataFrame) -> DataFrame:
    """Reading lines of the hourly text: ``file_name, line_no, station, time, no2``."""
    return classify_no2_hourly_lines(lines).filter("is_reading").select(*READING_COLUMNS)


def no2_doc_readings(docs: DataFrame) -> DataFrame:
    """Usable flat NO2 documents: ``doc_id, station, time, no2``.

    Documents with a null station or value, or a time not in the strict
    millisecond layout, are ignored.  Repeated readings each count.
    """
    return (
        docs.select("doc_id", F.col("id_est").alias("station"), millisecond_time("fecha").alias("time"), "no2")
        .filter(F.col("station").isNotNull() & F.col("no2").isNotNull() & F.col("time").isNotNull())
    )


# DuckDB SQL over the ``no2_lines`` view: readings of the NO2 text export.
NO2_LINE_READINGS_SQL = r"""
SELECT file_name, line_no, station, time, no2 FROM (
  SELECT file_name, line_no, f[1] AS station,
    CASE WHEN regexp_full_match(f[2], '\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}')
         THEN try_strptime(f[2], '%Y-%m-%dT%H:%M:%S.%f')
    END AS time,
    CASE WHEN regexp_full_match(f[3], '\s*[+-]?\d+\s*')
         THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS BIGINT)
    END AS no2,
    len(f) AS n_fields
  FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM no2_lines)
) WHERE n_fields >= 3 AND time IS NOT NULL AND no2 IS NOT NULL
"""

# DuckDB SQL over the ``no2_hourly_lines`` view: readings of the hourly text.
NO2_HOURLY_READINGS_SQL = r"""
SELECT file_name, line_no, station, time, no2 FROM (
  SELECT file_name, line_no, f[3] AS station,
    CASE WHEN regexp_full_match(f[2], '\d{1,2}/\d{1,2}/\d{4}H\d{1,2}')
         THEN try_strptime(f[2], '%d/%m/%YH%H')
    END AS time,
    CASE WHEN regexp_full_match(f[1], '\s*[+-]?\d+\s*')
         THEN TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT)
    END AS no2,
    len(f) AS n_fields
  FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM no2_hourly_lines)
) WHERE n_fields >= 3 AND time IS NOT NULL AND no2 IS NOT NULL
"""

# DuckDB SQL over the ``no2_docs`` view: usable flat documents.
NO2_DOC_READINGS_SQL = r"""
SELECT doc_id, id_est AS station, try_strptime(fecha, '%Y-%m-%dT%H:%M:%S.%f') AS time, no2
FROM no2_docs
WHERE id_est IS NOT NULL AND no2 IS NOT NULL
  AND regexp_full_match(fecha, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
  AND try_strptime(fecha, '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL
"""
