"""Weather observation lines -> ``(temperature, pressure, wind_max)``.

Tab-separated, at least ten fields: ``[3]`` temperature (whole number),
``[5]`` pressure (whole number), ``[9]`` maximum wind speed (decimal).  A
line failing any of the three is dropped whole, so a decimal temperature
also drops its pressure and wind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions import decimal_number, field, is_blank, split_fields, whole_number

ROW_COLUMNS = ["file_name", "line_no", "temperature", "pressure", "wind_max"]

# An observation date: 2023-05-01.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def classify_weather_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and an ``is_reading`` flag."""
    parts = split_fields("line", "\t")
    parsed = lines.select(
        "file_name", "line_no", "line",
        F.size(parts).alias("_n"),
        whole_number(field(parts, 3)).alias("temperature"),
        whole_number(field(parts, 5)).alias("pressure"),
        decimal_number(field(parts, 9)).alias("wind_max"),
        field(parts, 0).alias("station"),
        F.when(field(parts, 1).rlike(DATE_PATTERN), field(parts, 1).try_cast("date")).alias("date"),
    )
    ok = (
        (F.col("_n") >= 10)
        & F.col("temperature").isNotNull()
        & F.col("pressure").isNotNull()
        & F.col("wind_max").isNotNull()
    )
    return parsed.select(
        "file_name", "line_no", "line", "temperature", "pressure", "wind_max", "station", "date",
        F.coalesce(ok, F.lit(False)).alias("is_reading"),
        is_blank("line").alias("is_blank"),
    )


def weather_rows(lines: DataFrame) -> DataFrame:
    """Kept rows only: ``file_name, line_no, temperature, pressure, wind_max``."""
    return classify_weather_lines(lines).filter("is_reading").select(*ROW_COLUMNS)


def weather_observations(lines: DataFrame) -> DataFrame:
    """Kept rows with their station ``[0]`` and date ``[1]`` (null if not a date)."""
    return classify_weather_lines(lines).filter("is_reading").select("station", "date", "temperature", "pressure", "wind_max")


def timed_weather_rows(lines: DataFrame) -> DataFrame:
    """Kept rows that also have a valid date ``[1]`` and time ``[2]``: ``time, temperature, pressure, wind_max``."""
    parts = split_fields("line", "\t")
    text = F.concat_ws(" ", field(parts, 1), field(parts, 2))
    time = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"), text.try_cast("timestamp_ntz"))
    rows = classify_weather_lines(lines).filter("is_reading").withColumn("time", time)
    return rows.filter("time is not null").select("time", "temperature", "pressure", "wind_max")


# DuckDB SQL over the ``weather_lines`` view: lines whose three measures parse.
_WEATHER_LINES_SQL = r"""
FROM (
  SELECT file_name, line_no, f[2] || ' ' || f[3] AS time_text,
    CASE WHEN regexp_full_match(f[4], '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS BIGINT) END AS temperature,
    CASE WHEN regexp_full_match(f[6], '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS BIGINT) END AS pressure,
    CASE WHEN regexp_full_match(f[10], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_max,
    len(f) AS n_fields
  FROM (SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM weather_lines)
) WHERE n_fields >= 10 AND temperature IS NOT NULL AND pressure IS NOT NULL AND wind_max IS NOT NULL
"""

# (Station and date are fields [0] and [1] of the same lines.)
WEATHER_ROWS_SQL = f"SELECT file_name, line_no, temperature, pressure, wind_max {_WEATHER_LINES_SQL}"

# Those with a valid date and time.
TIMED_WEATHER_ROWS_SQL = f"""
SELECT * FROM (
  SELECT CASE WHEN regexp_full_match(time_text, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}') THEN try_strptime(time_text, '%Y-%m-%d %H:%M') END AS time,
    temperature, pressure, wind_max {_WEATHER_LINES_SQL}
) WHERE time IS NOT NULL
"""
