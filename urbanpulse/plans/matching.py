"""Linking feeds that spell their stations differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.functions.names import plain_name
from urbanpulse.sources.tables import read_docs, read_lines

#: Share of the longer name's letters that may differ.
NAME_DIFFERENCE = 0.3


def _rare_groups(names: DataFrame, frequency: DataFrame, difference: float) -> DataFrame:
    """The letter groups of each name that a similar name must share one of.

    A name of n letters has n + 1 pairs of neighbouring letters, its ends
    included.  One edit changes at most two pairs, so names within k edits
    share one of any 2k + 1 pairs of either.  The rarest are taken, as they
    bring the fewest other names.
    """
    edits = F.floor(difference * F.length("name") / (1 - difference) + 1e-9)
    rank = F.row_number().over(Window.partitionBy("name").orderBy("n_names", "pair"))
    return letter_groups(names).join(frequency, "pair").withColumn("rank", rank).where(F.col("rank") <= 2 * edits + 1).select("name", "pair")


def letter_groups(names: DataFrame) -> DataFrame:
    """``name`` and ``pair``: its pairs of neighbouring letters; a pair's second occurrence is another pair."""
    ends = F.concat(F.lit("\0"), "name", F.lit("\0"))
    found = names.select("name", F.posexplode(F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda i: F.substring(ends, i, F.lit(2)))).alias("at", "text"))
    occurrence = F.row_number().over(Window.partitionBy("name", "text").orderBy("at"))
    return found.select("name", F.concat("text", occurrence.cast("string")).alias("pair"))


def similar_names(left: DataFrame, right: DataFrame, difference: float = NAME_DIFFERENCE) -> DataFrame:
    """Pairs of similarly written names: ``left_name``, ``right_name`` and ``score``.

    Both inputs have one column of names.  Names are compared by
    ``plain_name``; blank and null ones have no partner.  A pair is listed if
    at most ``difference`` (below a half) of the longer name's letters have to
    be inserted, deleted or replaced; the score is 1 less that share.  Every
    such pair is found, and only names that share a rare letter group are
    compared.
    """
    if not 0 <= difference < 0.5:
        raise ValueError("names may differ in less than half of their letters")
    sides = [df.toDF("exact").distinct().withColumn("name", plain_name("exact")).where("name <> ''") for df in (left, right)]
    names = [side.select("name").distinct() for side in sides]
    frequency = letter_groups(names[0].union(names[1]).distinct()).groupBy("pair").agg(F.count("*").alias("n_names"))
    groups = [_rare_groups(own, frequency, difference) for own in names]
    candidates = groups[0].toDF("a", "pair").join(groups[1].toDF("b", "pair"), "pair").select("a", "b").distinct()
    longer = F.greatest(F.length("a"), F.length("b"))
    matches = candidates.withColumn("distance", F.levenshtein("a", "b")).where(F.col("distance") <= difference * longer + 1e-9)
    matches = matches.withColumn("score", 1 - F.col("distance") / longer)
    return matches.join(sides[0].toDF("left_name", "a"), "a").join(sides[1].toDF("right_name", "b"), "b").select("left_name", "right_name", "score")


#: A line of the text export: what stands before the first comma that a date follows.
NAMED_LINE = r"(?s)^(.*?),\d{4}-\d{2}-\d{2}.*$"


def text_export_names(lines: DataFrame) -> DataFrame:
    """Station names of NO2 text lines as a ``name`` column, without enclosing quotes; names may hold commas."""
    name = F.when(F.col("line").rlike(NAMED_LINE), F.regexp_replace("line", NAMED_LINE, "$1"))
    return lines.select(F.regexp_replace(name, r'(?s)^"(.*)"$', "$1").alias("name")).where("name is not null").distinct()


def station_name_matches_job(spark: SparkSession, base_dir: str, difference: float = NAME_DIFFERENCE) -> DataFrame:
    """Station names of the documents beside similar names of the NO2 text export."""
    documents = read_docs(spark, base_dir, "station_docs").where("nombre is not null").select("nombre").distinct()
    found = similar_names(documents, text_export_names(read_lines(spark, base_dir, "no2_lines")), difference)
    return found.select(F.col("left_name").alias("doc_name"), F.col("right_name").alias("text_name"), "score")


STATION_NAME_MATCHES_SQL = rf"""
WITH d AS (SELECT DISTINCT nombre AS doc_name, trim(regexp_replace(strip_accents(lower(nombre)), '\s+', ' ', 'g')) AS a FROM station_docs WHERE nombre IS NOT NULL),
q AS (SELECT regexp_extract(line, '^(.*?),\d{{4}}-\d{{2}}-\d{{2}}', 1) AS t FROM no2_lines WHERE regexp_matches(line, ',\d{{4}}-\d{{2}}-\d{{2}}')),
n AS (SELECT DISTINCT regexp_replace(t, '^"(.*)"$', '\1') AS text_name FROM q),
t AS (SELECT text_name, trim(regexp_replace(strip_accents(lower(text_name)), '\s+', ' ', 'g')) AS b FROM n)
SELECT doc_name, text_name, 1 - levenshtein(a, b) / greatest(length(a), length(b)) AS score
FROM d, t WHERE a <> '' AND b <> '' AND 10 * levenshtein(a, b) <= {round(10 * NAME_DIFFERENCE)} * greatest(length(a), length(b))
"""
