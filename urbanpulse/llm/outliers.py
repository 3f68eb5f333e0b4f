"""Quality rules by robust multivariate outliers among text statistics.

Every document is described by a few statistics of its text.  For each
language and source, a minimum-covariance-determinant estimate describes the
half of the documents that lies closest together, so that junk cannot widen
the norm it is measured against.  Documents far from it by Mahalanobis distance
are rejected.  Everything is built from column expressions and aggregations.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.llm.columns import given, set_aside
from urbanpulse.llm.words import WORD
from urbanpulse.session import checkpoint_root, materialize, run_folder
from urbanpulse.sources.tables import read_docs

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Mahalanobis distance beyond which a document is rejected.
MAX_DISTANCE = 7.0
#: Share of a group's documents that the estimate describes.
CORE_SHARE = 0.5
#: Makes the covariance of the core that of all, for normal data in five dimensions and a core of 0.5.
CORE_CORRECTION = 1.91
#: Centres that the search for the core starts from: the medians, and documents drawn by hash.
STARTS = 5
#: A search ends when a step lowers the logarithm of its determinant's root by less.
SETTLED = 0.005
#: Smaller groups are judged by all documents of their language.
MIN_GROUP = 200
BROADCAST_GROUPS = 10_000
#: Transformed statistics, with the standard deviation below which none counts as unusual.
FEATURES = {
    "log_words": (lambda s: F.log1p(s["n_words"]), 1.0),
    "word_length": (lambda s: s["word_chars"] / F.greatest(s["n_words"], F.lit(1)), 0.3),
    "symbols": (lambda s: F.sqrt(s["n_symbols"] / F.greatest(s["n_words"], F.lit(1))), 0.05),
    "repeated_words": (lambda s: F.sqrt(s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1))), 0.12),
    "repeated_lines": (lambda s: F.log1p(s["n_dup_lines"]), 0.4),
}
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Adds the counts in ``STATISTICS``; reads ``text``, where null has no words.

    ``n_repeat_words`` counts the words in three-word windows that the text
    holds twice or more.  The windows of a text are hashed and sorted with
    their positions, so its cost grows with its length and not its square;
    equal neighbours are then compared word by word.  Columns named like the
    statistics are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    # Positions fill the low bits below ``_step``, a power of two above the number of words.
    window = lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).bitwiseAND(-F.col("_step")).bitwiseOR(i.cast("long"))
    position = lambda x: x.bitwiseAND(F.col("_step") - 1).cast("int")

    def same(x: Column, k: Column) -> Column:
        y = F.get("_windows", k)
        alike = x.bitwiseAND(-F.col("_step")) == y.bitwiseAND(-F.col("_step"))
        words = [F.get("_words", position(x) + i) == F.get("_words", position(y) + i) for i in range(3)]
        return F.coalesce(alike & words[0] & words[1] & words[2], F.lit(False))

    repeated = F.filter("_windows", lambda x, k: same(x, k - 1) | same(x, k + 1))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(position(x), position(x) + 1, position(x) + 2)))
    words = docs.drop(*STATISTICS).withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    counted = words.withColumn("n_words", F.size("_words").cast("long")).withColumn("_lines", lines)
    stepped = counted.withColumn("_step", F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin("n_words"))))
    starts = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    hashed = stepped.withColumn("_windows", F.sort_array(F.transform(starts, window)))
    return (
        hashed.withColumn("word_chars", F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long"))
        .select(*(c for c in docs.columns if c not in STATISTICS), *STATISTICS)
    )


def base_failed() -> Column:
    """Whether a text is too short or mostly repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _features() -> Column:
    statistics = {name: F.col(name) for name in STATISTICS}
    return F.array(*(transform(statistics).cast("double") for transform, _ in FEATURES.values()))


def _squared_distance() -> Column:
    """Squared Mahalanobis distance from the group's ``mean``, by forward substitution in its Cholesky factor."""
    scaled: list[Column] = []
    for i in range(len(FEATURES)):
        rest = F.col("x")[i] - F.col("mean")[i]
        for j, z in enumerate(scaled):
            rest = rest - F.col(f"l{i}{j}") * z
        scaled.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in scaled[1:]), scaled[0] * scaled[0])


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Replaces the covariances ``c..`` of each group by their Cholesky factor ``l..``, floors added.

    Adds ``size``, the logarithm of the root of the determinant.
    """
    floors = [floor for _, floor in FEATURES.values()]
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.coalesce(f"c{j}{i}", F.lit(0.0)) * CORE_CORRECTION + (floors[i] ** 2 if i == j else 0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2))) if i == j else rest / F.col(f"l{j}{j}")
            estimates = estimates.withColumn(f"l{i}{j}", value)
    size = sum((F.log(f"l{i}{i}") for i in range(1, len(FEATURES))), F.log("l00"))
    return estimates.withColumn("size", size).drop(*(f"c{i}{j}" for i, j in _PAIRS))


def _bounded(groups: DataFrame) -> DataFrame:
    """A table of groups, broadcast if its size allows."""
    return F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups


def robust_estimates(statistics: DataFrame) -> DataFrame:
    """Centre and spread of typical documents for each language and source.

    Reads ``lang``, ``source`` and the statistics.  Only documents that pass
    the base rules count, and those with equal statistics count once: many
    copies of one text have no spread and would always be the tightest half.
    From each start, every step takes the half nearest to the last estimate
    and estimates anew from it, until the determinant no longer falls; the
    smallest determinant wins.  Null languages and sources form groups of
    their own.  Returns one row per language and source, without an estimate
    if no document of the group passes.
    """
    checkpoint_root(statistics.sparkSession)
    points = statistics.select("lang", "source", F.when(~base_failed(), _features()).alias("x")).checkpoint()
    large, own, language = F.col("n") >= MIN_GROUP, F.xxhash64("lang", F.lit(1), "source"), F.xxhash64("lang", F.lit(0))
    # A language needs an estimate over all its sources if one of them is small.
    shared = F.when(F.min(large).over(Window.partitionBy("lang")), None).otherwise(language)
    members = points.groupBy("lang", "source").agg(F.count("x").alias("n")).select(
        F.col("lang").alias("of_lang"),
        F.col("source").alias("of_source"),
        F.when(large, own).otherwise(language).alias("group"),
        F.array_compact(F.array(F.when(large, own), shared)).alias("counts_for"),
    ).checkpoint()
    in_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    counted = points.where("x is not null").join(_bounded(members), in_group)
    grouped = counted.select(F.explode("counts_for").alias("group"), "x").distinct().checkpoint()

    medians = F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(len(FEATURES))))
    centres = F.array(medians, *(F.min_by("x", F.xxhash64("x", F.lit(i))) for i in range(1, STARTS)))
    no_spread = [F.lit(0.0).alias(f"c{i}{j}") for i, j in _PAIRS]
    starts = grouped.groupBy("group").agg(centres.alias("centres")).select("group", F.posexplode("centres").alias("start", "mean"), *no_spread)
    moving, settled = _with_factor(starts).withColumn("size", F.lit(float("inf"))).checkpoint(), []
    means = F.array(*(F.avg(F.col("x")[i]) for i in range(len(FEATURES))))
    spread = [F.covar_pop(F.col("x")[i], F.col("x")[j]).alias(f"c{i}{j}") for i, j in _PAIRS]
    while not settled or not moving.isEmpty():
        measured = grouped.join(_bounded(moving), "group").select("group", "start", "x", F.col("size").alias("last"), _squared_distance().alias("d"))
        limits = measured.groupBy("group", "start").agg(F.percentile_approx("d", CORE_SHARE).alias("limit")).checkpoint()
        core = measured.join(_bounded(limits), ["group", "start"]).where("d <= limit")
        stepped = _with_factor(core.groupBy("group", "start").agg(means.alias("mean"), *spread, F.max("last").alias("last"))).checkpoint()
        falls = F.col("size") < F.col("last") - SETTLED
        settled.append(stepped.where(~falls))
        moving = stepped.where(falls).drop("last")
    ends = reduce(DataFrame.union, settled)
    estimate = F.struct("mean", *(f"l{i}{j}" for i in range(len(FEATURES)) for j in range(i + 1)))
    best = ends.groupBy("group").agg(F.min_by(estimate, F.struct("size", "start")).alias("best")).select("group", "best.*")
    return members.join(best, "group", "left").drop("group", "counts_for")


def judge(statistics: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``base_failed``, ``distance`` and ``kept`` to documents with statistics.

    The distance is infinite where the group has no estimate.
    """
    in_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    columns = [c for c in statistics.columns if c not in ("base_failed", "distance", "kept")]
    return (
        statistics.select("lang", "source", *STATISTICS, F.struct(*columns).alias("given"))
        .join(_bounded(estimates.checkpoint()), in_group)
        .withColumn("x", _features())
        .select("given.*", base_failed().alias("base_failed"), F.coalesce(F.sqrt(_squared_distance()), F.lit(float("inf"))).alias("distance"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))
    )


def typical_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns, whatever their names.

    Documents and statistics are stored together, so each text is read once;
    the estimates read the stored statistics alone.
    """
    spark = docs.sparkSession
    statistics = materialize(with_text_statistics(set_aside(docs, "lang", "source", "text")), f"{run_folder(spark, 'text_statistics')}/documents")
    return judge(statistics, robust_estimates(statistics)).where("kept").select(*given(docs.columns))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    checkpoint_root(spark)
    docs = read_docs(spark, sf_dir, "documents").select("doc_id", "lang", "source", "text")
    statistics = with_text_statistics(docs).drop("text").checkpoint()
    return judge(statistics, robust_estimates(statistics)).drop("lang", "source")
