"""Grouped means, peaks, extremes and quantiles.

All of them aggregate with Spark's partial/final hash aggregation, so a hot
key (one sensor holding a large share of the rows) is pre-combined on every
partition before the shuffle and never lands on one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_mean(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    *,
    truncate: bool = False,
    name: str = "mean",
    count_name: str | None = None,
) -> DataFrame:
    """Mean of ``measure`` per group, skipping nulls.

    A group with no non-null value has no row.  ``truncate`` cuts the mean
    toward zero (-2.5 gives -2) and returns bigint.
    """
    mean = F.avg(measure)
    if truncate:
        mean = mean.cast("long")
    aggs = [mean.alias(name)]
    if count_name:
        aggs.append(F.count(measure).alias(count_name))
    return df.filter(F.col(measure).isNotNull()).groupBy(*keys).agg(*aggs)


def peak(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    bucket: str,
    *,
    ties: str = "largest",
) -> DataFrame:
    """Per group, the bucket with the highest score: ``keys, score, bucket``.

    Ties go to the largest bucket, or to the smallest with
    ``ties="smallest"``.  Input is one row per (keys, bucket), e.g. daily
    means, so this runs on already-reduced data.
    """
    b = F.col(bucket) if ties == "largest" else -F.col(bucket)
    best = F.max(F.struct(F.col(score).alias("s"), b.alias("b"))).alias("_best")
    out_bucket = F.col("_best.b") if ties == "largest" else -F.col("_best.b")
    return (
        df.filter(F.col(score).isNotNull())
        .groupBy(*keys)
        .agg(best)
        .select(*keys, F.col("_best.s").alias(score), out_bucket.cast(df.schema[bucket].dataType).alias(bucket))
    )


def positive_peak(df: DataFrame, keys: Sequence[str], score: str, bucket: str) -> DataFrame:
    """Per group, the bucket with the highest score above zero.

    Ties go to the smallest bucket.  A group whose scores are all zero or
    below keeps its row with score 0.0 and a null bucket.
    """
    cand = F.when(F.col(score) > 0, F.struct(F.col(score).alias("s"), (-F.col(bucket)).alias("b")))
    return (
        df.groupBy(*keys)
        .agg(F.max(cand).alias("_best"))
        .select(
            *keys,
            F.coalesce(F.col("_best.s"), F.lit(0.0)).alias(score),
            (-F.col("_best.b")).cast(df.schema[bucket].dataType).alias(bucket),
        )
    )


def mean_of_means(
    df: DataFrame,
    entity: str,
    buckets: Sequence[str],
    measure: str,
    *,
    count_name: str | None = None,
) -> DataFrame:
    """Unweighted mean of per-entity means per bucket.

    Each entity weighs the same whatever its number of readings.
    ``count_name`` adds how many entities contributed.
    """
    per_entity = grouped_mean(df, [entity, *buckets], measure, name="_entity_mean")
    aggs = [F.avg("_entity_mean").alias("mean")]
    if count_name:
        aggs.append(F.count("_entity_mean").alias(count_name))
    return per_entity.groupBy(*buckets).agg(*aggs)


def extremes(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    time: str,
    names: Sequence[str] = ("max_value", "max_time", "min_value", "min_time"),
) -> DataFrame:
    """Largest and smallest value per group, each with its earliest time.

    Two hash aggregations instead of a sort over raw rows: first the
    earliest time of every distinct (group, value), then per group the
    values at the extremes and their times.  A group whose values are all
    null keeps its row with four nulls.
    """
    firsts = df.groupBy(*keys, value).agg(F.min(time).alias("_first"))
    max_v, max_t, min_v, min_t = names
    return firsts.groupBy(*keys).agg(
        F.max(value).alias(max_v),
        F.max_by("_first", value).alias(max_t),
        F.min(value).alias(min_v),
        F.min_by("_first", value).alias(min_t),
    )


def quantiles(df: DataFrame, keys: Sequence[str], value: str, percentages: dict[str, float], *, count_name: str = "n") -> DataFrame:
    """Percentiles per group, each an actual value of the group.

    Gives the smallest value whose rank is at least the share asked for.
    Equal values are counted before the shuffle, so what meets in one task
    for a group is its distinct values with their counts, not its rows.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_copies"))
    group = Window.partitionBy(*keys)
    ranked = counted.withColumn("_rank", F.sum("_copies").over(group.orderBy(value))).withColumn("_total", F.sum("_copies").over(group))
    return ranked.groupBy(*keys).agg(
        F.max("_total").alias(count_name),
        *[F.min(F.when(F.col("_rank") >= p * F.col("_total"), F.col(value))).alias(name) for name, p in percentages.items()],
    )
