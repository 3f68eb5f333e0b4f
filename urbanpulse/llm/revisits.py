"""Resolves "not modified" revisits in web archives to the response they confirm.

A crawler that asks for a page again may be told that nothing changed.  It
then stores a revisit record with new headers and no body.  Each revisit is
joined with the latest earlier full response of the same canonical URL; if the
validators agree, it takes over the body, and the headers that such an answer
may renew replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.session import checkpoint_root

#: Headers that a "not modified" answer may renew; all others describe the stored body.
RENEWABLE_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column | str) -> Column:
    """A URL without scheme, user, ``www.``, default port, fragment and trailing slash, host lower-cased."""
    url = F.col(url) if isinstance(url, str) else url
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?s)#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(bare, r"^[^/?]*", ""), r"/$", ""))


def _agreement(own: Column, stored: Column) -> Column:
    """``resolved``, ``changed`` or ``unproven``, by the first validator that both header maps have."""
    tags = [F.regexp_replace(headers["etag"], "^W/", "") for headers in (own, stored)]
    dates = [headers["last-modified"] for headers in (own, stored)]
    alike = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    return F.when(alike, "resolved").when(~alike, "changed").otherwise("unproven")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Finds the response that each revisit confirms and merges their headers.

    Reads ``record_id`` (unique), ``url``, ``time``, ``is_revisit`` and
    ``headers``, a map with lower-case names; other columns are ignored.
    Returns one row per record: ``status``, ``source_id`` (the record whose
    body it has) and ``headers``.  ``status`` is ``response`` for full
    responses.  For revisits it is ``resolved``; ``changed`` if the first
    validator that both have (entity tag, then modification date) differs;
    ``unproven`` if they share none; or ``orphan`` without an earlier
    response, a URL or a time.  Only resolved revisits have a ``source_id``,
    and only their headers are merged.  Of responses at the same time the one
    with the greatest ``record_id`` counts as latest; a revisit looks for
    strictly earlier ones.

    Records are dealt over tasks by URL and time, so one URL's records may fill
    many tasks.  Each looks for the latest response within its own range, then
    among the last responses of the URL's earlier ranges.
    """
    checkpoint_root(records.sparkSession)
    keys = records.select("record_id", "is_revisit", "headers", canonical_url("url").alias("page"), F.unix_micros(F.col("time").cast("timestamp")).alias("at"))
    known = F.col("page").isNotNull() & F.col("at").isNotNull()
    ranged = keys.where(known).repartitionByRange("page", "at").withColumn("range", F.spark_partition_id()).checkpoint()

    response = F.when(~F.col("is_revisit"), F.struct("record_id", "headers"))
    order = F.when(~F.col("is_revisit"), F.struct("at", "record_id"))
    within = Window.partitionBy("page", "range").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    last = ranged.groupBy("page", "range").agg(F.max_by(response, order).alias("last"), F.max(order).alias("last_order"))
    ranges = Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("page", "range", F.max_by("last", "last_order").over(ranges).alias("carried"))

    found = ranged.withColumn("found", F.max_by(response, order).over(within)).join(carried, ["page", "range"])
    matched = found.withColumn("found", F.coalesce("found", "carried")).select("record_id", "is_revisit", "headers", "found")
    lost = keys.where(~known).select("record_id", "is_revisit", "headers", F.lit(None).cast(matched.schema["found"].dataType).alias("found"))

    status = (
        F.when(~F.col("is_revisit"), "response")
        .when(F.col("found").isNull(), "orphan")
        .otherwise(_agreement(F.col("headers"), F.col("found.headers")))
    )
    renewed = F.map_filter("headers", lambda name, _: name.isin(RENEWABLE_HEADERS))
    kept = F.map_filter("found.headers", lambda name, _: ~F.array_contains(F.map_keys("renewed"), name))
    return (
        matched.unionByName(lost)
        .withColumn("status", status)
        .withColumn("renewed", F.coalesce(renewed, F.create_map().cast("map<string,string>")))
        .select(
            "record_id",
            "status",
            F.when(F.col("status") == "response", F.col("record_id")).when(F.col("status") == "resolved", F.col("found.record_id")).alias("source_id"),
            F.when(F.col("status") == "resolved", F.map_concat(kept, "renewed")).otherwise(F.col("headers")).alias("headers"),
        )
    )


def with_bodies(resolved: DataFrame, records: DataFrame) -> DataFrame:
    """Adds the ``body`` that each record has by itself or by the response it confirms."""
    return resolved.join(records.select(F.col("record_id").alias("source_id"), "body"), "source_id", "left")
