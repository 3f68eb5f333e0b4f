"""URL filter: written rules first, then association rules mined from what they decide.

The written rules label the URLs they fit.  Combinations of
URL tokens that nearly always come with a blocked URL then judge the URLs that
no written rule covers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from urbanpulse.session import checkpoint_root
from urbanpulse.sources.tables import read_docs
from urbanpulse.workers import map_batches

#: Host (with its subdomains) and path prefix of each rule, and what it decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BLOCKED = "blocked"
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.95


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://`` or for a null ``url``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract("url", parts, i), F.lit(""))
    return pages.withColumn("host", F.translate(part(1), ascii_uppercase, ascii_lowercase)).withColumn("path", part(2))


def written_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or one of its parent domains and the start of ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens() -> Column:
    """Distinct tokens of a URL: all its host labels and path parts, numbers in the path written as ``0``."""
    parts = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "0"), "/"), lambda p: p != "")
    hosts = F.transform(F.filter(F.split("host", r"\."), lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x))
    return F.array_distinct(F.concat(hosts, F.transform(parts, lambda x: F.concat(F.lit("path:"), x))))


def mine_blocking_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[frozenset[str]]:
    """Token combinations that mark blocked URLs; reads ``tokens`` and the boolean ``blocked``.

    FP-growth finds the combinations that are blocked in at least
    ``min_support`` of all rows and in at least ``min_confidence`` of the rows
    that have them.  Each takes on all tokens that blocked URLs only ever show
    together with it, as it says nothing about URLs without them; those that a
    shorter one implies go.

    Tokens that blocked URLs only have together are mined as one item, so a long
    URL counts as a few items and not as all combinations of its parts.
    """
    labelled = labelled.select("tokens", "blocked")
    together = _tokens_together(labelled, max(1, math.ceil(min_support * labelled.count())))
    if not together:
        return []
    miner = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    mined = miner.fit(_as_items(labelled, together)).associationRules.where(F.col("consequent")[0] == BLOCKED)
    rules = mined.select(F.array_sort("antecedent").alias("items"), "support").checkpoint()
    # A rule with one more item and the same support says the same of blocked URLs.
    wider = rules.select(F.explode(F.transform("items", lambda item: F.array_remove("items", item))).alias("items"), "support")
    kept: list[frozenset[str]] = []
    for r in sorted(rules.join(wider, ["items", "support"], "left_anti").collect(), key=lambda r: (len(r["items"]), r["items"])):
        combination = frozenset(t for item in r["items"] for t in together[int(item)])
        if not any(shorter <= combination for shorter in kept):
            kept = [longer for longer in kept if not combination <= longer] + [combination]
    return kept


def _tokens_together(labelled: DataFrame, least: int) -> list[list[str]]:
    """Tokens of at least ``least`` blocked rows, grouped by the rows that have them.

    A token's rows are told by their number and the sum of their hashes.  The
    driver holds frequent tokens only, whose number the support bounds.
    """
    rows = F.sum(F.col("row").cast("decimal(20,0)")).alias("rows")
    tokens = labelled.where("blocked").select(F.explode(F.array_distinct("tokens")).alias("token"), F.xxhash64("tokens").alias("row"))
    frequent = tokens.groupBy("token").agg(F.count("*").alias("n"), rows).where(F.col("n") >= least)
    return [r.tokens for r in frequent.groupBy("n", "rows").agg(F.sort_array(F.collect_list("token")).alias("tokens")).orderBy("tokens").collect()]


def _as_items(labelled: DataFrame, together: list[list[str]]) -> DataFrame:
    """Each row's ``items``: the numbers of the groups whose tokens it all has, and ``BLOCKED`` if it is."""
    group_of = {token: i for i, tokens in enumerate(together) for token in tokens}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tokens, blocked in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = Counter(group_of[t] for t in set(tokens) if t in group_of)
                items = [str(i) for i, n in found.items() if n == len(together[i])]
                rows.append([*items, BLOCKED] if blocked else items)
            yield pa.record_batch([pa.array(rows, pa.list_(pa.string()))], names=["items"])

    return map_batches(labelled, convert, "items array<string>")


def _by_last_token(combinations: Iterable[Collection[str]]) -> dict[str, list]:
    """Combinations by their alphabetically last token."""
    index: dict[str, list] = {}
    for combination in combinations:
        index.setdefault(max(combination), []).append(combination)
    return index


def match_combinations(urls: DataFrame, combinations: list[frozenset[str]]) -> DataFrame:
    """Adds ``matched``: the first combination whose tokens the URL all has, else null; reads ``tokens``.

    Combinations are looked up by their alphabetically last token, so a URL
    is compared with those only that it shares this token with.
    """
    index = _by_last_token(combinations)
    urls = urls.drop("matched")
    at = urls.columns.index("tokens")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for tokens in batch.column(at).to_pylist():
                own = set(tokens or ())
                hits = sorted((len(c), " ".join(sorted(c))) for t in own for c in index.get(t, ()) if c <= own)
                found.append(hits[0][1] if hits else None)
            yield pa.record_batch([*batch.columns, pa.array(found, pa.string())], names=[*batch.schema.names, "matched"])

    return map_batches(urls, match, StructType([*urls.schema, StructField("matched", StringType())]))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Judges every URL; reads ``page_id`` and ``url``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the written rule that
    decided, else null), ``matched`` (the mined combination that did) and
    ``verdict``.  URLs that neither covers are allowed, as are null URLs.
    """
    checkpoint_root(pages.sparkSession)
    urls = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", written_rule(rules)).withColumn("tokens", url_tokens())
    urls = urls.drop("url").checkpoint()
    decided = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")]
    labelled = urls.where("rule is not null").select("tokens", (decided == "block").alias("blocked"))
    judged = match_combinations(urls, mine_blocking_rules(labelled))
    verdict = F.when(F.col("rule").isNotNull(), decided).when(F.col("matched").isNotNull(), "block").otherwise("allow")
    matched = F.when(F.col("rule").isNull(), F.col("matched"))
    return judged.select("page_id", "host", "path", "rule", matched.alias("matched"), verdict.alias("verdict"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the URL filter allows or blocks each crawled page."""
    return filter_urls(read_docs(spark, sf_dir, "pages"))
