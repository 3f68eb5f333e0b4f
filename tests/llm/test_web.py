"""URL rules and archive revisits, by hand and against a plain search."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

from urbanpulse.llm.revisits import canonical_url, resolve_revisits, with_bodies
from urbanpulse.llm.url_rules import filter_urls, mine_blocking_rules

RECORDS = "record_id long, url string, time timestamp, is_revisit boolean, headers map<string,string>, body string"


def _time(seconds):
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


def test_written_rules(spark):
    urls = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "https://www.example.net/en/1?q=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/english": ("example.net", "/english", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, None),
        "http://x.org/fr/#top": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.org?fr/": ("x.org", "", None, "allow"),
        "no scheme/at all": ("", "", None, "allow"),
        "a\nb://c.net/d\ne#f": ("c.net", "/d\ne", "net/", "block"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in filter_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert verdict in (None, rows[i].verdict)


def test_mined_combinations_judge_other_urls(spark):
    """Made-up sites: only blocked ones have ``casino`` paths, on several domains."""
    urls = [f"http://s{i}.net/casino/{i}" for i in range(100)] + [f"http://s{i}.example.com/de/casino" for i in range(100)]
    urls += [f"http://s{i}.org/fr/news/{i}" for i in range(200)]
    urls += ["http://other.io/casino/9", "http://other.io/news/9"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in filter_urls(pages).collect()}
    assert len(rows) == 402
    assert (rows[400].rule, rows[400].matched, rows[400].verdict) == (None, "path:casino", "block")
    assert (rows[401].matched, rows[401].verdict) == (None, "allow")


def test_tokens_far_along_a_url_count(spark):
    """Made-up sites with long hosts and paths, of which only blocked ones have ``casino`` at the end."""
    long = "/".join(f"p{'abcdefghijklmnopqrst'[i]}" for i in range(20))
    urls = [f"http://s{i}.a.b.c.d.net/en/{i}/{long}/casino/x" for i in range(100)] + [f"http://s{i}.example.com/de/{i}/y/casino" for i in range(100)]
    urls += [f"http://s{i}.a.b.c.d.org/fr/en/{i}/{long}/x/y" for i in range(200)]
    urls += ["http://other.io/en/2024/casino/x", "http://other.io/en/2024/news/x"]
    rows = {r.page_id: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert (rows[400].matched, rows[400].verdict) == ("path:0 path:casino", "block")
    assert (rows[401].matched, rows[401].verdict) == (None, "allow")


def _plain_rules(rows, min_support, min_confidence):
    """All combinations of tokens, tried one by one."""
    least, found = math.ceil(min_support * len(rows)), set()
    tokens = sorted(set().union(*(t for t, _ in rows)))
    for size in range(1, len(tokens) + 1):
        for combination in map(set, combinations(tokens, size)):
            blocked = [t for t, b in rows if b and combination <= t]
            n = sum(combination <= t for t, _ in rows)
            closed = blocked and set.intersection(*blocked) == combination
            if closed and len(blocked) >= least and len(blocked) >= min_confidence * n:
                found.add(frozenset(combination))
    return {c for c in found if not any(other < c for other in found)}


def test_mined_rules_match_a_plain_search(spark):
    """Made-up rows of up to nine tokens, blocked by a rule of four tokens, by one of two, and now and then by chance."""
    numbers, rows = random.Random(5), []
    for _ in range(600):
        tokens = {t for t in "abcdefgh" if numbers.random() < 0.55}
        tokens |= {"i"} if "h" in tokens else set()
        rows.append((tokens, {"a", "b", "c", "d"} <= tokens or {"e", "h"} <= tokens or numbers.random() < 0.02))
    rows += rows[:50]
    labelled = spark.createDataFrame([(sorted(t), b) for t, b in rows], "tokens array<string>, blocked boolean")
    for support, confidence in ((0.02, 0.95), (0.05, 0.8), (0.01, 1.0)):
        mined = mine_blocking_rules(labelled, support, confidence)
        assert len(mined) == len(set(mined)) and set(mined) == _plain_rules(rows, support, confidence)
    assert {frozenset("abcd"), frozenset("ehi")} <= set(mine_blocking_rules(labelled, 0.02, 0.95))


def test_url_filter_on_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []


def test_canonical_urls(spark):
    urls = ["http://www.Example.com:80/A/#x", "https://example.com/A", "user@x://b", "https://me:pw@example.com/A/", "example.com?q=1", None]
    found = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url("url")).collect()]
    assert found[0] == found[1] == found[3] == "example.com/A" and found[4] == "example.com?q=1" and found[5] is None


def test_revisits_by_hand(spark):
    records = spark.createDataFrame(
        [
            (1, "http://a.com/", _time(0), False, {"etag": "v1", "date": "mon", "content-type": "html"}, "one"),
            (2, "https://www.a.com", _time(5), True, {"etag": "W/v1", "date": "tue", "content-type": "none"}, None),
            (3, "http://a.com/", _time(6), False, {"etag": "v2"}, "two"),
            (4, "http://a.com/", _time(7), True, {"etag": "v1"}, None),
            (5, "http://a.com/", _time(8), True, {"date": "wed"}, None),
            (6, "http://a.com/", _time(0), True, {"etag": "v1"}, None),
            (7, None, _time(9), True, {"etag": "v1"}, None),
            (8, "http://a.com/", _time(9), True, None, None),
        ],
        RECORDS,
    )
    resolved = resolve_revisits(records)
    rows = {r.record_id: r for r in with_bodies(resolved, records).collect()}
    assert [rows[i].status for i in range(1, 9)] == ["response", "resolved", "response", "changed", "unproven", "orphan", "orphan", "unproven"]
    assert (rows[2].source_id, rows[2].body) == (1, "one")
    assert rows[2].headers == {"etag": "W/v1", "date": "tue", "content-type": "html"}
    assert rows[4].source_id is None and rows[4].body is None and rows[4].headers == {"etag": "v1"}


def test_revisits_match_a_plain_search(spark):
    numbers = random.Random(8)
    rows = []
    for i in range(3000):  # one page holds most records, many of them at the same time
        page = "hot.com" if numbers.random() < 0.7 else f"p{numbers.randint(0, 50)}.com"
        rows.append((i, page, _time(numbers.randint(0, 400)), numbers.random() < 0.7, {"etag": str(numbers.randint(0, 2))}, None))
    found = {r.record_id: (r.status, r.source_id) for r in resolve_revisits(spark.createDataFrame(rows, RECORDS).repartition(6)).collect()}
    assert len(found) == 3000
    for i, page, time, revisit, headers, _ in rows:
        earlier = [(t, j, h) for j, p, t, r, h, _ in rows if not r and p == page and t < time] if revisit else []
        latest = max(earlier, key=lambda e: e[:2], default=None)
        if not revisit:
            expected = ("response", i)
        elif latest is None:
            expected = ("orphan", None)
        else:
            expected = ("resolved", latest[1]) if latest[2] == headers else ("changed", None)
        assert found[i] == expected


def test_no_records(spark):
    assert resolve_revisits(spark.createDataFrame([], RECORDS)).collect() == []
