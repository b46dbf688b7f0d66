"""Url rules against a plain reading of every rule, on made-up addresses."""

import random
from collections import Counter

from ledgermatch.llm import urlrules

SCHEMA = "page_id long, url string, host string, verdict int, shard string"
RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.EXAMPLE.com", "/en/"), ("block", "example.com", "/en/a"),
    ("allow", "example.com", "/en/ab"), ("block", "net", "/es/"), ("block", "net", ""), ("allow", "net", ""), ("block", "", "/x"), ("allow", None, "/x"),
]


def judged(url):
    _, found, rest = (url or "").partition("://")
    host = rest if found else ""
    for mark in "/?#":
        host = host.partition(mark)[0]
    path = rest[len(host):].partition("#")[0].partition("?")[0] if found else ""
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h) + len(p), h.lower(), p, v) for v, h, p in RULES if h and ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    _, site, start, verdict = max(fits, default=(0, None, None, "allow"))
    return host, path, site and site + start, verdict


def test_verdicts_equal_a_plain_reading(spark):
    rng = random.Random(5)
    hosts = ["example.com", "www.example.com", "WWW.Example.com", "a.b.example.com", "badexample.com", "com", "x.net", "net", "org", "É.com", "", "a." * 3000 + "net"]
    paths = ["", "/", "/en/", "/en", "/en/abc", "/en/a/b", "/en/b", "/es/1", "/ES/", "/é", "/" + "long" * 5000]
    urls = [None, "", "no scheme", "example.com/en/", "://", "http://", "a://b://example.com/en/", "http://u@example.com:80/en/\n/a", "http://example.com/en/?a#b"]
    urls += [f"https://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=://', '#/en/'])}" for _ in range(400)] + ["http://a.com/same"] * 300
    rows = [(i, u, "x", 1, "y") for i, u in enumerate(urls)] + [(1, "http://a.com/", None, 1, None)] * 3 + [(None, None, None, None, None)] * 2
    found = urlrules.judge(spark.createDataFrame(rows, SCHEMA), urlrules.rule_table(spark, RULES))
    assert Counter(map(tuple, found.collect())) == Counter((r[0], *judged(r[1])) for r in rows)


def test_without_pages_or_rules(spark):
    rules = urlrules.rule_table(spark, RULES)
    none = spark.createDataFrame([], SCHEMA)
    assert urlrules.judge(none, rules).count() == 0
    page = spark.createDataFrame([(1, "http://x.net/")], "page_id long, url string")
    assert [tuple(r) for r in urlrules.judge(page, rules.where("false"), default="block").collect()] == [(1, "x.net", "/", None, "block")]
