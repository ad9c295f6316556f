"""URL verdicts against a plain reading of the rules, row by row."""

import random

from carelake.llm.url_filter import PAGE_RULES, filter_urls


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule in rules:
        rule_host, _, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rest):
            fits.append(rule)
    best = min(fits, key=lambda r: (-len(r), r), default=None)
    return host, path, best, rules.get(best, "allow")


def test_matches_a_plain_reading(spark):
    rng = random.Random(5)
    hosts = ["example.org", "www.Example.ORG", "org", "a.com", "xcom", "b.org:80", "borg", "É.com", ""]
    paths = ["", "/", "/es", "/es/", "/en/1", "/en/123?x=/de/", "/fr/a.b", "/FR/", "/de/#/fr/", "?/de/"]
    urls = [rng.choice(["http://", "HTTPS://", "//", ""]) + rng.choice(hosts) + rng.choice(paths)
            for _ in range(300)]
    urls += [None, "", "://", "a\nb://x.org/es/\n", "http://x.org/u?r=http://y.com/de/"] * 2
    rows = list(enumerate(urls))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in filter_urls(pages, PAGE_RULES).collect()}
    assert got == {i: plain_verdict(u, PAGE_RULES) for i, u in rows}


def test_wildcards_special_characters_and_clashing_columns(spark):
    rules = {"a.com/*/ads_(1)": "block", "*/tracker": "block", "a.com/": "allow"}
    rows = [("http://w.a.com/x/y/ads_(1)z", "old"), ("http://q.net/tracker.js", "old"),
            ("http://aXcom/", "old"), ("http://a.com/ads_(1)", None)]
    got = filter_urls(spark.createDataFrame(rows, "url string, verdict string"), rules).collect()
    assert [(r.rule, r.verdict) for r in got] == [
        ("a.com/*/ads_(1)", "block"), ("*/tracker", "block"), (None, "allow"), ("a.com/", "allow")]


def test_empty_table_and_no_rules(spark):
    empty = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(empty, PAGE_RULES).count() == 0
    one = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert filter_urls(one, {}).first().verdict == "allow"
