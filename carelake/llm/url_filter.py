"""URL filter: host and path rules, found through their rarest literal token.

A rule is written `host/path`, such as `example.org/es/`. It fits its host and every subdomain of
it when the URL's path starts with the rule's path, in which `*` stands for any run of characters.
The longest fitting rule decides (of equally long ones the first in string order).

Every rule is filed under one of its literal tokens: the one that the fewest URLs of the corpus
contain. A URL's own tokens fetch the rules filed under them, and only those rules run their
regular expression. The index is a constant of the plan, as large as the rule list that the caller
passes, so the URLs are judged in one scan without a shuffle, whatever host most of them share.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Characters between the tokens of a host and path.
DELIMITERS = r"[/.]"

#: Rules of the production run: verdicts for whole top-level domains and language sections.
PAGE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

_INDEX_TYPE = "array<array<struct<token:string,pattern:string,rule:string,verdict:string>>>"


def url_host(url: Column) -> Column:
    """Host with its port: from the first `://` to `/`, `?`, `#` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1),
                       UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path from the end of the host to `?`, `#` or the end; empty for NULL or no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_tokens(rule: str) -> set[str]:
    """Literal tokens that every URL fitting the rule contains whole."""
    host, _, path = rule.partition("/")
    segments = re.split(DELIMITERS, path)
    return {t for t in host.split(".") + segments[:-1] if t and "*" not in t}


def rule_pattern(rule: str) -> str:
    """Java regular expression that finds the rule at the start of host and path."""
    literal = (re.sub(r"([^\w*]|_)", r"\\\1", part, flags=re.ASCII) for part in rule.split("*"))
    return r"(?s)\A(?:[^/]*\.)?" + ".*".join(literal)


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url",
                default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row; other columns and all rows stay.

    `rules` maps `host/path` to `allow` or `block`. A URL that no rule fits, a NULL URL and one
    without `://` have a NULL rule and the `default` verdict. Existing columns of these four names
    are replaced.
    """
    tokens = F.array_distinct(F.split(F.concat("host", "path"), DELIMITERS))
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    counts = _token_counts(judged.select(tokens.alias("tokens")), rules)
    buckets = _index(rules, counts)
    index = F.from_json(F.lit(json.dumps(buckets)), _INDEX_TYPE)
    filed = F.flatten(F.transform(
        F.array_append(tokens, F.lit("")),
        lambda t: F.filter(
            F.element_at(index, (F.crc32(t.cast("binary")) % len(buckets) + 1).cast("int")),
            lambda r: r["token"] == t)))
    fitting = F.filter(filed, lambda r: F.rlike(F.concat("host", "path"), r["pattern"]))
    best = F.array_min(F.transform(fitting, lambda r: F.struct(
        (-F.length(r["rule"])).alias("rank"), r["rule"].alias("rule"),
        r["verdict"].alias("verdict"))))
    return (judged.withColumn("_best", best)
            .withColumns({"rule": F.col("_best.rule"),
                          "verdict": F.coalesce("_best.verdict", F.lit(default))})
            .drop("_best"))


def _token_counts(urls: DataFrame, rules: dict[str, str]) -> dict[str, int]:
    """In how many URLs each token of the rules occurs; one row per rule token at most."""
    wanted = sorted(set().union(*map(rule_tokens, rules)))
    if not wanted:
        return {}
    found = F.explode(F.array_intersect("tokens", F.array(*map(F.lit, wanted))))
    return {r["token"]: r["count"]
            for r in urls.select(found.alias("token")).groupBy("token").count().collect()}


def _index(rules: dict[str, str], counts: dict[str, int]) -> list[list[dict[str, str]]]:
    """Rules in hash buckets by their rarest token; those without a token are filed under ''."""
    filed = defaultdict(list)
    for rule, verdict in rules.items():
        token = min(rule_tokens(rule), key=lambda t: (counts.get(t, 0), t), default="")
        filed[zlib.crc32(token.encode()) % (len(rules) + 1)].append(
            {"token": token, "pattern": rule_pattern(rule), "rule": rule, "verdict": verdict})
    return [filed[i] for i in range(len(rules) + 1)]
