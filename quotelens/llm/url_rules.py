"""Allow and block rules for URLs, looked up by short hashes of host suffixes and path prefixes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SHORT = 8  # hex digits: 32 bits
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and what follows each of its dots."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict. A rule fits its host
    and all subdomains where the page's path starts with the rule's path. The
    longest fitting rule wins; among equally long ones the longer host, then
    ``block``. Pages that no rule fits have a null rule and the default.

    Each URL is expanded into its host suffixes, each with the path prefixes
    whose length occurs in the rules. These meet the rules on 32 bits of their
    hash; the full digest then decides. Rules with a null field are ignored;
    a URL that is null or has no ``://`` has an empty host and path.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select("host", "path", "verdict")
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())  # at most as many as the longest path has characters
    digest = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    rule_digest = digest(F.col("host"), F.col("path"))
    ranked = F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"), (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"), "verdict"
    )
    known = rules.select(F.substring(rule_digest, 1, SHORT).alias("short"), rule_digest.alias("rule_digest"), ranked.alias("found"))

    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"), F.monotonically_increasing_id().alias("row"))
    prefixes = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = F.flatten(F.transform(host_suffixes(F.col("host")), lambda host: F.transform(prefixes, lambda n: digest(host, F.substring(F.col("path"), F.lit(1), n)))))
    looked_up = rows.withColumn("digest", F.explode_outer(expressions)).withColumn("short", F.substring("digest", 1, SHORT)).join(known, "short", "left")
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("found")))
    judged = looked_up.groupBy("row").agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("found"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
