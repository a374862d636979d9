"""Allow and block rules for URLs, looked up by hash prefix.

A rule names a host and a path, as in `example.com/en/`, and covers that host, its
subdomains, and every path that starts with the rule's. Each URL is expanded into the
expressions that could name a rule (host suffixes times path folders). Expressions meet
rules in an equi-join on a short prefix of their SHA-256 digest; the full digest and the
path confirm a match, and the longest matching rule decides.

Distinct URLs are judged once. Expansion goes no deeper than the deepest rule, which loses
nothing, so a URL's cost is bounded by the rules, not by its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.corpus import read_table

#: Hex digits of the digest that the join compares first.
PREFIX_DIGITS = 8
#: The verdict on URLs that no rule covers.
DEFAULT_VERDICT = "allow"

SITE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """The text between the first `://` and the next `/`, `?`, `#` or end, ASCII letters in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def hash_prefix(digest: str) -> Column:
    return F.substring(digest, 1, PREFIX_DIGITS)


def keyed_rules(rules: DataFrame) -> DataFrame:
    """Rules with host, path and the digest of the folder expression that leads to them."""
    host = F.regexp_extract("rule", r"^[^/]*", 0)
    parts = rules.select("rule", F.lower("verdict").alias("verdict"), host.alias("rule_host"), F.expr("substring(rule, length(regexp_extract(rule, '^[^/]*', 0)) + 1)").alias("rule_path"))
    parts = parts.filter(F.col("rule").isNotNull() & F.col("verdict").isin("allow", "block")).distinct()
    folder = F.regexp_extract("rule_path", r"^(.*/)?", 0)
    return parts.select(
        "*",
        F.size(F.split("rule_host", r"\.")).alias("labels"),
        (F.size(F.split("rule_path", "/")) - 1).alias("depth"),
        F.sha2(F.concat("rule_host", folder), 256).alias("rule_digest"),
    )


def judge(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge the `url` of each page by the rules (rule, verdict).

    Returns the pages' columns with host, path, rule and verdict; columns of these names are
    replaced. The longest covering rule wins; of equally long ones that with the longer host,
    then `block`. Where none covers the URL, rule is null and verdict is `default`. A null URL
    and one without `://` have an empty host and path. Repeated rows are judged alike, and rules
    without text or with another verdict than allow or block are ignored.
    """
    keyed = keyed_rules(rules)
    deepest = keyed.agg(F.max("labels"), F.max("depth")).first()
    labels, depth = deepest[0] or 0, deepest[1] or 0

    urls = pages.select("url").filter(F.col("url").isNotNull()).distinct()
    parsed = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    suffixes = F.array_distinct(F.array(F.lit(""), *(F.substring_index("host", ".", -n) for n in range(1, labels + 1))))
    folders = F.array_distinct(F.array(F.lit(""), *(
        F.when(F.size(F.split("path", "/", n + 1)) > n, F.concat(F.substring_index("path", "/", n), F.lit("/"))).otherwise(F.lit(""))
        for n in range(1, depth + 1)
    )))
    expressions = (
        parsed.withColumn("suffix", F.explode(suffixes)).withColumn("folder", F.explode(folders))
        .select("url", "path", F.sha2(F.concat("suffix", "folder"), 256).alias("digest"))
    )
    confirmed = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    rank = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict"), F.col("rule"))
    found = (
        expressions.join(keyed, hash_prefix("digest") == hash_prefix("rule_digest")).filter(confirmed)
        .groupBy("url").agg(F.max(rank).alias("best"))
        .select(F.col("url").alias("judged_url"), F.col("best.rule").alias("found_rule"), F.col("best.verdict").alias("found_verdict"))
    )
    kept = [pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.join(found, pages["url"] == found["judged_url"], "left").select(
        *kept,
        url_host(pages["url"]).alias("host"),
        url_path(pages["url"]).alias("path"),
        F.col("found_rule").alias("rule"),
        F.coalesce("found_verdict", F.lit(default)).alias("verdict"),
    )


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's host and path with the site rule that decides on it and the verdict."""
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
