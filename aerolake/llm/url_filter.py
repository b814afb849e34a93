"""URL rules found through their rarest token.

A rule is a regular expression over ``host + path``.  Running every rule on
every URL costs rules x URLs; instead each rule is filed under one literal
token that its matches must contain, the one the URLs use least.  A URL looks
up its own tokens, and only the rules found there run their expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import ascii_lower
from aerolake.operators.enrich import sized_broadcast

ALLOW, BLOCK = "allow", "block"
TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path; ``tokens`` are whole runs of
    letters and digits that every match contains.  The highest rank wins,
    then the longest name, then the first name in order."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with its subdomains and a path prefix: ``example.org/fr/``."""
    host, slash, path = site.partition("/")
    pattern = rf"^(?:[^/]*\.)?{re.escape(host.lower())}{'(?=/|$)' if not slash else re.escape(slash + path)}"
    # A token at the very end of the prefix may go on in the URL.
    whole = re.findall(r"[A-Za-z0-9]+(?![A-Za-z0-9]|$)", site) if slash else re.findall("[A-Za-z0-9]+", site)
    return UrlRule(site, verdict, pattern, tuple(t.lower() for t in whole), rank=1)


def word_rule(word: str, verdict: str = BLOCK) -> UrlRule:
    """A rule for a word that stands alone anywhere in host or path."""
    return UrlRule(word, verdict, rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word.lower(),))


SITE_RULES = (
    site_rule("net/", BLOCK),
    site_rule("example.net/en/", ALLOW),
    site_rule("example.com/de/", BLOCK),
    site_rule("org/fr/", ALLOW),
)
# Words that mark advertising, adult, gambling and account pages, which hold no prose.
BLOCKED_WORDS = (
    "ads", "adserver", "adult", "banner", "banners", "betting", "cart", "casino", "checkout", "doubleclick",
    "escort", "gambling", "login", "logout", "poker", "porn", "pornhub", "signin", "signup", "sex", "tracker",
    "tracking", "unsubscribe", "warez", "xxx",
)
DEFAULT_RULES = SITE_RULES + tuple(map(word_rule, BLOCKED_WORDS))


def host_of(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def _tokens(site: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(ascii_lower(site), F.lit(TOKEN), F.lit(0)))


def _indexed(rules: DataFrame, sites: DataFrame) -> DataFrame:
    """Rules with the token they are filed under: the one fewest sites hold.

    A rule without a token is filed under the empty token, which every site
    looks up.
    """
    own = rules.select("name", F.explode("tokens").alias("token"))
    known, _ = sized_broadcast(own.select("token").distinct())
    counts = sites.select(F.explode(_tokens(F.col("site"))).alias("token")).join(known, "token", "left_semi").groupBy("token").count()
    rarest = (
        own.join(counts, "token", "left").groupBy("name")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token")).alias("rarest"))
    )
    return rules.join(rarest, "name", "left").select(
        "name", "verdict", "pattern", "rank", F.coalesce("rarest.token", F.lit("")).alias("token")
    )


def with_url_verdict(pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rule`` names the winning rule, NULL when none matches; such URLs are
    allowed, as are NULLs and texts without ``://``, whose host and path are
    empty.  Columns of ``pages`` with one of these names are replaced.
    """
    spark = pages.sparkSession
    parsed = pages.withColumn("__host", host_of(F.col(url))).withColumn("__path", path_of(F.col(url)))
    parsed = parsed.withColumn("__site", F.concat("__host", "__path"))
    sites = parsed.select(F.col("__site").alias("site")).distinct()
    listed = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for r in rules],
        "name string, verdict string, pattern string, tokens array<string>, rank int",
    )
    index, _ = sized_broadcast(_indexed(listed, sites))
    best = (
        sites.select("site", F.explode(F.array_append(_tokens(F.col("site")), F.lit(""))).alias("token"))
        .join(index, "token")
        .where(F.expr("site RLIKE pattern"))
        .groupBy("site")
        .agg(F.min(F.struct((-F.col("rank")).alias("rank"), (-F.length("name")).alias("length"), "name", "verdict")).alias("best"))
        .select(F.col("site").alias("__site"), "best")
    )
    added = {"host": F.col("__host"), "path": F.col("__path"), "rule": F.col("best.name"),
             "verdict": F.coalesce("best.verdict", F.lit(ALLOW))}
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    return parsed.join(best, "__site", "left").select(*kept, *(c.alias(n) for n, c in added.items()))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, site rule and verdict of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    site_rules = [r.name for r in SITE_RULES]
    return with_url_verdict(pages).select(
        "page_id", "host", "path", F.when(F.col("rule").isin(site_rules), F.col("rule")).alias("rule"), "verdict",
        F.col("rule").alias("matched_rule"),
    )
