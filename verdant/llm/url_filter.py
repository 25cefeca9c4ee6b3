"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into every expression a rule could have: each suffix of its host, joined to
each prefix of its path as long as some rule's path.  Expressions meet the rules in an equi-join
on a short hash prefix, so a rule list of any size can be joined; the full digest is compared
after that, and the longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.shared import lower_ascii, read_table

# (host, path, verdict): a rule fits its host and all subdomains.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Hex digits of the SHA-256 digest that the join compares.
HASH_PREFIX = 8


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty for NULL and for URLs without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is undefined."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """A short rule list as a DataFrame (host, path, verdict)."""
    rows = F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules))
    return spark.range(1).select(F.inline(rows))


def judge_urls(df: DataFrame, rules: DataFrame, url_col: str = "url", default_verdict: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    A rule fits when its host is the URL's host or a parent domain of it and the URL's path starts
    with the rule's.  Of several, the longest (host and path together, then the longer host) wins;
    of equal rules with both verdicts, ``block``.  Without one, ``rule`` is NULL and the verdict is
    ``default_verdict``.  NULL URLs and URLs without ``://`` have an empty host and path.  Repeated
    rows are judged once and all kept; columns of ``df`` named like an output column are replaced.
    """
    judged = df.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).drop("rule", "verdict")
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL")
    # At most one entry for each length a path can have.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    places = judged.select("host", "path").distinct()
    labels = F.split("host", r"\.", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = (
        places.select("host", "path", F.explode(hosts).alias("suffix"))
        .select("host", "path", "suffix", F.explode(F.transform(paths, lambda n: F.substring(F.col("path"), F.lit(1), n))).alias("prefix"))
        .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, HASH_PREFIX))
    )
    name = F.concat("host", "path")
    hashed = rules.select(
        name.alias("rule"), F.sha2(name, 256).alias("rule_digest"), F.length(name).alias("size"),
        F.length("host").alias("host_size"), "verdict",
    ).withColumn("short", F.substring("rule_digest", 1, HASH_PREFIX))
    best = (
        expressions.join(hashed, "short")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max(F.struct("size", "host_size", "verdict", "rule")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return judged.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default_verdict)))


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")
