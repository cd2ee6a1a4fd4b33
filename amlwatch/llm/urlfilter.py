"""URL filters by host-suffix and path-prefix expressions.

Every URL is expanded into the expressions that a rule could have: each suffix
of its host joined with each prefix of its path.  Expressions meet the rules on
a short hash prefix, and the full digest confirms a match.  The longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.llm.tables import read

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host and path of a url column; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` with host, path, the winning rule and its verdict.

    ``rules`` has host, path and verdict.  Null urls, urls without a host and
    urls that no rule fits get a null rule and ``default``.  Of equal rules with
    different verdicts, block wins.  Distinct addresses are judged once, so
    repeated urls cost nothing more.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("path").alias("length")
    )
    short = F.conv(F.substring("digest", 1, 8), 16, 10).cast("long")
    rules = rules.withColumn("digest", F.sha2(F.col("rule").cast("binary"), 256)).withColumn("short", short)
    lengths = F.broadcast(rules.agg(F.collect_set("length").alias("lengths")))  # one row
    host, path = url_parts("url")
    parts = urls.drop("rule", "verdict").withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter("lengths", lambda n: n <= F.length("path"))
    prefixes = F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    expanded = (
        parts.where("host != ''").select("host", "path").distinct().join(lengths)
        .select("host", "path", F.explode(expressions).alias("expression"))
        .select("host", "path", F.sha2(F.col("expression").cast("binary"), 256).alias("digest"))
    )
    # Digests are equally long, so that one begins with the other only if they are equal.
    matches = expanded.withColumn("short", short).join(rules.withColumnRenamed("digest", "own"), "short").where(F.startswith("digest", "own"))
    best = matches.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("_best"))
    return (
        parts.join(best, ["host", "path"], "left")
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
        .drop("_best")
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
