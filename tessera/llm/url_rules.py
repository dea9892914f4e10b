"""Allow and block verdicts for URLs: stated rules first, then rules mined from the URLs that these decide.

FP-growth finds which combinations of URL tokens (labels of the host, parts of
the path) go with a block. Combinations of enough support and confidence become
block rules for the URLs that no stated rule fits, found through an inverted
index from each combination's rarest token.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SUPPORT = 0.002  # share of the labelled URLs that hold the combination and are blocked
LEAST_PAGES = 10  # the same as a number, for few labelled URLs
LEAST_CONFIDENCE = 0.95  # share of the URLs with the combination that are blocked
BLOCKED = "=block"  # marks a blocked URL among its tokens, which never hold "="

# (host and path, verdict); the longest that fits decides.
STATED_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
                ("com/fr/", "allow"), ("com/de/", "block"))


def split_url(url: str) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def stated_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule whose host is the URL's or a parent of it, and whose path begins the URL's, as (rule, verdict)."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct labels of the host and parts of the path."""
    parts = F.split(F.concat_ws("/", F.replace(host, F.lit("."), F.lit("/")), path), r"[^\p{L}\p{N}-]+")
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """``tokens`` and ``key`` (the rarest of them) of every combination that goes with a block.

    ``labelled`` has ``tokens`` and ``blocked``. A combination is left out if
    part of it is a rule already. Without labelled rows there are no rules.
    """
    items = labelled.select(F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(BLOCKED))))
                            .otherwise(F.col("tokens")).alias("items"))
    support = min(1.0, max(LEAST_SUPPORT, LEAST_PAGES / max(items.count(), 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=LEAST_CONFIDENCE).fit(items)
    rules = model.associationRules.filter(F.col("consequent") == F.array(F.lit(BLOCKED))).select(
        F.array_sort("antecedent").alias("tokens"))
    single = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    keyed = rules.select("tokens", F.explode("tokens").alias("_t")).join(single, F.col("_t") == F.col("token"))
    keyed = keyed.groupBy("tokens").agg(F.min(F.struct("freq", "_t")).alias("least")).select("tokens", F.col("least._t").alias("key"))
    shorter = keyed.select(F.col("tokens").alias("_part"), F.col("key").alias("_key"))
    spread = keyed.select("tokens", F.explode("tokens").alias("_t"))
    covered = spread.join(shorter, F.col("_t") == F.col("_key")).filter(
        (F.size("_part") < F.size("tokens")) & (F.size(F.array_except("_part", "tokens")) == 0))
    return keyed.join(covered.select("tokens").distinct(), "tokens", "left_anti")


def judge_urls(pages: DataFrame, rules=STATED_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rule`` is the stated rule that fits, or null; then the mined rules decide,
    and without a match the page is allowed. Null URLs and URLs without ``://``
    have an empty host and path and are allowed. Repeated rows are judged alike.
    """
    host, path = split_url("url")
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = split.withColumn("stated", stated_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path")))
    labelled = judged.filter("stated is not null").select("tokens", (F.col("stated.verdict") == "block").alias("blocked"))
    mined = mine_rules(labelled).select(F.col("tokens").alias("needed"), "key")
    open_ = judged.filter("stated is null").select("tokens").distinct()
    blocked = open_.select("tokens", F.explode("tokens").alias("token")).join(mined, F.col("token") == F.col("key")).filter(
        F.size(F.array_except("needed", "tokens")) == 0).select(F.col("tokens").alias("_tokens")).distinct()
    found = judged.join(blocked, F.col("stated").isNull() & (F.col("tokens") == F.col("_tokens")), "left")
    return found.select("page_id", "host", "path", F.col("stated.rule").alias("rule"), F.coalesce(
        "stated.verdict", F.when(F.col("_tokens").isNotNull(), "block").otherwise("allow")).alias("verdict"))


def url_report(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, stated rule and verdict of every page."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))
