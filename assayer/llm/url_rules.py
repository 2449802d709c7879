"""Judge page addresses by given rules, and by rules mined from what those block.

Given rules name a host and the start of a path.  For all other addresses, the
library mines which combinations of address tokens go with blocked pages, keeps
rules with enough support and confidence, and finds those that fit an address
through an index from token to rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Verdict, host (with its subdomains) and start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SUPPORT = 0.001
CONFIDENCE = 0.8
_BLOCKED = "blocked"


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its host and path, the rule that fits and the verdict."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), RULES)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]],
               support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Every page with host, path, rule (null if none fits) and verdict.

    Of the rules that fit, the longest wins.  Where none fits, the verdict is
    block if a mined rule fits, else allow.  An address that is null or has no
    ``://`` has an empty host and path.  ``support`` is the least share of all
    addresses that a mined rule must fit, ``confidence`` the least share of
    those that the given rules block.  Rows that share a page_id are judged each.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(coalesce(url, ''), locate('://', coalesce(url, '')) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    known = (pages.select("page_id", url.alias("url"), F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
                          F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))
             .withColumn("given", _longest(rules))
             .select("page_id", "host", "path", F.col("given.rule").alias("rule"), F.col("given.verdict").alias("given"))
             .withColumn("tokens", _tokens()))
    addresses = known.groupBy("tokens").agg(F.count("*").alias("pages"))
    mined = mined_rules(known, support, confidence)
    index = mined.select("rule_id", F.size("antecedent").alias("needed"), F.explode("antecedent").alias("token"))
    blocked = (addresses.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .groupBy("tokens", "rule_id", "needed").count().where("count = needed").select("tokens").distinct()
               .withColumn("mined", F.lit("block")))
    return known.join(blocked, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", "mined", F.lit("allow")).alias("verdict"))


def mined_rules(known: DataFrame, support: float, confidence: float) -> DataFrame:
    """Token combinations that go with blocked addresses: rule_id, antecedent, confidence."""
    baskets = known.select(F.when(F.col("given") == "block", F.array_append("tokens", F.lit(_BLOCKED)))
                           .otherwise(F.col("tokens")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    return (rules.where(F.col("consequent") == F.array(F.lit(_BLOCKED)))
            .select(F.monotonically_increasing_id().alias("rule_id"), "antecedent", "confidence"))


def _longest(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The verdict and text of the longest rule that fits host and path."""
    fitting = F.lit(None)
    for verdict, host, path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        fitting = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _tokens() -> Column:
    """The labels of the host, from its end, and the first folder of the path."""
    labels = F.reverse(F.split("host", r"\."))
    return F.array_sort(F.array_distinct(F.concat(
        F.transform(labels, lambda label, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), label)),
        F.array(F.concat(F.lit("folder:"), F.regexp_extract("path", r"^/([^/]*)/", 1))))))
