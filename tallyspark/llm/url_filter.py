"""Allow or block web addresses: listed rules first, boosted trees on lexical features for the rest.

Everything runs as column expressions and Spark's own tree learner; no Python
sees a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_corpus, small_or_shuffled, stored

FEATURES = ["url_length", "host_length", "host_parts", "path_depth", "digit_ratio", "entropy", "parameters",
            "hyphens", "suffix_share", "suffix_blocked"]
#: (rule, verdict). A rule is a host, which covers its subdomains, and the start of a path.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL; both empty for null or where ``://`` is missing."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null for both where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(slash + rule_path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how an address is written."""
    url = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda text, char: F.length(text) - F.length(F.replace(text, F.lit(char)))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return {
        "url_length": F.length(url), "host_length": F.length(host), "host_parts": count(host, ".") + 1,
        "path_depth": count(path, "/"), "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "entropy": entropy, "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")), "hyphens": count(host, "-"),
    }


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", train_rows: int = 200_000,
               trees: int = 12, depth: int = 4, seed: int = 17) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to each page.

    The longest fitting rule decides. Other addresses go to gradient-boosted
    trees, trained with the addresses that the rules block as one class and
    all others as the other, on a sample of about ``train_rows`` addresses.
    The statistics of host suffixes cover every row and every suffix; one seen
    once or twice counts as blocked as often as all addresses, since its own
    share would only repeat the class to be learnt. Where nothing is blocked,
    or everything, the trees have nothing to tell apart: without a rule,
    ``allow`` is the verdict. Null and malformed addresses are judged like an
    empty one, and repeated rows alike. Columns of ``pages`` with the names of
    those added are replaced.
    """
    pages = pages.drop(*({"host", "path", "rule", "verdict"} - {url}))
    host, path = host_and_path(F.col(url))
    rule, verdict = matching_rule(F.col("_host"), F.col("_path"), rules)
    judged = pages.withColumns({"_host": host, "_path": path}).withColumns({"_rule": rule, "_listed": verdict})
    judged = judged.withColumns({"_suffix": F.substring_index("_host", ".", -1),
                                 "_blocked": (F.coalesce("_listed", F.lit("")) == "block").cast("double")})
    rows, blocked = judged.agg(F.count(F.lit(1)), F.sum("_blocked")).first()
    decided = judged.withColumn("_says", F.lit("allow"))
    if rows and 0 < blocked < rows:
        suffixes = stored(judged.groupBy("_suffix").agg(F.count(F.lit(1)).alias("_n"), F.avg("_blocked").alias("_share"))
                          .select("_suffix", (F.col("_n") / rows).alias("suffix_share"),
                                  F.when(F.col("_n") > 2, F.col("_share")).otherwise(blocked / rows).alias("suffix_blocked")), "suffixes")
        described = (judged.join(small_or_shuffled(suffixes, 100), "_suffix")
                     .withColumns(lexical_features(F.col(url), F.col("_host"), F.col("_path"))))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(described)
        sample = vectors.where(F.pmod(F.xxhash64(F.lit(seed), F.col(url)), F.lit(1_000_000)) < 1e6 * train_rows / rows)
        sample = sample.select("_features", "_blocked")
        if sample.agg(F.countDistinct("_blocked")).first()[0] == 2:
            learner = GBTClassifier(featuresCol="_features", labelCol="_blocked", predictionCol="_guess", maxIter=trees,
                                    maxDepth=depth, seed=seed, checkpointInterval=-1)
            decided = (learner.fit(sample).transform(vectors)
                       .withColumn("_says", F.when(F.col("_guess") == 1, "block").otherwise("allow")))
    return decided.select(*pages.columns, F.col("_host").alias("host"), F.col("_path").alias("path"),
                          F.col("_rule").alias("rule"), F.coalesce("_listed", "_says").alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages may enter the corpus, by address alone."""
    pages = read_corpus(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
