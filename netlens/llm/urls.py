"""Filtering of web addresses by host rules and a model of their form.

Rules allow or block a host and its subdomains below a path. Addresses that
no rule fits are judged by gradient-boosted trees over lexical features, which
learn from the addresses that the rules do fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
TRAINING_URLS = 20_000
TREES = 10
DEPTH = 4
FEATURES = ("url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "host_digit_ratio",
            "sign_ratio", "entropy", "parameters", "last_segment", "suffix_blocked", "suffix_seen")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for a null url or one without ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(found(1), UPPER, LOWER), found(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct (verdict, rule), or null."""
    choice = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        choice = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
                        ).otherwise(choice)
    return choice


def entropy(value: Column) -> Column:
    """Shannon entropy of a string's characters in bits; 0 for an empty one."""
    size = F.greatest(F.length(value), F.lit(1)).cast("double")
    share = lambda c: (F.length(value) - F.length(F.replace(value, c, F.lit("")))) / size
    different = F.filter(F.array_distinct(F.split(value, "")), lambda c: c != "")
    return F.aggregate(different, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the features that need no statistics."""
    url = F.coalesce("url", F.lit(""))
    count = lambda value, pattern: F.length(F.regexp_replace(value, pattern, "")).cast("double")
    ratio = lambda part, whole: part / F.greatest(F.length(whole), F.lit(1))
    return urls.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "depth": count(F.col("path"), "[^/]"),
        "labels": count(F.col("host"), r"[^.]"),
        "digit_ratio": ratio(count(url, "[^0-9]"), url),
        "host_digit_ratio": ratio(count(F.col("host"), "[^0-9]"), F.col("host")),
        "sign_ratio": ratio(count(url, "[A-Za-z0-9]"), url),
        "entropy": entropy(url),
        "parameters": count(url, "[^=]"),
        "last_segment": F.length(F.substring_index("path", "/", -1)).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               training_urls: int = TRAINING_URLS) -> DataFrame:
    """host, path, rule, verdict and block_score for every row of ``pages`` (page_id, url).

    The model learns from at most ``training_urls`` addresses with a rule, chosen by a
    hash of the address. Where these hold only one verdict, or there are none, the rest
    get that verdict, or ``allow``, and block_score is null. A null url has an empty host and path and is judged
    by the model. Repeated rows are all kept; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    ruled = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
             .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    judged = lexical_features(ruled)

    sample = (judged.where("fit is not null").orderBy(F.xxhash64("url"), "url").limit(training_urls)
              .withColumn("label", (F.col("fit.verdict") == "block").cast("double")))
    stats = sample.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("seen")).collect()
    blocked, seen = sum(r.blocked for r in stats), sum(r.seen for r in stats)
    if blocked in (0, seen):
        return ruled.select("page_id", "host", "path", "fit.rule", F.coalesce(
            "fit.verdict", F.lit("block" if blocked else "allow")).alias("verdict"),
            F.lit(None).cast("double").alias("block_score"))

    # The share blocked among the sample's addresses under the same last host label, drawn to the overall share.
    # At most as many labels as sampled addresses.
    known = F.broadcast(pages.sparkSession.createDataFrame(
        [(r.suffix, (r.blocked + blocked / seen) / (r.seen + 1), float(r.seen)) for r in stats],
        "suffix string, suffix_blocked double, suffix_seen double"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    vectors = lambda df: assembler.transform(
        df.join(known, "suffix", "left").fillna({"suffix_blocked": blocked / seen, "suffix_seen": 0.0}))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, cacheNodeIds=False).fit(
        vectors(sample).select("features", "label"))
    risk = vector_to_array("probability")[1]
    return model.transform(vectors(judged)).select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.verdict", F.when(risk >= 0.5, "block").otherwise("allow")).alias("verdict"),
        risk.alias("block_score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the address of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
