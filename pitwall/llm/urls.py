"""Allow or block urls: by rules where one fits, else by boosted trees on the url's form.

The urls that a rule decides are the labelled ones that the trees learn from. Everything here
is DataFrame functions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir, materialize_table
from pitwall.sources.tables import read_table

# (verdict, host and path) of the standing rules.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# Labelled urls that train the trees at most, about; chosen by hash.
TRAINING_ROWS = 50_000

FEATURES = ("length", "host_length", "labels", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked",
            "suffix_share")


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else null. A rule fits its host and
    all subdomains if the path starts with the rule's."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Features that need nothing but the url."""
    url = F.coalesce(url, F.lit(""))
    length = F.length(url)
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (
        length - F.length(F.replace(url, c, F.lit("")))) / F.greatest(length, F.lit(1)))
    return {
        "length": length,
        "host_length": F.length(host),
        "labels": F.size(F.split(host, r"\.")),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)),
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.length(F.regexp_replace(url, r"(?s)^[^?]*|#.*$|[^=]", "")),
    }


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
                training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Judge every url of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (null where none fits), verdict (``allow`` or
    ``block``) and block_score, the trees' probability of ``block`` (null where a rule
    decided). Null urls, and urls without ``://``, have an empty host and path and are
    judged by the trees. If the rules decide only one way, or fit no url, the rest get that
    verdict, or ``allow``. Other columns are ignored.

    ``suffix_blocked`` and ``suffix_share`` are statistics of the last part of the host over
    all labelled urls: the share of them that is blocked, smoothed to the overall share, and
    the suffix's own share of urls.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "found.rule", "found.verdict", F.substring_index("host", ".", -1).alias("suffix"),
        *[c.cast("double").alias(k) for k, c in lexical_features(F.col("url"), F.col("host"), F.col("path")).items()])
    table = materialize_table(parsed, "url-features")
    blocked = F.when(F.col("verdict") == "block", 1.0).when(F.col("verdict").isNotNull(), 0.0)
    totals = table.agg(F.count("verdict").alias("n"), F.avg(blocked).alias("share"), F.count(F.lit(1)).alias("rows")).first()
    result = ["page_id", "host", "path", "rule"]
    if not totals["n"] or totals["share"] in (0.0, 1.0):
        only = "block" if totals["share"] == 1.0 else "allow"
        return table.select(*result, F.coalesce("verdict", F.lit(only)).alias("verdict"),
                            F.lit(None).cast("double").alias("block_score"))
    suffixes = table.groupBy("suffix").agg(
        ((F.coalesce(F.sum(blocked), F.lit(0.0)) + 10 * totals["share"]) / (F.count("verdict") + 10)).alias("suffix_blocked"),
        (F.count(F.lit(1)) / totals["rows"]).alias("suffix_share"))
    ready = table.join(suffixes, "suffix")
    chosen = F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(totals["n"] // training_rows + 1)) == 0
    sample = ready.where("verdict is not null").where(chosen).select(blocked.alias("label"), *FEATURES)
    trees = GBTClassifier(maxIter=20, maxDepth=4, seed=5, checkpointInterval=10)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(sample)
    rest = model.transform(ready.where("verdict is null"))
    score = vector_to_array("probability")[1]
    return table.where("verdict is not null").select(
        *result, "verdict", F.lit(None).cast("double").alias("block_score")).unionByName(
        rest.select(*result, F.when(score >= 0.5, "block").otherwise("allow").alias("verdict"), score.alias("block_score")))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts for the urls of all landed pages under the standing rules."""
    return judged_urls(read_table(spark, base_dir, "pages"))
