"""URL filters: written rules first, a small learned model for every address they don't cover.

A rule names a host with all its subdomains and the start of a path, and allows or
blocks; the longest that fits decides. For other addresses, a logistic regression
on hashed character n-grams of host and path decides. It is trained from a small
table of labelled addresses.

An address is read as ``scheme://host/path?query#fragment``. Null, and text without
``://``, has an empty host and path, fits no rule and is judged by the model like
any other. Repeated addresses get the same verdict. Without labels of both kinds,
the only kind, or else "allow", is the verdict for all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAMS = (3, 4, 5)
FEATURES = 1 << 14
#: Different labelled addresses that a model is trained from at most.
TRAINING_URLS = 5_000


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_and_path(url: str | Column = "url") -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty if there is none."""
    url = F.col(url) if isinstance(url, str) else url
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def decided_by_rules(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _ngrams(part: str, n: int) -> Column:
    """The character n-grams of ``host`` or ``path`` with its ends marked, each named after its part."""
    framed = F.concat(F.lit("^"), F.col(part), F.lit("$"))
    last = F.length(framed) - n + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.concat(F.lit(part), F.substring(framed, i, F.lit(n))))


def _features(urls: DataFrame) -> DataFrame:
    """Add the hashed n-grams of ``host`` and ``path``."""
    grams = F.concat(*[_ngrams(part, n) for part in ("host", "path") for n in NGRAMS])
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(urls.withColumn("grams", grams)).drop("grams")


def train_url_filter(labelled: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Train from rows of ``host``, ``path`` and ``verdict``; the result adds ``judged`` to rows of ``host`` and ``path``."""
    known = labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")).dropna().distinct()
    few = known.orderBy(F.xxhash64("host", "path")).limit(TRAINING_URLS).cache()
    kinds = {label: n for label, n in few.groupBy("label").count().collect()}
    if len(kinds) < 2:
        few.unpersist()
        only = "block" if 1.0 in kinds else "allow"
        return lambda urls: urls.withColumn("judged", F.lit(only))
    total = sum(kinds.values())
    weight = F.when(F.col("label") == 1, total / (2 * kinds[1.0])).otherwise(total / (2 * kinds[0.0]))
    model = LogisticRegression(regParam=0.01, maxIter=30, weightCol="weight", predictionCol="prediction").fit(_features(few).withColumn("weight", weight))
    few.unpersist()
    return lambda urls: model.transform(_features(urls)).withColumn("judged", F.when(F.col("prediction") == 1, "block").otherwise("allow")).drop("features", "rawPrediction", "probability", "prediction")


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, labelled: DataFrame | None = None, url: str = "url", id_column: str = "page_id") -> DataFrame:
    """Per page: ``host``, ``path``, the deciding ``rule`` or null, and the ``verdict``.

    Without ``labelled`` (``url``, ``verdict``), the addresses that rules decide serve as the labelled table.
    """
    host, path = host_and_path(pages[url])
    read = pages.select(pages[id_column].alias(id_column), host.alias("host"), path.alias("path"))
    name, verdict = decided_by_rules(F.col("host"), F.col("path"), rules)
    ruled = read.withColumns({"rule": name, "verdict": verdict})
    if labelled is None:
        examples = ruled.where(F.col("rule").isNotNull())
    else:
        host, path = host_and_path(labelled["url"])
        examples = labelled.select(host.alias("host"), path.alias("path"), "verdict")
    judged = train_url_filter(examples)(ruled)
    return judged.select(id_column, "host", "path", "rule", F.coalesce("verdict", "judged").alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every address of ``pages``."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
