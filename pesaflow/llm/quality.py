"""A text quality classifier whose model is a short list of readable rules.

Small decision trees are fitted to labelled documents, described by statistics of
their whole texts. Every path through a tree is a rule: a few comparisons joined
by "and". A logistic regression with an L1 penalty then weighs the rules and drops
most. What is left becomes a plain column expression, so scoring needs no model.

Null and empty texts have all statistics at 0 and are scored like any other.
Labelled ids without a document, and null labels, are left out; a repeated id
counts as often as it occurs. With labels of one kind only, every score is that
kind's share.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .blocks import Block, blocks, map_texts, mix

STATISTICS = (
    "log_words", "word_length", "line_words", "upper_share", "digit_share", "mark_share", "exclamation_share",
    "symbol_share", "bar_share", "distinct_share", "echo_share", "long_word_share",
)
TREES = 12
DEPTH = 3
#: Weight of the penalty that removes rules.
PENALTY = 0.002


def _bytes_in(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


_UPPER, _DIGITS = _bytes_in(bytes(range(65, 91))), _bytes_in(b"0123456789")
_MARKS, _SYMBOLS = _bytes_in(b".,;:?!'\"()-"), _bytes_in(b"#*$%&|<>{}[]\\/@^~=+_")


def _block_statistics(block: Block) -> np.ndarray:
    starts, ends = block.word_bounds
    row, rows = block.word_row, block.rows
    words, size = np.maximum(block.n_words, 1), np.maximum(np.diff(block.offsets), 1)
    _, first = np.unique(mix(block.word_hash + row.astype(np.uint64)), return_index=True)
    echo = np.zeros(len(row), bool)
    echo[1:] = (block.word_hash[1:] == block.word_hash[:-1]) & (row[1:] == row[:-1])

    def share(table: np.ndarray) -> np.ndarray:
        return block.count(table[block.data]) / size

    return np.stack([
        np.log1p(block.n_words), np.bincount(row, ends - starts, rows) / words, block.n_words / (block.count(block.data == 10) + 1),
        share(_UPPER), share(_DIGITS), share(_MARKS), share(_bytes_in(b"!")), share(_SYMBOLS), share(_bytes_in(b"|")),
        np.bincount(row[first], minlength=rows) / words, np.bincount(row, echo, rows) / words, np.bincount(row, ends - starts > 20, rows) / words,
    ])


def _statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    parts = [_block_statistics(b) for b in blocks(texts)]
    return dict(zip(STATISTICS, np.concatenate(parts, axis=1) if parts else np.zeros((len(STATISTICS), 0)), strict=True))


def text_statistics(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per document: the statistics that rules compare."""
    return map_texts(docs, _statistics, [(name, "double") for name in STATISTICS], text, [id_column])


@dataclass(frozen=True)
class Rule:
    """Comparisons (statistic, at most or above, limit) that must all hold."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, at_most, limit in self.conditions:
            out = out & (F.col(name) <= limit if at_most else F.col(name) > limit)
        return out


def _paths(tree: str) -> Iterator[Rule]:
    """The rules in a tree's printed form, which indents each comparison by its depth."""
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in tree.splitlines():
        words = line.replace("(", " ").replace(")", " ").split()
        if words[:1] in (["If"], ["Else"]):
            depth = len(line) - len(line.lstrip())
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(words[2])], words[3] == "<=", float(words[4])))]
            yield Rule(tuple(sorted({c for _, c in path})))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; their sum and the intercept give the log odds of a good text."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.column(), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, label: str = "quality") -> RuleModel:
    """Fit trees to the statistics, take their paths as rules, and weigh these with an L1 penalty."""
    rows = labelled.select(*STATISTICS, F.col(label).cast("double").alias("label")).dropna()
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        share = min(max((good or 0) / n, 1e-6), 1 - 1e-6) if n else 0.5
        return RuleModel(float(np.log(share / (1 - share))), ())
    balanced = rows.withColumn("weight", F.when(F.col("label") == 1, n / (2 * good)).otherwise(n / (2 * (n - good))))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(balanced)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, weightCol="weight", featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree.toDebugString)}, key=lambda r: r.conditions)
    flags = balanced.select("label", "weight", F.array(*[r.column().cast("double") for r in rules]).alias("flags"))
    held = flags.select("label", "weight", array_to_vector(F.col("flags")).alias("features"))
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=40, weightCol="weight", standardization=False).fit(held)
    return RuleModel(float(model.intercept), tuple((r, float(w)) for r, w in zip(rules, model.coefficients, strict=True) if w))


def is_held_out(id_column: str = "doc_id") -> Column:
    """A third of the documents, by their id, is never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn quality from ``labels``, then score every document's text."""
    path = f"{new_run_dir(spark, 'quality')}/{uuid.uuid4().hex}"
    text_statistics(spark.read.parquet(f"{tables_dir}/documents.parquet")).write.parquet(path)
    statistics = spark.read.parquet(path)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = fit_rules(statistics.where(~is_held_out()).join(labels, "doc_id"))
    return statistics.select("doc_id", is_held_out().alias("held_out"), model.score().alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
