"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes (spark, docs, tables folder) and works on all rows that the one
before it kept. ``run`` writes every stage's result as Parquet and reads it again,
so a lost executor never costs more than one stage.

Nulls, empty texts and repeated rows are treated as the stages' modules state. Texts
that a stage cuts have their length in ``n_chars`` corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesaflow.llm.benchmarks import remove_passages
from pesaflow.llm.jaccard import keep_one_of_each
from pesaflow.llm.passages import remove_repeated
from pesaflow.llm.pieces import encode_texts, read_model
from pesaflow.llm.repetition import keep_unrepetitive
from pesaflow.session import new_run_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """Set ``n_chars``, where there is one, to the length that the text has now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return keep_unrepetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of documents that share 80 percent of their five-word n-grams."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that another document has already."""
    return _recounted(remove_repeated(docs))


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items."""
    return _recounted(remove_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts: ids, and whether they decode to the same text."""
    return encode_texts(docs, read_model(), keep=[c for c in docs.columns if c not in ("text", "ids", "exact")])


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; return the last one's result."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
