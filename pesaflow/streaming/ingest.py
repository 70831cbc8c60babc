"""Continuous ingestion of arriving feed and daily summary files.

Each source is a file stream with the layout's fixed schema. The checkpoint
records which source files were taken in which micro-batch and the file sink's
commit log records which output files belong to committed batches, so a
stopped and restarted job neither loses nor repeats a row. Feed rows go to one
sink partitioned by load status and provider, so every arriving file is read
once; daily summary rows likewise, keeping ``source`` and ``tdate`` so that
quarantined rows keep their original columns. Readers read the sink root
(which applies its commit log) and filter on the status. No watermark is set: late or out-of-order rows are always kept.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import providers as reg
from ..functions.keys import day_from_tdate
from ..plans.ingest import DAILY_COLUMNS, TXN_COLUMNS, TXN_QUARANTINE_COLUMNS, ingest_transactions_frame
from ..schemas import DAILY_REPORTS, feed_schema
from ..sources.tables import normalize_transactions, provider_of_source


@dataclass(frozen=True)
class StreamTargets:
    """Where a streaming load writes: the canonical table, its quarantine and the checkpoints."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def feed_stream(spark: SparkSession, sources: Mapping[str, str], max_files_per_trigger: int = 100) -> DataFrame:
    """One provider-tagged stream over the feeds; ``sources`` maps provider label to a folder or glob."""
    parts = []
    for label, path in sources.items():
        provider = reg.by_label(label)
        raw = (
            spark.readStream.schema(feed_schema(provider))
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path)
        )
        normalized = normalize_transactions(raw, label)
        parts.append(normalized.select(F.lit(label).alias("provider"), *normalized.columns))
    return reduce(DataFrame.unionByName, parts)


def daily_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A stream of raw daily summary rows from a folder or glob of arriving files."""
    return spark.readStream.schema(DAILY_REPORTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def start_transaction_ingest(
    spark: SparkSession,
    sources: Mapping[str, str],
    targets: StreamTargets,
    available_now: bool = False,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Start the continuous feed load; returns its one query (table and quarantine together)."""
    ingested = ingest_transactions_frame(feed_stream(spark, sources))
    status = F.when(F.col("loaded"), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status")
    rows = ingested.typed.select(*TXN_COLUMNS, status)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status", "provider")
        .option("checkpointLocation", targets.checkpoint("transactions"))
        .queryName(f"transactions_{abs(hash(targets.root))}")
    )
    return [_trigger(writer, available_now, interval).start(targets.table)]


def start_daily_ingest(
    spark: SparkSession,
    source: str,
    targets: StreamTargets,
    available_now: bool = False,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Start the continuous daily summary load; returns its one query (table and quarantine together)."""
    raw = daily_stream(spark, source)
    typed = raw.select(*raw.columns, provider_of_source("source").alias("provider"), day_from_tdate("tdate").alias("day"))
    status = F.when(F.col("day").isNotNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status")
    writer = (
        typed.select(*typed.columns, status)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status")
        .option("checkpointLocation", targets.checkpoint("daily"))
        .queryName(f"daily_{abs(hash(targets.root))}")
    )
    return [_trigger(writer, available_now, interval).start(targets.table)]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")


def read_streamed_transactions(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """The canonical transactions written so far (committed batches only)."""
    rows = spark.read.parquet(targets.table).where(F.col("status") == F.lit("loaded"))
    return rows.withColumn("day", F.col("day").cast("date")).select(*TXN_COLUMNS)


def read_streamed_transaction_quarantine(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """The feed rows set aside so far for an invalid time (committed batches only)."""
    rows = spark.read.parquet(targets.table).where(F.col("status") == F.lit("quarantined"))
    return rows.select(*TXN_QUARANTINE_COLUMNS)


def read_streamed_daily(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """The canonical daily rows written so far (committed batches only)."""
    return spark.read.parquet(targets.table).where(F.col("status") == F.lit("loaded")).select(*DAILY_COLUMNS)


def read_streamed_daily_quarantine(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """The daily summary rows set aside so far for an invalid day, with their original columns."""
    rows = spark.read.parquet(targets.table).where(F.col("status") == F.lit("quarantined"))
    return rows.select(*DAILY_REPORTS.fieldNames(), "provider")


def feed_sources(tables_root: str) -> dict[str, str]:
    """Glob of each provider's feed files in a landing folder: ``<root>/<feed table>*.parquet``."""
    root = tables_root.rstrip("/")
    return {p.label: f"{root}/{p.feed_table}*.parquet" for p in reg.PROVIDERS}
