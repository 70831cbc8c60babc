"""The dashboard kept current while daily summary batches stream in.

A streaming aggregate keeps one running total per provider in the state store
(at most one key per provider, however long it runs). After each micro-batch
the complete totals are turned into the six dashboard rows and published as a
snapshot folder named by batch id and write attempt; a batch replayed after a
restart adds a second, identical attempt, and readers take the first.
The checkpoint makes a restarted job resume where it stopped. No watermark is
set, so batches arriving late for days inside the period are always counted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import periods
from ..operators.filters import filter_day_range
from ..operators.totals import MEASURES, fill_missing_providers, measure_columns
from ..plans.dashboard import DASHBOARD_COLUMNS, dashboard_from_totals
from ..plans.ingest import ingest_daily_frame
from ..storage import save
from .ingest import daily_stream


def _snapshots(out: str) -> str:
    return f"{out.rstrip('/')}/snapshots"


def start_live_dashboard(
    spark: SparkSession,
    source: str,
    out: str,
    start: str | dt.date,
    end: str | dt.date,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the live dashboard over daily summary files arriving in ``source`` (folder or glob)."""
    lo, hi = periods.period(start, end)
    rows = filter_day_range(ingest_daily_frame(daily_stream(spark, source)).rows, lo, hi)
    running = rows.select("provider", *measure_columns(rows)).groupBy("provider").agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )
    snapshots = _snapshots(out)

    def publish(totals: DataFrame, batch_id: int) -> None:
        board = dashboard_from_totals(fill_missing_providers(totals, MEASURES))
        save(board.coalesce(1).write, f"{snapshots}/batch={batch_id:012d}/attempt=a{uuid.uuid4().hex}")

    writer = (
        running.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_live_dashboard(spark: SparkSession, out: str) -> DataFrame:
    """The most recently published dashboard snapshot."""
    snapshots = _snapshots(out)
    # Listing the snapshot folders reads no file contents; only the latest batch is then read.
    listed = spark.read.format("binaryFile").load(snapshots).select("batch", "attempt")
    latest = listed.agg(F.max("batch")).first()[0]
    first_attempt = listed.where(F.col("batch") == latest).agg(F.min("attempt")).first()[0]
    return spark.read.parquet(f"{snapshots}/batch={latest:012d}/attempt={first_attempt}").select(*DASHBOARD_COLUMNS)
