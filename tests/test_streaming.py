"""Continuous and incremental loads survive stops and restarts without loss or repeats."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pesaflow import providers as reg
from pesaflow.plans import incremental
from pesaflow.plans.dashboard import dashboard
from pesaflow.plans.ingest import ingest_daily, ingest_transactions
from pesaflow.sources.tables import TableFolder
from pesaflow.streaming import ingest as stream
from pesaflow.streaming.live_dashboard import read_live_dashboard, start_live_dashboard


def _land(spark, df, folder, name, part):
    """Write one arriving file of a table into a landing folder."""
    df.coalesce(1).write.parquet(f"{folder}/{name}_{part}.parquet")


def _halves(df):
    tagged = df.withColumn("__h", F.abs(F.xxhash64(*df.columns)) % 2)
    return tagged.where("__h = 0").drop("__h"), tagged.where("__h = 1").drop("__h")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="pesaflow-test-landing-", dir="/tmp")


def test_stream_ingest_transactions_across_restarts(spark, small_tables, landing, scratch):
    t = TableFolder(small_tables)
    feeds = {p.label: spark.read.parquet(t.path(p.feed_table)) for p in reg.PROVIDERS}
    for p in reg.PROVIDERS:
        first, _ = _halves(feeds[p.label])
        _land(spark, first, landing, p.feed_table, 1)
    targets = stream.StreamTargets(scratch)
    sources = stream.feed_sources(landing)
    stream.run_until_caught_up(stream.start_transaction_ingest(spark, sources, targets, available_now=True))
    for p in reg.PROVIDERS:
        _, second = _halves(feeds[p.label])
        _land(spark, second, landing, p.feed_table, 2)
    for _ in range(2):
        stream.run_until_caught_up(stream.start_transaction_ingest(spark, sources, targets, available_now=True))
    expected = ingest_transactions(spark, t)
    assert bag(stream.read_streamed_transactions(spark, targets)) == bag(expected.rows)
    assert bag(stream.read_streamed_transaction_quarantine(spark, targets)) == bag(expected.quarantine)


def test_stream_ingest_daily_and_live_dashboard(spark, odd_tables, landing, scratch):
    t = TableFolder(odd_tables)
    raw = spark.read.parquet(t.path("daily_reports"))
    first, second = _halves(raw)
    _land(spark, first, landing, "daily_reports", 1)
    targets = stream.StreamTargets(f"{scratch}/daily")
    board_out = f"{scratch}/board"
    source = f"{landing}/daily_reports*.parquet"
    stream.run_until_caught_up(stream.start_daily_ingest(spark, source, targets, available_now=True))
    stream.run_until_caught_up([start_live_dashboard(spark, source, board_out, "2024-01-22", "2024-02-04", available_now=True)])
    _land(spark, second, landing, "daily_reports", 2)
    stream.run_until_caught_up(stream.start_daily_ingest(spark, source, targets, available_now=True))
    stream.run_until_caught_up([start_live_dashboard(spark, source, board_out, "2024-01-22", "2024-02-04", available_now=True)])
    expected = ingest_daily(spark, t.path("daily_reports"))
    assert bag(stream.read_streamed_daily(spark, targets)) == bag(expected.rows)
    assert bag(stream.read_streamed_daily_quarantine(spark, targets)) == bag(expected.quarantine)
    assert bag(read_live_dashboard(spark, board_out)) == bag(dashboard(expected.rows, "2024-01-22", "2024-02-04"))


def test_incremental_load_takes_each_file_once(spark, small_tables, landing, scratch, monkeypatch):
    t = TableFolder(small_tables)
    sources = stream.feed_sources(landing)
    halves = {p.feed_table: _halves(spark.read.parquet(t.path(p.feed_table))) for p in reg.PROVIDERS}
    for name, (first, _) in halves.items():
        _land(spark, first, landing, name, 1)
    assert incremental.load_new_files(spark, sources, scratch).files_loaded == 6
    assert incremental.load_new_files(spark, sources, scratch).files_loaded == 0
    for name, (_, second) in halves.items():
        _land(spark, second, landing, name, 2)

    real_frame = incremental.literal_frame

    def stop_before_commit(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "literal_frame", stop_before_commit)
    with pytest.raises(RuntimeError):
        incremental.load_new_files(spark, sources, scratch)
    monkeypatch.setattr(incremental, "literal_frame", real_frame)
    assert incremental.load_new_files(spark, sources, scratch).files_loaded == 6
    expected = ingest_transactions(spark, t)
    assert bag(incremental.read_incremental_table(spark, scratch)) == bag(expected.rows)
    quarantine = incremental.read_incremental_table(spark, scratch, "quarantine")
    assert bag(quarantine.select(*expected.quarantine.columns)) == bag(expected.quarantine)
