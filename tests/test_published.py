"""Jobs give the same answers on the published canonical tables as on the raw sources."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pesaflow import jobs
from pesaflow.operators.filters import filter_provider, transactions_in_period
from pesaflow.plans.dashboard import dashboard
from pesaflow.plans.ingest import load_all_sources, read_published
from pesaflow.sources.tables import TableFolder


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_published_tables_answer_like_the_sources(spark, odd_tables, scratch):
    result = load_all_sources(spark, TableFolder(odd_tables), scratch)
    counts = {(r.source_table, r.provider): r for r in result.counts.collect()}
    assert len(counts) == 12 and all(r.rows_read == r.rows_loaded + r.rows_quarantined for r in counts.values())
    published = read_published(spark, scratch)
    assert bag(dashboard(published.daily, "2024-01-22", "2024-02-04")) == bag(jobs.dashboard(spark, odd_tables))
    search = transactions_in_period(filter_provider(published.transactions, "Tigo"), "2024-01-22", "2024-02-04")
    expected = jobs.transactions_in_period(spark, odd_tables)
    assert bag(search.select(*expected.columns)) == bag(expected)
    plan = search.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(search._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(provider" in plan and "Tigo" in plan
    assert "GreaterThanOrEqual(transaction_date,20240122000000)" in plan


def test_second_load_replaces_the_published_version(spark, small_tables, scratch):
    first = load_all_sources(spark, TableFolder(small_tables), scratch)
    second = load_all_sources(spark, TableFolder(small_tables), scratch)
    assert first.version != second.version
    published = read_published(spark, scratch)
    assert published.daily.count() == spark.read.parquet(second.daily).count()
    assert published.transactions.where(F.col("provider") == "TTCL").count() > 0


def test_a_load_stopped_before_publishing_leaves_the_old_version(spark, small_tables, odd_tables, scratch, monkeypatch):
    from pesaflow.plans import ingest

    first = load_all_sources(spark, TableFolder(small_tables), scratch)
    before = bag(read_published(spark, scratch).daily)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(ingest, "_publish", stopped)
    with pytest.raises(RuntimeError):
        load_all_sources(spark, TableFolder(odd_tables), scratch)
    assert ingest.published_version(spark, scratch) == first.version
    assert bag(read_published(spark, scratch).daily) == before
