"""Invariants over the sample tables: totals add up, choices compose, layout does not matter."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pesaflow import jobs
from pesaflow import providers as reg
from pesaflow.functions.labels import magnitude_label
from pesaflow.plans.dashboard import dashboard
from pesaflow.plans.ingest import ingest_daily
from pesaflow.plans.reports import reports
from pesaflow.sources.tables import TableFolder


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def daily(spark, small_tables):
    return ingest_daily(spark, TableFolder(small_tables).path("daily_reports")).rows


def test_reports_add_up_to_dashboard_and_market(daily):
    board = {r.provider: r for r in dashboard(daily, "2024-01-01", "2024-03-31").collect()}
    rows = reports(daily, "All", None, "2024-01-01", "2024-03-31").rows.collect()
    for p, r in board.items():
        types = [t for t in rows if t.report == "type" and t.provider == p]
        assert sum(t.transactions or 0 for t in types) == r.transactions
        assert sum(t.amount or 0 for t in types) == r.amount
        assert sum(t.fee or 0 for t in types) == r.fee
    market = next(iter(board.values()))
    assert sum(r.transactions for r in board.values()) == market.market_transactions
    assert sum(r.amount for r in board.values()) == market.market_amount
    assert sum(r.transaction_share for r in board.values()) == pytest.approx(100.0)


def test_all_equals_union_of_single_providers(spark, small_tables, daily):
    every = bag(jobs.search_transactions(spark, small_tables, "All").drop("sn"))
    parts = Counter()
    for p in reg.LABELS:
        parts += bag(jobs.search_transactions(spark, small_tables, p).drop("sn"))
    assert every == parts
    all_reports = bag(reports(daily, "All", None, "2024-01-22", "2024-02-04").rows)
    single = Counter()
    for p in reg.LABELS:
        single += bag(reports(daily, p, None, "2024-01-22", "2024-02-04").rows)
    assert all_reports == single


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, daily):
    base = bag(dashboard(daily, "2024-01-22", "2024-02-04"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for parts, tz in ((1, "UTC"), (13, "America/New_York"), (3, "Asia/Tokyo")):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert bag(dashboard(daily.repartition(parts), "2024-01-22", "2024-02-04")) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_search_numbering_does_not_depend_on_partitioning(spark, small_tables):
    a = bag(jobs.search_transactions(spark, small_tables))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = bag(jobs.search_transactions(spark, small_tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def _python_label(n: float) -> str:
    import math

    suffixes = ["", " K", " M", " B", " T"]
    i = max(0, min(4, int(math.floor(0 if n == 0 else math.log10(abs(n)) / 3))))
    return "{:0.2f}{}".format(n / 10 ** (3 * i), suffixes[i])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e17, max_value=1e17, allow_nan=False), min_size=1, max_size=50))
def test_magnitude_labels_match_python_formatting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n double")
    got = [r[0] for r in df.select(magnitude_label("n")).collect()]
    assert got == [_python_label(v) for v in values]
