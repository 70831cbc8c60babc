"""The scheduled run of everything: split input, stops and repeats give what one run gives."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pesaflow import jobs
from pesaflow.plans import nightly
from pesaflow.sources.tables import TableFolder

TABLES = ["daily_reports", "charges", "staff_requests", "airtel_transactions", "halotel_transactions", "zantel_transactions", "ttcl_transactions", "vodacom_transactions", "tigo_transactions"]


def bag(rows):
    return Counter(map(tuple, rows.collect()))


def results(spark, root):
    tables = nightly.published(spark, root)
    own = [getattr(tables, name)() for name in ("transactions", "transactions_quarantine", "daily", "daily_quarantine")]
    return [bag(rows) for rows in own + [spark.read.parquet(f"{root}/{name}/run={tables.runs[-1]}") for name in ("staffs", "staff_logins", "dashboard", "reports", "reconciliation")]]


def test_split_input_and_a_stop_change_nothing(spark, small_tables, scratch, monkeypatch):
    whole, split, sources = f"{scratch}/whole", f"{scratch}/split", f"{scratch}/sources"
    counts = {r["result"]: r["records"] for r in jobs.nightly_update(spark, small_tables, folder=whole).collect()}
    expected = results(spark, whole)
    assert list(counts.values()) == [sum(rows.values()) for rows in expected]
    assert expected[0] == bag(jobs.ingest_transactions(spark, small_tables)) and expected[6] == bag(jobs.dashboard(spark, small_tables))
    assert expected[4] == bag(jobs.apply_staff_requests(spark, small_tables)) and expected[8] == bag(jobs.reconcile_daily_reports(spark, small_tables))

    for name in ("staffs", "staff_logins"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{sources}/{name}.parquet")
    middle = spark.read.parquet(f"{small_tables}/staff_requests.parquet").select(F.percentile_approx("submitted_at", 0.5)).first()[0]
    for part in (0, 1):
        for name in TABLES:
            rows = spark.read.parquet(f"{small_tables}/{name}.parquet")
            # Requests come in their order; all else is dealt at random. Charges may come before or after their transactions.
            chosen = (F.col("submitted_at") > middle).cast("int") if name == "staff_requests" else F.pmod(F.xxhash64(*rows.columns), F.lit(2))
            rows.where(chosen == part).write.mode("append").parquet(f"{sources}/{name}.parquet")
        if part:
            # Stopped when all is written, just before it is published.
            with monkeypatch.context() as patch:
                patch.setattr(nightly, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
                before = nightly.published(spark, split).runs
                with pytest.raises(KeyboardInterrupt):
                    nightly.run_update(spark, TableFolder(sources), split, jobs.START, jobs.END)
                assert nightly.published(spark, split).runs == before
        assert nightly.run_update(spark, TableFolder(sources), split, jobs.START, jobs.END)
    assert nightly.run_update(spark, TableFolder(sources), split, jobs.START, jobs.END) is None
    assert results(spark, split) == expected
