"""Loads under awkward conditions: drifted files, arriving files, empty tables, overlapping runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pesaflow.functions.keys import compact_date_key
from pesaflow.plans import incremental, ingest, staff_store
from pesaflow.schemas import DAILY_REPORTS, STAFF_REQUESTS, feed_schema
from pesaflow.providers import by_label
from pesaflow.sources.tables import SchemaMismatch, TableFolder, scan_transactions

from .conftest import at, staff_frames


def _feed(spark, ids):
    rows = [(i, 20240101120000, "2557", None, None, "Send") for i in ids]
    return spark.createDataFrame(rows, feed_schema(by_label("Tigo"))).coalesce(1)


def test_a_drifted_file_is_held_back_until_it_is_corrected(spark, scratch):
    landing, warehouse = f"{scratch}/tigo.parquet", f"{scratch}/warehouse"
    _feed(spark, ["a"]).write.parquet(landing)
    _feed(spark, ["b"]).drop("customer_msisdn").write.mode("append").parquet(landing)
    with pytest.raises(SchemaMismatch, match="missing column customer_msisdn"):
        scan_transactions(spark, landing, "Tigo")
    run = incremental.load_new_files(spark, {"Tigo": landing}, warehouse)
    assert (run.files_loaded, run.files_held_back) == (1, 1)
    _feed(spark, ["b"]).write.mode("append").parquet(landing)
    assert incremental.load_new_files(spark, {"Tigo": landing}, warehouse).files_loaded == 1
    assert incremental.load_new_files(spark, {"Tigo": landing}, warehouse).files_loaded == 0
    assert sorted(r.transaction_id for r in incremental.read_incremental_table(spark, warehouse).collect()) == ["a", "b"]


def test_overlapping_incremental_runs_load_each_file_once(spark, scratch, monkeypatch):
    landing, warehouse = f"{scratch}/tigo.parquet", f"{scratch}/warehouse"
    _feed(spark, ["a"]).write.parquet(landing)
    write = incremental.write_ingested_transactions

    def overlapped(*args):
        monkeypatch.setattr(incremental, "write_ingested_transactions", write)
        incremental.load_new_files(spark, {"Tigo": landing}, warehouse)
        return write(*args)

    monkeypatch.setattr(incremental, "write_ingested_transactions", overlapped)
    incremental.load_new_files(spark, {"Tigo": landing}, warehouse)
    assert incremental.load_new_files(spark, {"Tigo": landing}, warehouse).files_loaded == 0
    assert incremental.read_incremental_table(spark, warehouse).count() == 1


@pytest.mark.parametrize("rows", [[], [("airtel", "2024-02-14", "Send", "P2P", 1, None, None)]])
def test_daily_table_without_a_valid_day(spark, scratch, rows):
    spark.createDataFrame(rows, DAILY_REPORTS).write.parquet(f"{scratch}/daily_reports.parquet")
    table, _, quarantined = ingest.run_ingest_daily(spark, TableFolder(scratch), f"{scratch}/out")
    assert ingest.read_daily_table(spark, table).count() == 0 and quarantined == len(rows)


def test_a_file_that_arrives_during_a_load_waits_for_the_next(spark, scratch, small_tables, monkeypatch):
    from pathlib import Path

    for path in Path(small_tables).glob("*.parquet"):
        if "transactions" in path.name or "daily_reports" in path.name:
            spark.read.parquet(str(path)).write.parquet(f"{scratch}/{path.name}")
    write = ingest.write_quarantine

    def arriving(*args):
        _feed(spark, ["late"]).write.mode("append").parquet(f"{scratch}/tigo_transactions.parquet")
        return write(*args)

    monkeypatch.setattr(ingest, "write_quarantine", arriving)
    counts = ingest.load_all_sources(spark, TableFolder(scratch), f"{scratch}/warehouse").counts
    assert counts.where("rows_read != rows_loaded + rows_quarantined").isEmpty()
    assert ingest.read_published(spark, f"{scratch}/warehouse").transactions.where("transaction_id = 'late'").isEmpty()


def _request(number: int, username: str) -> tuple:
    values = {"request_id": number, "submitted_at": at(1, number), "action": "register", "username": username, "firstname": "Asha", "surname": "Made Up", "phone": "712000000", "password": "x"}
    return tuple(values.get(name) for name in STAFF_REQUESTS.fieldNames())


def test_overlapping_staff_batches_apply_each_request_once(spark, scratch, monkeypatch):
    staffs, logins, requests = staff_frames(spark, [], [], [_request(1, "ana"), _request(2, "ben")])
    publish = staff_store.publish

    def overlapped(*args):
        monkeypatch.setattr(staff_store, "publish", publish)
        staff_store.run_staff_batch(spark, scratch, staffs, logins, requests.where("request_id = 2"))
        publish(*args)

    monkeypatch.setattr(staff_store, "publish", overlapped)
    staff_store.run_staff_batch(spark, scratch, staffs, logins, requests.where("request_id = 1"))
    for _ in range(2):
        version = staff_store.run_staff_batch(spark, scratch, staffs, logins, requests)
    assert sorted(r.username for r in spark.read.parquet(version.staffs).collect()) == ["ana", "ben"]


def test_keys_with_a_final_newline(spark):
    row = spark.sql("SELECT '20240214\\n' AS t, '2024-02-14' AS u").select(compact_date_key("t").alias("t"), compact_date_key("u").alias("u")).first()
    assert tuple(row) == (None, 20240214)


def test_one_day_touches_few_files(spark, scratch):
    feed = spark.range(20_000).select(
        F.lit("Tigo").alias("provider"), F.col("id").cast("string").alias("transaction_id"), (F.lit(20240101120000) + (F.col("id") % 28) * 1_000_000).alias("transaction_date"),
        F.lit("2557").alias("sender"), F.lit(None).cast("string").alias("recipient"), F.lit(None).cast("decimal(20,2)").alias("amount"), F.lit("Send").alias("products_brand"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    loaded, _ = ingest.write_ingested_transactions(ingest.ingest_transactions_frame(feed), f"{scratch}/t")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    table = spark.read.parquet(loaded).withColumn("file", F.input_file_name())
    assert table.select("file").distinct().count() >= 8
    assert table.where("day = '2024-01-15'").select("file").distinct().count() <= 2
