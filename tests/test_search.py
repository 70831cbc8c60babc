"""Transaction search over hand-made feeds in all three layouts."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pesaflow import providers as reg
from pesaflow.plans.search import display_search, search_transactions
from pesaflow.schemas import feed_schema
from pesaflow.sources.tables import TableFolder

# Made-up transactions and phone numbers for the test:
# provider, id, transaction_date, sender, recipient, amount, product.
ROWS = [
    ("Airtel", "t1", 20240101000000, "255700000001", "255700000002", "100.00", "Send"),
    ("Airtel", "t2", 20231231235959, "255700000001", "255700000002", "100.00", "Send"),
    ("Vodacom", "t3", 20240101120000, "255700000003", "255700000001", "200.00", "Send"),
    ("Tigo", "t4", 20240102000000, "255700000001", "255700000001", "300.00", "Send, self"),
    ("Tigo", "t5", 20240102000001, "255700000001", "255700000002", "400.00", "Send"),
    ("Viettel", "t6", 20240101090000, "255700000001", None, "50.00", "Airtime"),
    ("Zantel", "t7", 20240101100000, None, "255700000004", None, "Deposit"),
    ("TTCL", "t1", 20240101110000, "255700000005", "255700000006", "-25.00", "Reversal"),
    ("TTCL", "t8", 20240101, "255700000001", "255700000001", "1.00", "Day only"),
    ("TTCL", "t9", None, "255700000001", "255700000001", "1.00", "No date"),
    ("Vodacom", "t10", 20240101130000, "255 700 000 001", "255700000009", "5.00", "Spaced"),
]


@pytest.fixture(scope="module")
def feeds(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="pesaflow-test-feeds-", dir="/tmp")
    for p in reg.PROVIDERS:
        rows = [
            (i, d, s, r, None if a is None else Decimal(a), b) for prov, i, d, s, r, a, b in ROWS if prov == p.label
        ]
        spark.createDataFrame(rows, feed_schema(p)).coalesce(1).write.parquet(f"{root}/{p.feed_table}.parquet")
    return TableFolder(root)


def ids(df):
    return [r.transaction_id for r in display_search(df).orderBy("sn").collect()]


def test_search_without_term(spark, feeds):
    rows = search_transactions(spark, feeds, "All", "", "2024-01-01", "2024-01-02")
    assert ids(rows) == ["t1", "t7", "t6", "t4", "t1", "t3", "t10"]


def test_search_with_term(spark, feeds):
    rows = search_transactions(spark, feeds, "All", "0700000001", "2024-01-01", "2024-01-02")
    assert ids(rows) == ["t6", "t4", "t1", "t3"]


def test_search_whole_end_day(spark, feeds):
    rows = search_transactions(spark, feeds, "All", None, "2024-01-01", "2024-01-02", whole_end_day=True)
    assert ids(rows) == ["t1", "t7", "t6", "t4", "t5", "t1", "t3", "t10"]


def test_search_one_provider_reads_one_feed(spark, feeds):
    rows = search_transactions(spark, feeds, "Tigo", "", "2024-01-01", "2024-01-02")
    assert [r.transaction_id for r in rows.collect()] == ["t4"]
    assert len(rows.inputFiles()) == 1 and "tigo_transactions" in rows.inputFiles()[0]


def test_display_columns_and_labels(spark, feeds):
    out = display_search(search_transactions(spark, feeds, "All", "", "2024-01-01", "2024-01-02"))
    assert out.columns == [
        "provider", "transaction_id", "transaction_date", "sender", "recipient", "amount", "products_brand",
        "provider_rank", "sn", "amount_label",
    ]
    first = out.orderBy("sn").first()
    assert (first.provider, first.provider_rank, first.sn, first.amount_label) == ("TTCL", 1, 1, "-25.00")


def test_bad_arguments_fail_before_reading(spark):
    missing = TableFolder("/nonexistent-folder")
    with pytest.raises(ValueError):
        search_transactions(spark, missing, "All", "07x", "2024-01-01", "2024-01-02")
    with pytest.raises(ValueError):
        search_transactions(spark, missing, "Halotel", "", "2024-01-01", "2024-01-02")
    with pytest.raises(ValueError):
        search_transactions(spark, missing, "All", "", "2024-1-1", "2024-01-02")
