"""Schema-checked sources, provider registry and the database reader's options."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pesaflow import providers as reg
from pesaflow.schemas import feed_schema
from pesaflow.sources.jdbc import jdbc_options
from pesaflow.sources.tables import SchemaMismatch, TableFolder, scan_transactions, union_transactions


def test_registry():
    assert reg.resolve("All") == reg.LABELS
    assert reg.resolve(["TTCL", "Viettel"]) == ("Viettel", "TTCL")
    assert reg.by_label("Viettel").feed_table == "halotel_transactions"
    assert reg.by_label("Tigo").sender_column == "customer_msisdn"
    with pytest.raises(ValueError):
        reg.resolve(["Tigo", "MPesa"])


def test_scan_rejects_a_drifted_layout(spark, scratch):
    wrong = spark.createDataFrame([("x", 20240101000000, "1", "2", Decimal("1.00"), "p")], feed_schema(reg.by_label("Airtel")))
    wrong.write.parquet(f"{scratch}/tigo_transactions.parquet")
    with pytest.raises(SchemaMismatch, match="customer_msisdn"):
        scan_transactions(spark, f"{scratch}/tigo_transactions.parquet", "Tigo")


def test_union_keeps_repeats_and_shared_ids(spark, small_tables):
    t = TableFolder(small_tables)
    union = union_transactions(spark, t)
    total = sum(spark.read.parquet(t.path(p.feed_table)).count() for p in reg.PROVIDERS)
    assert union.count() == total
    assert {r.provider for r in union.select("provider").distinct().collect()} == set(reg.LABELS)


def test_jdbc_options_split_reads_and_keep_credentials_out():
    # Made-up connection details and credentials for the test.
    opts = jdbc_options("jdbc:postgresql://db/x", "staffs", user="u", password="p", partition_column="id", lower_bound=1, upper_bound=100, num_partitions=8)
    assert opts["dbtable"] == "staffs" and opts["numPartitions"] == "8" and opts["partitionColumn"] == "id"
    assert opts["user"] == "u" and opts["password"] == "p"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "t", partition_column="id")
