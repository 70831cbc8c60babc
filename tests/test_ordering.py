"""Serial numbers and per-key running counts on skewed input."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pesaflow.operators.ordering import number_rows, order_by_provider, running_counts_by_key


@pytest.fixture()
def no_coalescing(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_number_rows_is_gap_free_with_many_copies(spark, no_coalescing):
    rows = [("hot", 1)] * 3000 + [(f"k{i % 50}", i) for i in range(2000)] + [(None, 5)] * 10
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(7)
    out = number_rows(df, [F.col("k").asc_nulls_first(), F.col("v")]).collect()
    assert sorted(r.sn for r in out) == list(range(1, len(rows) + 1))
    ordered = [(r.k, r.v) for r in sorted(out, key=lambda r: r.sn)]
    assert ordered == sorted(rows, key=lambda kv: ("" if kv[0] is None else "\x01" + kv[0], kv[1]))


def test_running_counts_by_key_match_brute_force(spark, no_coalescing):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}", i, rnd.random() < 0.3) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, t bigint, f boolean")
    out = running_counts_by_key(df, "k", ["t"], {"n_before": F.col("f"), "all_before": F.lit(True)}).collect()
    seen = defaultdict(lambda: [0, 0])
    expected = {}
    for k, t, f in sorted(rows, key=lambda r: r[1]):
        expected[t] = tuple(seen[k])
        seen[k][0] += int(f)
        seen[k][1] += 1
    assert {r.t: (r.n_before, r.all_before) for r in out} == expected


def test_order_by_provider(spark):
    df = spark.createDataFrame([("Tigo", "IN"), ("TTCL", None), ("TTCL", "A2A"), ("Viettel", "OUT")], "provider string, type string")
    out = order_by_provider(df, ("TTCL", "Zantel", "Vodacom", "Airtel", "Tigo", "Viettel"), F.col("type").asc_nulls_first())
    assert [(r.provider, r.type, r.provider_rank) for r in out.collect()] == [
        ("TTCL", None, 1), ("TTCL", "A2A", 1), ("Tigo", "IN", 5), ("Viettel", "OUT", 6)
    ]


def _largest_partition_share(df) -> float:
    sizes = [r["n"] for r in df.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    return max(sizes) / sum(sizes)


def test_a_third_of_identical_rows_does_not_land_in_one_task(spark, no_coalescing):
    rnd = random.Random(3)
    rows = [("hot", 7)] * 20000 + [(f"k{rnd.randrange(1000)}", rnd.randrange(10**6)) for _ in range(40000)]
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(8)
    numbered = number_rows(df, ["k", "v"])
    assert _largest_partition_share(numbered) < 0.25


def test_a_hot_key_is_scanned_by_many_tasks(spark, no_coalescing):
    rows = [("hot", i, i % 3 == 0) for i in range(20000)] + [(f"k{i % 500}", i, True) for i in range(40000)]
    df = spark.createDataFrame(rows, "k string, t bigint, f boolean").repartition(8)
    scanned = running_counts_by_key(df, "k", ["t"], {"n_before": F.col("f")})
    hot = scanned.where(F.col("k") == "hot")
    assert hot.select(F.spark_partition_id()).distinct().count() > 1
    assert hot.agg(F.max("n_before")).first()[0] == 6667
