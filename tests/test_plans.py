"""Plan shape: single scans, pushed filters, pruned columns, no Python in the plans."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesaflow import jobs
from pesaflow.operators.ordering import number_rows
from pesaflow.plans.reports import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


def final_plan(df: DataFrame) -> str:
    """The adaptive plan as executed (simple format), without the initial plan."""
    df.collect()
    text = df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    return text.split("== Initial Plan ==")[0]


def initial_plan(df: DataFrame) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_dashboard_scans_once_with_pushed_period(spark, small_tables):
    df = jobs.dashboard(spark, small_tables)
    plan = initial_plan(df)
    scan = plan[plan.index("(1) Scan parquet"):]
    assert "GreaterThanOrEqual(tdate,20240122)" in scan and "LessThanOrEqual(tdate,20240204)" in scan
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "products_brand" not in read_schema
    assert final_plan(df).count("FileScan parquet") == 1


def test_reports_scan_and_shuffle_the_daily_rows_once(spark, small_tables):
    rows = jobs.daily_rows(spark, small_tables, jobs.START, jobs.END)
    final = final_plan(reports(rows, "All", None, jobs.START, jobs.END).rows)
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_plain_search_does_not_shuffle(spark, small_tables):
    plan = initial_plan(jobs.transactions_in_period(spark, small_tables))
    assert "Exchange" not in plan
    assert "GreaterThanOrEqual(transaction_date,20240122000000)" in plan
    assert plan.count("(1) Scan parquet") == 1 and "(2) Scan parquet" not in plan and "tigo_transactions" in plan


def test_phone_search_pushes_both_sides(spark, small_tables):
    plan = initial_plan(jobs.transactions_by_msisdn(spark, small_tables))
    assert "StringContains(account_msisdn,740000100)" in plan and "StringContains(destination_msisdn,740000100)" in plan


@pytest.mark.parametrize(
    "name",
    ["dashboard", "dashboard_by_day", "reports", "search_transactions", "number_rows", "transactions_quality",
     "daily_reports_quality", "account_status", "staff_directory", "label_magnitudes", "compact_date_keys"],
)
def test_no_python_in_plans(spark, small_tables, name):
    plan = initial_plan(getattr(jobs, name)(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_serial_numbers_stay_distributed(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 20000, numPartitions=6).select((F.col("id") % 3).alias("k"), "id")
        numbered = number_rows(df, ["k", "id"])
        assert numbered.rdd.getNumPartitions() > 1
        assert numbered.agg(F.min("sn"), F.max("sn"), F.countDistinct("sn")).first() == (1, 20000, 20000)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


@pytest.mark.parametrize("name", ["search_transactions", "number_rows", "transactions_quality", "number_staff_rows"])
def test_no_single_partition_exchange_over_rows(spark, small_tables, name):
    final = final_plan(getattr(jobs, name)(spark, small_tables))
    assert "SinglePartition" not in final
