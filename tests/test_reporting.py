"""Jobs report their counts in the log: search rows, report records, quarantined rows."""

from __future__ import annotations

import logging

from pesaflow import jobs


def test_counts_are_logged(spark, small_tables, caplog):
    caplog.set_level(logging.INFO, logger="pesaflow")
    found = jobs.search_transactions(spark, small_tables)
    assert f"search found {found.count()} transactions" in caplog.text
    rows = jobs.reports(spark, small_tables)
    ops = rows.where("report = 'operation'").count()
    assert f"operation report: {ops} records" in caplog.text
    jobs.ingest_daily_reports(spark, small_tables)
    assert "rows quarantined for an invalid day" in caplog.text


def test_reports_are_computed_once(spark, small_tables, capsys):
    jobs.reports(spark, small_tables).explain()
    plan = capsys.readouterr().out
    assert "Scan ExistingRDD" in plan
    assert "parquet" not in plan.lower()
