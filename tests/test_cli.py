"""The command-line entry."""

from __future__ import annotations

from pesaflow.__main__ import _value, main


def test_argument_values():
    assert _value("true") is True and _value("False") is False
    assert _value("7") == 7 and _value("-3") == -3
    assert _value("2024-01-22") == "2024-01-22"


def test_run_writes_the_result(spark, small_tables, scratch):
    out = f"{scratch}/board"
    main(["dashboard", small_tables, "--arg", "start=2024-01-22", "--arg", "end=2024-01-28", "--out", out])
    assert spark.read.parquet(out).count() == 6
