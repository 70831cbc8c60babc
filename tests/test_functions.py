"""Column expressions: labels, shares, date and time keys."""

from __future__ import annotations

import datetime as dt

import pytest

from pesaflow import periods
from pesaflow.functions.keys import (
    compact_date_key,
    day_from_tdate,
    midnight_key,
    midnight_key_of_text,
    ts_from_transaction_date,
)
from pesaflow.functions.labels import magnitude_label, share_label
from pesaflow.functions.shares import share

MAGNITUDES = [
    (0.0, "0.00"),
    (0.5, "0.50"),
    (-0.001, "-0.00"),
    (999.0, "999.00"),
    (999.999, "1000.00"),
    (1000.0, "1.00 K"),
    (1125.0, "1.12 K"),
    (1375.0, "1.38 K"),
    (2675.0, "2.67 K"),
    (999999.0, "1000.00 K"),
    (-1234567.0, "-1.23 M"),
    (1000000000.0, "1.00 B"),
    (1500000000000000.0, "1500.00 T"),
    (None, None),
]


def test_magnitude_labels(spark):
    df = spark.createDataFrame([(x,) for x, _ in MAGNITUDES], "n double")
    got = [r[0] for r in df.select(magnitude_label("n")).collect()]
    assert got == [label for _, label in MAGNITUDES]


def test_magnitude_label_of_decimal_and_bigint(spark):
    df = spark.sql("SELECT CAST(-15000.00 AS DECIMAL(30,2)) AS d, CAST(884 AS BIGINT) AS c")
    assert df.select(magnitude_label("d"), magnitude_label("c")).first() == ("-15.00 K", "884.00")


def test_magnitude_label_matches_python_rounding(spark):
    values = [i / 1000 + 1 for i in range(0, 100000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "n double")
    got = [r[0] for r in df.select(magnitude_label("n")).collect()]
    assert got == [f"{v:0.2f}" for v in values]


def test_share_and_label(spark):
    df = spark.createDataFrame(
        [(0, 80), (50, 80), (9, 80), (1, 80), (1, 10000), (5, 0), (0, 0)], "part bigint, total bigint"
    )
    out = df.select(share("part", "total").alias("s"), "part").select("s", share_label("part", "s").alias("label"))
    got = [tuple(r) for r in out.collect()]
    assert got == [
        (0.0, "0%"),
        (62.5, "62.5%"),
        (11.25, "11.2%"),
        (1.25, "1.2%"),
        (0.01, "0.0%"),
        (None, None),
        (0.0, "0%"),
    ]


DATE_KEYS = [
    ("2018-05-01", 20180501),
    ("2018-05-01 13:04:05", 20180501130405),
    ("2018-05-01 13:04:05.123", 20180501130405123),
    ("2018-5-1", 201851),
    ("2018/05/01", None),
    ("2018-05-01 13:04:05.123456", None),
    ("2024-02-14", 20240214),
    ("20240230", 20240230),
    ("2024021", 2024021),
    ("", None),
    (None, None),
]


def test_compact_date_keys(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_KEYS], "t string")
    got = [r[0] for r in df.select(compact_date_key("t")).collect()]
    assert got == [k for _, k in DATE_KEYS]


def test_day_from_tdate(spark):
    texts = ["20240101", "20240229", "20230229", "20240230", "2024-02-14", "2024021", "202401011", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(day_from_tdate("t")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_ts_from_transaction_date(spark):
    values = [20240101000000, 20240131235959, 20240230120000, 20240101246000, 20240101120060, 20240101, None]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r[0] for r in df.select(ts_from_transaction_date("v")).collect()]
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31, 23, 59, 59), None, None, None, None, None]


def test_midnight_keys_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 22, 13, 5),), (dt.datetime(2024, 1, 22, 0, 0),), (None,)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "Africa/Dar_es_Salaam", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([r[0] for r in df.select(midnight_key("t")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == [20240122000000, 20240122000000, None]
    assert results[0] == results[1] == results[2]


def test_midnight_key_of_text(spark):
    df = spark.createDataFrame([("2024-01-22",), ("2024-1-22",), ("2024-02-30",), (None,)], "t string")
    got = [r[0] for r in df.select(midnight_key_of_text("t")).collect()]
    assert got == [20240122000000, None, None, None]


def test_period_arguments():
    assert periods.period("2024-01-22", "2024-02-04") == (dt.date(2024, 1, 22), dt.date(2024, 2, 4))
    assert periods.trailing("2024-02-04", 7) == (dt.date(2024, 1, 28), dt.date(2024, 2, 4))
    assert periods.midnight_key(dt.date(2024, 2, 4)) == 20240204000000
    for bad in ("2018-5-1", "2024/01/01", "2024-02-30", "", None):
        with pytest.raises(ValueError):
            periods.parse_day(bad)


def test_phone_terms():
    assert periods.phone_term("0740000100") == "740000100"
    assert periods.phone_term(" +255712 ".strip()) == "255712"
    assert periods.phone_term("08780393") == "8780393"
    assert periods.phone_term("") is None
    assert periods.phone_term(None) is None
    for bad in ("07a", "0712 345", "12.5"):
        with pytest.raises(ValueError):
            periods.phone_term(bad)
