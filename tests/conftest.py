"""Shared fixtures: one local Spark session and the sample table folders.

``TEST_DATA_DIR`` names the folder that holds the sample scales
(``sf0.001``, ``sf0.01``, ``sf0.1``) and the ``odd`` tables with NULLs and
repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from pesaflow.plans.ingest import ingest_daily_frame
from pesaflow.schemas import DAILY_REPORTS, STAFF_LOGINS, STAFF_REQUESTS, STAFFS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="pesaflow-test-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pesaflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="pesaflow-test-out-", dir="/tmp")


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


SOURCE_OF = {"Airtel": "airtel", "Vodacom": "vodacom", "Tigo": "tigo", "Viettel": "halotel", "Zantel": "zantel", "TTCL": "ttcl"}


def daily_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Canonical daily rows from (provider, tdate, product, type, count, amount, fee) tuples."""
    raw = spark.createDataFrame(
        [(SOURCE_OF[p], t, b, o, c, money(a), money(f)) for p, t, b, o, c, a, f in rows], DAILY_REPORTS
    )
    return ingest_daily_frame(raw).rows


def staff_frames(spark, staffs, logins, requests):
    return (
        spark.createDataFrame(staffs, STAFFS),
        spark.createDataFrame(logins, STAFF_LOGINS),
        spark.createDataFrame(requests, STAFF_REQUESTS),
    )


def at(day: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, 0, minute, second)
