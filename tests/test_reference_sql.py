"""Every job that has reference SQL returns exactly what the SQL returns in DuckDB.

The jobs run on the sample tables and on the odd tables (NULLs, repeated rows,
repeated keys). Rows are compared as multisets, so repeats must match too.
"""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from pesaflow import jobs
from pesaflow.plans.sql import available, reference_sql

NAMES = available()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duck(folder: str):
    con = duckdb.connect()
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return _duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    result = duck.execute(reference_sql(name))
    assert df.columns == [d[0] for d in result.description]
    assert _bag(got) == _bag(result.fetchall())
