"""Staff operators against their reference SQL on random awkward tables."""

from __future__ import annotations

import random
import tempfile

import duckdb
import pytest

from pesaflow import jobs
from pesaflow.plans.sql import reference_sql
from pesaflow.schemas import STAFF_LOGINS, STAFFS

from .test_reference_sql import _bag

JOBS = ["staff_directory", "staff_search", "staff_lookup", "account_status", "number_staff_rows", "midnight_keys"]


@pytest.fixture(scope="module")
def random_staff(spark, data_root):
    rnd = random.Random(5)
    folder = tempfile.mkdtemp(prefix="pesaflow-test-staff-", dir="/tmp")
    names = [f"u{i}" for i in range(300)] + ["Zoë", "zoë", "ZOË", "a b", "o'neil", "émile"]
    staffs = []
    for name in names:
        # Made-up staff rows for the test.
        staffs.append((
            name,
            rnd.choice(["Asha", " Asha ", "", None, "Élise"]),
            rnd.choice([None, "", "Neema", "N" * 300]),
            rnd.choice(["Mrema", "O'Kelly", "", None]),
            rnd.choice(["Male", "Female", "female", None]),
            rnd.choice(["712000001", "0712000001", "255712000001", None]),
            rnd.choice(["a@x.org", "A@X.ORG", None]),
            rnd.choice(["Administrator", "Developer", "I.T Officer", "NOC Agent", "Senior Staff", "noc agent"]),
            rnd.choice(["Blocked", "Unblocked", "blocked", None]),
            rnd.choice(["BOT", "TCRA", "TRA", None]),
        ))
    logins = [(rnd.choice(names + ["svc1", "Zoe", "U1"]), "x") for _ in range(400)]
    spark.createDataFrame(staffs, STAFFS).repartition(3).write.parquet(f"{folder}/staffs.parquet")
    spark.createDataFrame(logins, STAFF_LOGINS).repartition(2).write.parquet(f"{folder}/staff_logins.parquet")
    requests = spark.read.parquet(str(data_root / "odd" / "staff_requests.parquet"))
    requests.write.parquet(f"{folder}/staff_requests.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_staff_jobs_match_sql_on_random_tables(spark, random_staff, name):
    con = duckdb.connect()
    for t in ("staffs", "staff_logins", "staff_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{random_staff}/{t}.parquet/*.parquet')")
    df = getattr(jobs, name)(spark, random_staff)
    result = con.execute(reference_sql(name))
    assert df.columns == [d[0] for d in result.description]
    assert _bag(df.collect()) == _bag(result.fetchall())
