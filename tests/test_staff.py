"""Staff operators and the request batch, checked against a sequential replay."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pesaflow.operators.staff import account_status, number_staff_rows, staff_directory, staff_lookup, staff_search
from pesaflow.plans.staff_requests import apply_staff_requests
from pesaflow.plans.staff_store import run_staff_batch
from pesaflow.sources import tables as src

from .conftest import staff_frames
from .replay import STAFF_COLUMNS, replay

KIND = {
    "accepted": "accepted",
    "applied": "applied",
    "rejected: missing required field": "missing",
    "rejected: username taken": "taken",
    "ignored: unknown old username": "unknown",
    "ignored: unknown action": "action",
}

# Made-up staff members and form submissions for the tests.
STAFFS = [
    ("a", "Asha", None, "Mrema", "Female", "712000001", None, "NOC Agent", "Unblocked", "BOT"),
    ("b", "Baraka", "", "Juma", "Male", "0712000002", "B@X.ORG", "Developer", "Blocked", "TRA"),
    ("c", " Chausiku ", "Neema", "O'Kelly", None, None, None, "Senior Staff", None, "TCRA"),
    ("d", "", None, "", "male", "255712000004", None, "Administrator", "blocked", None),
]
LOGINS = [("a", "h1"), ("b", "h2"), ("b", "h2"), ("A", "h3"), ("svc-backup", "h4")]


def req(i, minute, action, old, user, first="F", phone="9", status=None, pw=None, second=0):
    return (i, dt.datetime(2024, 1, 1, 0, minute, second), action, old, user, first, None, "S", None, phone, None, "L", status, "BOT", pw)


CHAINS = [
    req(1, 1, "edit", "a", "x"),
    req(2, 2, "edit", "x", "y"),
    req(3, 3, "register", None, "a", pw="p1"),
    req(4, 4, "edit", "y", "b"),
    req(5, 5, "edit", "b", "a"),
    req(6, 6, "edit", "c", "c", status="Blocked"),
    req(7, 7, "edit", "zz", "q"),
    req(8, 8, "register", None, "y"),
    req(9, 9, "edit", "y", "f"),
    req(10, 10, "register", None, "y", pw="p2"),
    req(11, 11, "register", None, "g", first=""),
    req(12, 12, "edit", "f", "y"),
    req(13, 13, "edit", "a", "a"),
    req(14, 14, "edit", "b", None),
    req(15, 15, "edit", "f", "b"),
    req(16, 16, "purge", "b", "b"),
    req(17, 16, "edit", "b", "h"),
    req(18, 17, "edit", "h", "b"),
    req(19, 18, "edit", "b", "h"),
    req(20, 19, "register", None, "b", pw="p3"),
    req(21, 20, "register", None, "n", phone=None),
    req(22, 21, "register", None, "n", pw="p4"),
    req(23, 21, "register", None, "n", pw="p5", second=1),
    req(24, 22, "edit", None, "k"),
    req(25, 23, "edit", "d", "e"),
    req(26, 24, "edit", "e", "d"),
]


def check_against_replay(staffs, logins, requests):
    batch = apply_staff_requests(staffs, logins, requests)
    got_staff = Counter(tuple(r) for r in batch.staffs.select(*STAFF_COLUMNS).collect())
    got_logins = Counter(tuple(r) for r in batch.logins.collect())
    got_outcomes = {r.request_id: KIND[r.outcome] for r in batch.outcomes.collect()}
    rows, new_logins, outcomes = replay(
        [r.asDict() for r in staffs.collect()], [tuple(r) for r in logins.collect()], [r.asDict() for r in requests.collect()]
    )
    assert got_staff == Counter(tuple(r[c] for c in STAFF_COLUMNS) for r in rows)
    assert got_logins == Counter(new_logins)
    assert got_outcomes == outcomes
    return batch


def test_batch_matches_replay_on_chains(spark):
    batch = check_against_replay(*staff_frames(spark, STAFFS, LOGINS, CHAINS))
    names = {r.username for r in batch.staffs.collect()}
    assert None in names and "g" not in names


def test_batch_matches_replay_on_skewed_username(spark):
    requests = [req(i, i % 60, "edit", "a", "a", first=f"v{i}", second=i // 60) for i in range(1, 400)]
    requests += [req(1000 + i, i % 60, "register", None, "a", second=i // 60) for i in range(200)]
    requests.append(req(5000, 59, "edit", "a", "z", second=59))
    staffs, logins, reqs = staff_frames(spark, STAFFS, LOGINS, requests)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check_against_replay(staffs, logins, reqs)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_batch_matches_replay_on_tables(spark, data_root, folder):
    t = src.TableFolder(str(data_root / folder))
    check_against_replay(
        src.read_staffs(spark, t.path("staffs")),
        src.read_staff_logins(spark, t.path("staff_logins")),
        src.read_staff_requests(spark, t.path("staff_requests")),
    )


def test_published_batch_is_restartable(spark, scratch):
    staffs, logins, reqs = staff_frames(spark, STAFFS, LOGINS, CHAINS)
    first = run_staff_batch(spark, scratch, staffs, logins, reqs, None, ("base/staffs", "base/logins"))
    snapshot = Counter(tuple(r) for r in spark.read.parquet(first.staffs).collect())
    again = run_staff_batch(spark, scratch, staffs, logins, reqs, None, ("base/staffs", "base/logins"))
    assert again.staffs == first.staffs
    assert Counter(tuple(r) for r in spark.read.parquet(again.staffs).collect()) == snapshot


def test_registrations_only_and_edits_only(spark, scratch):
    staffs, logins, reqs = staff_frames(spark, STAFFS, LOGINS, CHAINS)
    regs = reqs.where(F.col("action") == "register")
    check_against_replay(staffs, logins, regs)
    check_against_replay(staffs, logins, reqs.where(F.col("action") == "edit"))
    version = run_staff_batch(spark, scratch, staffs, logins, reqs, ("register",), ("s", "l"))
    logins_after = spark.read.parquet(version.logins).count()
    assert logins_after == len(LOGINS) + 2


def test_directory(spark):
    staffs, logins, _ = staff_frames(spark, STAFFS, LOGINS, [])
    rows = {r.username: r for r in staff_directory(staffs).collect()}
    assert rows["a"].full_name == "Asha Mrema" and rows["a"].phone == "0712000001" and rows["a"].is_unblocked
    assert rows["b"].full_name == "Baraka Juma" and rows["b"].phone == "00712000002" and not rows["b"].is_unblocked
    assert rows["c"].full_name == " Chausiku  Neema O'Kelly" and rows["c"].phone is None and not rows["c"].is_unblocked
    assert rows["d"].full_name == "" and rows["d"].phone == "0255712000004"


def test_search_lookup_and_audit(spark):
    staffs, logins, _ = staff_frames(spark, STAFFS, LOGINS, [])
    assert [r.username for r in staff_search(staffs, "level", "NOC Agent").collect()] == ["a"]
    assert staff_search(staffs, "organization", "bot").count() == 0
    with pytest.raises(ValueError):
        staff_search(staffs, "phone", "712000001")
    with pytest.raises(ValueError):
        staff_search(staffs, "level", None)
    with pytest.raises(ValueError):
        staff_search(staffs, "", "x")
    with pytest.raises(ValueError):
        staff_search(staffs, "level", "")
    assert sorted(r.username for r in staff_lookup(staffs, logins).collect()) == ["a", "b"]
    audit = {r.username: r.outcome for r in account_status(staffs, logins).collect()}
    assert audit == {"a": "active", "b": "blocked", "c": "no_account", "d": "no_account", "A": "no_profile", "svc-backup": "no_profile"}


def test_number_staff_rows(spark):
    staffs, _, _ = staff_frames(spark, STAFFS, LOGINS, [])
    got = [(r.sn, r.username) for r in number_staff_rows(staffs).orderBy("sn").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


@pytest.mark.parametrize("seed", [11, 23, 37])
def test_batch_matches_replay_on_random_dense_sequences(spark, seed):
    import random

    rnd = random.Random(seed)
    pool = ["a", "b", "c", "d", "e", "f"]
    # Made-up requests over a tiny username pool, so renames chain and collide often.
    requests = []
    for i in range(1, 61):
        minute, second = rnd.randrange(30), rnd.choice([0, 0, 1])
        kind = rnd.random()
        if kind < 0.3:
            requests.append(req(i, minute, "register", None, rnd.choice(pool), first=rnd.choice(["F", "F", ""]), pw=f"p{i}", second=second))
        elif kind < 0.95:
            old = rnd.choice(pool + [None])
            new = rnd.choice(pool + [old, old, None]) if old is not None else rnd.choice(pool)
            requests.append(req(i, minute, "edit", old, new, first=f"v{i}", second=second))
        else:
            requests.append(req(i, minute, "remove", rnd.choice(pool), rnd.choice(pool), second=second))
    check_against_replay(*staff_frames(spark, STAFFS, LOGINS, requests))
