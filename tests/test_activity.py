"""Active numbers, busiest 24 hours, round trips and unusual volumes against plain computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pesaflow.operators.activity import active_numbers, busiest_24_hours
from pesaflow.operators.round_trips import round_trips
from pesaflow.operators.volumes import unusual_volumes
from pesaflow.schemas import TRANSACTIONS

from .conftest import daily_frame

DAY = 86400
BASE = dt.datetime(2024, 1, 22)


def number(i: int) -> str:
    return f"255{i:09d}"


def written(i: int, rng: random.Random) -> str:
    """A made-up number in one of the ways that feeds write it."""
    return rng.choice([number(i), f"0{i:09d}", f"+{number(i)}", f"{number(i)[:6]} {number(i)[6:]}"])


def when(second: int) -> dt.datetime:
    return BASE + dt.timedelta(seconds=second)


def table(spark, rows):
    """Canonical transactions from (provider, id, sender, recipient, amount, second)."""
    return spark.createDataFrame([(p, i, 0, s, r, None if a is None else Decimal(a), None, when(t), when(t).date()) for p, i, s, r, a, t in rows], TRANSACTIONS)


def first_returns(moves: set[tuple[int, int, int]]) -> dict:
    """Follow each transaction through all later ones, in the order of time."""
    ordered = sorted(moves, key=lambda m: m[2])
    out = {}
    for origin, holder, begun in ordered:
        reached, back = {holder: begun}, []
        for sender, recipient, at in ordered:
            if begun < at <= begun + DAY and reached.get(sender, at) < at:
                if recipient == origin:
                    back.append((at, sender))
                else:
                    reached.setdefault(recipient, at)
        if back:
            key = (number(origin), when(begun))
            at, sender = min(back)
            out[key] = min(out.get(key, (when(at), number(sender))), (when(at), number(sender)))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_round_trips_equal_a_replay(spark, scratch, seed):
    """Cycles of any length, equal seconds, ways of just 24 hours, and a sender of a third of all rows."""
    rng = random.Random(seed)
    step = DAY // 12
    moves = [(1 if rng.random() < 0.3 else rng.randrange(25), rng.randrange(25), rng.randrange(60) * step) for _ in range(150)]
    moves += [(100, 101, 5), (101, 100, DAY + 5), (102, 103, 5), (103, 102, DAY + 6), (104, 105, 5), (105, 104, 5), (100, 101, 5)]
    moves += [(200 + i, 200 + (i + 1) % 15, i * 60) for i in range(15)]
    rows = [("Tigo", str(i), written(s, rng), written(r, rng), "5.00", t) for i, (s, r, t) in enumerate(moves)]
    rows += [("Tigo", "x", number(101), number(100), "0.00", 9), ("Tigo", "y", number(101), number(100), None, 9), ("Tigo", "z", None, number(100), "1.00", 9)]
    got = {(r.phone_number, r.sent_at): (r.returned_at, r.returned_from) for r in round_trips(table(spark, rows), scratch).collect()}
    expected = first_returns({m for m in moves if m[0] != m[1]})
    assert got == expected
    assert (number(100), when(5)) in got and (number(102), when(5)) not in got and (number(200), when(0)) in got


def test_no_money_no_round_trips(spark, scratch):
    assert round_trips(table(spark, []), scratch).collect() == []


@pytest.mark.parametrize("seed", range(2))
def test_busiest_24_hours_equals_all_windows(spark, seed):
    rng = random.Random(seed)
    rows = [("Tigo", str(i), written(0 if rng.random() < 0.4 else rng.randrange(20), rng), rng.choice([None, "LIPA1", number(3)]), rng.choice(["1.00", "2.50", "7.00", "0.00", "-3.00", None]), rng.randrange(48) * DAY // 12) for i in range(200)]
    rows += rows[:30] + [("Tigo", "a", number(50), None, "4.00", 7), ("Tigo", "b", number(50), None, "4.00", DAY + 7), ("Tigo", "c", "LIPA2", None, "9.00", 7)]
    sent = defaultdict(list)
    for _, _, sender, _, amount, at in set(rows):
        if amount and Decimal(amount) > 0 and not sender.startswith("LIPA"):
            sent["255" + sender.replace(" ", "")[-9:]].append((at, Decimal(amount)))
    expected = {}
    for phone, own in sent.items():
        windows = [[a for at, a in own if start <= at < start + DAY] + [start] for start, _ in own]
        best = min(windows, key=lambda w: (-sum(w[:-1]), w[-1]))
        expected[phone] = (when(best[-1]), len(best) - 1, sum(best[:-1]))
    assert {r.phone_number: tuple(r)[1:] for r in busiest_24_hours(table(spark, rows)).collect()} == expected


def test_busiest_24_hours_of_a_number_that_sends_every_second(spark):
    """Made-up transactions of one number, a second apart, over two days: no window is added up row by row."""
    seconds = spark.range(2 * DAY).select(
        F.lit("Tigo").alias("provider"), F.col("id").cast("string").alias("transaction_id"), F.lit(number(1)).alias("sender"),
        F.when(F.col("id") == DAY + 9, 3).otherwise(1).cast("decimal(18,2)").alias("amount"), F.timestamp_seconds(F.col("id") + 1705881600).cast("timestamp_ntz").alias("ts"),
    )
    begun = time.monotonic()
    assert [tuple(r) for r in busiest_24_hours(seconds).collect()] == [(number(1), when(10), DAY, Decimal(DAY + 2))]
    assert time.monotonic() - begun < 60


def test_active_numbers_equal_distinct_counts(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["Tigo", "TTCL"]), str(i), written(rng.randrange(30), rng), rng.choice([None, "ACC1", written(rng.randrange(30), rng)]), None, rng.randrange(-130, 60) * DAY) for i in range(250)]
    used = {(p, "255" + n.replace(" ", "")[-9:], t // DAY) for p, _, s, r, _, t in rows for n in (s, r) if n and n != "ACC1"}
    found = active_numbers(table(spark, rows), "2024-01-20", "2024-03-01").collect()
    assert len(found) == 6 * 42
    for r in found:
        day = (r.day - BASE.date()).days
        assert tuple(r)[2:] == tuple(len({n for p, n, d in used if p == r.provider and day - span < d <= day}) for span in (1, 30, 90))


def test_unusual_volumes(spark):
    """A surge, a silence, a product that is only known from another time, and names that are one product."""
    rows = [("Tigo", f"202401{d:02d}", " Cash In" if d % 2 else "cash in ", "IN", 10, 1, 0) for d in range(1, 30)]
    rows += [("Tigo", "20240129", "CASH IN", "OUT", 15, 1, 0), ("Tigo", "20240129", "CASH IN", None, None, 1, 0), ("TTCL", "20230101", None, "IN", 3, 1, 0)]
    got = {(r.provider, r.product, r.day.day): tuple(r)[3:] for r in unusual_volumes(daily_frame(spark, rows), "2024-01-29", "2024-01-30").collect()}
    assert got == {
        ("Tigo", "cash in", 29): (25, 10.0, 150.0),
        ("Tigo", "cash in", 30): (0, 10.0, -100.0),
        ("TTCL", None, 29): (0, 0.0, None),
        ("TTCL", None, 30): (0, 0.0, None),
    }
