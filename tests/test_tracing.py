"""Traced money against a plain replay of the transactions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from pesaflow.operators.tracing import trace_money
from pesaflow.schemas import TRANSACTIONS

BASE = dt.datetime(2024, 1, 22)


def replay(moves: list[tuple[str, str, int]], start: str) -> dict:
    """Second by second; what arrives in a second can only leave in a later one."""
    reached = {start: (-1, None, 0)}
    by_second = defaultdict(list)
    for sender, recipient, at in moves:
        by_second[at].append((sender, recipient))
    for at in sorted(by_second):
        arrivals = {}
        for sender, recipient in by_second[at]:
            if sender in reached and recipient not in reached:
                arrivals[recipient] = min(sender, arrivals.get(recipient, sender))
        reached.update({r: (at, s, reached[s][2] + 1) for r, s in arrivals.items()})
    return {n: (BASE + dt.timedelta(seconds=at), s, hops) for n, (at, s, hops) in reached.items() if n != start}


def number(i: int) -> str:
    return f"255{i:09d}"


def written(i: int, rng: random.Random) -> str:
    """A made-up number in one of the ways that feeds write it."""
    return rng.choice([number(i), f"0{i:09d}", f"+{number(i)}", f"{number(i)[:6]} {number(i)[6:]}"])


def table(spark, rows):
    return spark.createDataFrame([("Tigo", str(i), 0, s, r, a, None, BASE + dt.timedelta(seconds=t), BASE.date()) for i, (s, r, t, a) in enumerate(rows)], TRANSACTIONS)


@pytest.mark.parametrize("seed", range(3))
def test_random_moves(spark, scratch, seed):
    """Cycles, equal seconds, a sender of a third of all rows, and rows that move nothing."""
    rng = random.Random(seed)
    moves = [(1 if rng.random() < 0.3 else rng.randrange(60), rng.randrange(60), rng.randrange(80)) for _ in range(260)]
    moves += [(5, 5, 1), (0, 1, 3), (0, 1, 3)]
    rows = [(written(s, rng), written(r, rng), t, Decimal("5.00")) for s, r, t in moves]
    rows += [(number(0), number(99), 1, Decimal("0.00")), (number(0), number(98), 1, None), (number(0), "LIPA12", 1, Decimal(1)), (None, number(97), 1, Decimal(1))]
    got = {r.phone_number: (r.reached_at, r.from_number, r.hops) for r in trace_money(table(spark, rows), number(0), scratch).collect()}
    assert got == replay([(number(s), number(r), t) for s, r, t in moves if s != r], number(0))


def test_a_long_way_and_nothing_to_trace(spark, scratch):
    rows = [(number(i), number(i + 1), i, Decimal(1)) for i in range(12)]
    got = {r.phone_number: r.hops for r in trace_money(table(spark, rows), number(0), f"{scratch}/way").collect()}
    assert got == {number(i): i for i in range(1, 13)}
    assert trace_money(table(spark, rows), number(70), f"{scratch}/none").collect() == []
