"""Daily summaries from feeds, checked against a plain Python computation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pesaflow.plans.daily_summary import daily_summary_from_transactions
from pesaflow.schemas import CHARGES, TRANSACTIONS

DAY1, DAY2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_summary_matches_brute_force(spark):
    # Made-up feed rows and catalogue for the test.
    txns = [
        ("Airtel", "1", 20240101010101, "a", "b", Decimal("10.00"), "Send Money", dt.datetime(2024, 1, 1, 1, 1, 1), DAY1),
        ("Airtel", "1", 20240101010101, "a", "b", Decimal("10.00"), "Send Money", dt.datetime(2024, 1, 1, 1, 1, 1), DAY1),
        ("Airtel", "2", 20240101020202, "a", "b", None, "send money ", dt.datetime(2024, 1, 1, 2, 2, 2), DAY1),
        ("Tigo", "3", 20240102000000, "a", None, Decimal("-5.00"), "CASH_IN", dt.datetime(2024, 1, 2), DAY2),
        ("Zantel", "4", 20240102000000, "a", None, Decimal("7.00"), "cash-in", dt.datetime(2024, 1, 2), DAY2),
        ("TTCL", "5", 20240102000000, "a", None, Decimal("1.00"), "TTCL Cash In", dt.datetime(2024, 1, 2), DAY2),
        ("Viettel", "6", 20240102000000, "a", None, Decimal("2.00"), "Weka Pesa", dt.datetime(2024, 1, 2), DAY2),
        ("Vodacom", "7", 20240102000000, "a", None, Decimal("3.00"), None, dt.datetime(2024, 1, 2), DAY2),
    ]
    catalogue = [("Send Money", "P2P NR"), ("Send Money", "P2P"), ("Cash In", "IN"), ("Cash In", "IN"), ("Loan", None)]
    # A booking's fee counts once for a repeated transaction; ids are only unique within a provider.
    charges = {("Airtel", "1"): ("P2P NR", Decimal("1.50")), ("Tigo", "3"): (None, Decimal("0.25")), ("Zantel", "4"): ("in", None), ("Vodacom", "4"): ("OUT", Decimal("9.00"))}
    sources = {"Airtel": "airtel", "Tigo": "tigo", "Zantel": "zantel", "Vodacom": "vodacom"}
    booked = spark.createDataFrame([(f"{sources[p]}:{i}", *charge) for (p, i), charge in charges.items()], CHARGES)
    df = spark.createDataFrame(txns, TRANSACTIONS)
    cat = spark.createDataFrame(catalogue, "name string, type string")
    got = {(r.provider, r.day, r.products_brand, r.operation_type): (r.tr_count, r.sum_amount, r.sum_fee)
           for r in daily_summary_from_transactions(df, booked, cat).collect()}
    expected_types = {"Send Money": "P2P", "send money ": "P2P", "CASH_IN": "IN", "cash-in": "IN", "TTCL Cash In": "IN"}
    expected = defaultdict(lambda: [0, None, None])
    seen = set()
    for p, i, _, _, _, amount, name, _, day in txns:
        kind, fee = charges.get((p, i), (None, None))
        e = expected[(p, day, name, kind or expected_types.get(name))]
        e[0] += 1
        for at, value in ((1, amount), (2, None if (p, i) in seen else fee)):
            if value is not None:
                e[at] = value if e[at] is None else e[at] + value
        seen.add((p, i))
    assert got == {k: tuple(v) for k, v in expected.items()}
