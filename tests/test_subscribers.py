"""Phone number profiles from a few transactions, with expected values written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pesaflow.operators.subscribers import subscriber_profiles
from pesaflow.schemas import TRANSACTIONS


def test_profiles(spark):
    # Made-up phone numbers and transactions for the test.
    def row(sender, recipient, amount, day):
        ts = dt.datetime(2024, 1, day, 8)
        return ("Tigo", "1", 20240101080000, sender, recipient, None if amount is None else Decimal(amount), "Send Money", ts, ts.date())

    rows = [
        row("0700 000 001", "+255700000002", "5.00", 1),
        row("0700 000 001", "+255700000002", "5.00", 1),
        row("255700000001", "255700000001", "1.00", 2),
        row("0700000002", "TILL 12", None, 3),
        row(None, "0700000003\n", "9.00", 3),
    ]
    found = {r.phone_number: tuple(r)[1:] for r in subscriber_profiles(spark.createDataFrame(rows, TRANSACTIONS)).collect()}
    day = [dt.datetime(2024, 1, d, 8) for d in (1, 2, 3)]
    assert found == {
        "255700000001": (3, Decimal("11.00"), 1, Decimal("1.00"), 1, 2, day[0], day[1]),
        "255700000002": (1, Decimal("0.00"), 2, Decimal("10.00"), 1, 2, day[0], day[2]),
    }
