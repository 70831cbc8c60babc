"""Dashboard and reports on a small hand-made daily table.

Zantel has no rows, Viettel has none in the period, one Airtel row lies just
after it, a product sits under two types, fees are NULL or zero.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pesaflow.operators import filters, totals
from pesaflow.plans.dashboard import dashboard, dashboard_by_day, dashboard_default
from pesaflow.plans.reports import reports

from .conftest import daily_frame

# Made-up daily summary rows for the test.
ROWS = [
    ("Airtel", "20240101", "Deposit", "IN", 10, "1000.00", None),
    ("Airtel", "20240102", "Deposit", "IN", 5, "125.00", None),
    ("Airtel", "20240102", "Withdraw", "OUT", 5, "1550.00", "30.00"),
    ("Airtel", "20240103", "Withdraw", "OUT", 99, "9999.00", "99.00"),
    ("Vodacom", "20240101", "Send", "P2P", 30, "5000.00", "50.00"),
    ("Vodacom", "20240101", "Send", "P2P NR", 10, "1000.00", "15.00"),
    ("Vodacom", "20240102", "Send Bulk", "P2P", 10, "325.00", "5.00"),
    ("Tigo", "20240102", "Deposit", "IN", 9, "999.00", "0.00"),
    ("Viettel", "20231231", "Deposit", "IN", 7, "700.00", "7.00"),
    ("TTCL", "20240102", "Unknown", None, 1, "1.00", "0.00"),
    ("TTCL", "2024-01-02", "Bad day", "IN", 1000, "1000.00", "1.00"),
]

EXPECTED = {
    "Airtel": (20, "2675.00", "30.00", "1125.00", "1550.00", "25.0%", "26.8%", "30.0%"),
    "Vodacom": (50, "6325.00", "70.00", "0.00", "0.00", "62.5%", "63.2%", "70.0%"),
    "Tigo": (9, "999.00", "0.00", "999.00", "0.00", "11.2%", "10.0%", "0%"),
    "Viettel": (0, "0.00", "0.00", "0.00", "0.00", "0%", "0%", "0%"),
    "Zantel": (0, "0.00", "0.00", "0.00", "0.00", "0%", "0%", "0%"),
    "TTCL": (1, "1.00", "0.00", "0.00", "0.00", "1.2%", "0.0%", "0%"),
}


@pytest.fixture(scope="module")
def daily(spark):
    return daily_frame(spark, ROWS)


def test_dashboard_rows(daily):
    out = {r["provider"]: r for r in dashboard(daily, "2024-01-01", "2024-01-02").collect()}
    assert set(out) == set(EXPECTED)
    for provider, (n, amount, fee, cin, cout, tl, al, fl) in EXPECTED.items():
        r = out[provider]
        assert (r.transactions, r.amount, r.fee, r.cash_in, r.cash_out) == (
            n, Decimal(amount), Decimal(fee), Decimal(cin), Decimal(cout)
        ), provider
        assert (r.transaction_share_label, r.amount_share_label, r.fee_share_label) == (tl, al, fl), provider
        assert (r.market_transactions, r.market_amount, r.market_fee, r.market_cash_in, r.market_cash_out) == (
            80, Decimal("10000.00"), Decimal("100.00"), Decimal("2124.00"), Decimal("1550.00")
        )
    assert sum(r.transaction_share for r in out.values()) == pytest.approx(100.0)
    assert sum(r.amount_share for r in out.values()) == pytest.approx(100.0)


def test_dashboard_with_no_rows_in_period(daily):
    out = dashboard(daily, "2025-01-01", "2025-01-31").collect()
    assert len(out) == 6
    assert all(r.transactions == 0 and r.transaction_share == 0.0 and r.transaction_share_label == "0%" for r in out)


def test_share_is_null_when_parts_cancel(spark):
    rows = [("Airtel", "20240101", "A", "IN", 1, "10.00", "1.00"), ("Tigo", "20240101", "B", "OUT", 1, "-10.00", "1.00")]
    out = {r.provider: r for r in dashboard(daily_frame(spark, rows), "2024-01-01", "2024-01-01").collect()}
    assert out["Airtel"].amount_share is None and out["Airtel"].amount_share_label is None
    assert out["Viettel"].amount_share == 0.0 and out["Viettel"].amount_share_label == "0%"


def test_dashboard_default_is_two_days(daily):
    got = {r.provider: r.transactions for r in dashboard_default(daily, "2024-01-02").collect()}
    assert got == {"Airtel": 20, "Vodacom": 50, "Tigo": 9, "Viettel": 0, "Zantel": 0, "TTCL": 1}


def test_dashboard_by_day_covers_every_provider_and_day(daily):
    rows = dashboard_by_day(daily, "2024-01-01", "2024-01-03").collect()
    assert len(rows) == 18
    by = {(r.provider, r.day.day): r for r in rows}
    assert by[("Airtel", 3)].transactions == 99 and by[("Airtel", 3)].transaction_share == 100.0
    assert by[("Zantel", 1)].transactions == 0 and by[("Zantel", 1)].transaction_share == 0.0
    for day in (1, 2):
        assert sum(by[(p, day)].transaction_share for p in EXPECTED) == pytest.approx(100.0)


def test_dashboard_by_day_of_a_reversed_period_is_empty(daily):
    assert dashboard_by_day(daily, "2024-01-03", "2024-01-01").count() == 0


def test_market_totals_is_one_row_also_when_empty(daily):
    assert totals.market_totals(filters.filter_day_range(daily, "2030-01-01", "2030-01-02")).collect() == [
        (0, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))
    ]
    one = totals.market_totals(filters.filter_day_range(daily, "2024-01-01", "2024-01-02")).first()
    assert one.transactions == 80 and one.cash_in == Decimal("2124.00")


def test_reversed_and_one_day_ranges(daily):
    assert filters.filter_day_range(daily, "2024-01-02", "2024-01-01").count() == 0
    assert {r.day.day for r in filters.filter_day_range(daily, "2024-01-02", "2024-01-02").collect()} == {2}


def test_combined_reports_add_up_to_dashboard(daily):
    rep = reports(daily, "All", None, "2024-01-01", "2024-01-02")
    rows = rep.rows.collect()
    ops = [r for r in rows if r.report == "operation"]
    types = [r for r in rows if r.report == "type"]
    assert len(ops) == 7 and len(types) == 6 and all(r.operation is None for r in types)
    for t in types:
        parts = [o for o in ops if o.provider == t.provider and o.type == t.type]
        assert sum(o.transactions for o in parts) == t.transactions
    board = {r.provider: r.transactions for r in dashboard(daily, "2024-01-01", "2024-01-02").collect()}
    for p, n in board.items():
        assert sum(t.transactions for t in types if t.provider == p) == n
    counts = {r.report: r.records for r in rep.record_counts().collect()}
    assert counts == {"operation": 7, "type": 6}
    airtel_in = next(t for t in types if t.provider == "Airtel" and t.type == "IN")
    assert (airtel_in.transactions_label, airtel_in.amount_label, airtel_in.fee_label) == ("15.00", "1.12 K", None)


def test_reports_for_provider_list(daily):
    rows = reports(daily, ["Vodacom", "Tigo"], "P2P", "2024-01-01", "2024-01-02").rows.collect()
    assert {(r.report, r.provider, r.type) for r in rows} == {
        ("operation", "Vodacom", "P2P"),
        ("type", "Vodacom", "P2P"),
    }


def test_provider_choice(daily):
    assert filters.filter_provider(daily, "All").count() == daily.count()
    assert filters.filter_provider(daily, "").count() == daily.count()
    assert {r.provider for r in filters.filter_provider(daily, ["Viettel", "TTCL"]).collect()} == {"Viettel", "TTCL"}
    with pytest.raises(ValueError):
        filters.filter_provider(daily, "Halotel")


def test_operation_type_choice(daily):
    assert filters.filter_operation_type(daily, "All").count() == daily.count()
    assert filters.filter_operation_type(daily, None).count() == daily.count()
    assert filters.filter_operation_type(daily, "P2P NR").count() == 1
    assert filters.filter_operation_type(daily, "p2p nr").count() == 0


def test_fill_missing_providers_from_partial_totals(spark):
    partial = spark.createDataFrame([("Airtel", 3, None)], "provider string, transactions bigint, amount decimal(30,2)")
    got = {r.provider: (r.transactions, r.amount) for r in totals.fill_missing_providers(partial, ("transactions", "amount")).collect()}
    assert got["Airtel"] == (3, Decimal("0.00"))
    assert got["TTCL"] == (0, Decimal("0.00")) and len(got) == 6


def test_bad_day_rows_never_match(daily):
    assert daily.where(F.col("products_brand") == "Bad day").count() == 0
