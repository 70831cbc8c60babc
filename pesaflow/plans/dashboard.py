"""The market dashboard.

One scan of the daily rows, one conditional aggregate per provider (with a zero
row per provider so every provider appears), then market totals and shares
over the six resulting rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

from .. import periods
from .. import providers as reg
from ..functions.labels import magnitude_label
from ..functions.labels import share_label
from ..functions.shares import share
from ..operators.filters import filter_day_range
from ..operators.ordering import provider_rank
from ..operators.totals import (
    MEASURES,
    add_market_totals,
    add_share,
    add_share_label,
    provider_day_totals,
    provider_totals,
)

DASHBOARD_COLUMNS = (
    "provider",
    *MEASURES,
    *(f"market_{m}" for m in MEASURES),
    "transaction_share",
    "amount_share",
    "fee_share",
    "transaction_share_label",
    "amount_share_label",
    "fee_share_label",
)

_SHARES = (("transactions", "transaction_share"), ("amount", "amount_share"), ("fee", "fee_share"))


def dashboard(daily: DataFrame, start: str | dt.date, end: str | dt.date, providers: Iterable[str] | None = None) -> DataFrame:
    """Per provider: the five measures, the five market totals, three shares and their labels."""
    return dashboard_from_totals(provider_totals(filter_day_range(daily, start, end), providers))


def dashboard_from_totals(totals: DataFrame) -> DataFrame:
    """The dashboard columns from one zero-filled row of the five measures per provider.

    Rows come in the dashboard's provider order. The market-total window already
    gathers the six rows into one partition, so ordering them adds no exchange.
    """
    out = add_market_totals(totals)
    shares = [share(m, f"market_{m}").alias(s) for m, s in _SHARES]
    labelled = out.select(*out.columns, *shares)
    labels = [share_label(m, s).alias(f"{s}_label") for m, s in _SHARES]
    board = labelled.select(*labelled.columns, *labels).select(*DASHBOARD_COLUMNS)
    return board.sortWithinPartitions(provider_rank(reg.DASHBOARD_ORDER))


def dashboard_default(daily: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """The dashboard for the day before ``as_of`` through ``as_of`` (default today)."""
    start, end = periods.trailing(as_of, 1)
    return dashboard(daily, start, end)


def dashboard_by_day(daily: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The five measures and the day's transaction share per provider and day, zeros included."""
    lo, hi = periods.period(start, end)
    totals = provider_day_totals(filter_day_range(daily, lo, hi), lo, hi)
    out = add_share(totals, "transactions", "transaction_share", partition_by=("day",))
    return out.select("provider", "day", *MEASURES, "transaction_share")


def magnitude_labels(dashboard_rows: DataFrame) -> DataFrame:
    """Short labels of the five measures for each dashboard row."""
    return dashboard_rows.select(
        "provider", *[magnitude_label(m).alias(f"{m}_label") for m in MEASURES]
    )


def share_table(daily: DataFrame, start, end, measure: str) -> DataFrame:
    """One measure per provider and its market share in percent."""
    totals = provider_totals(filter_day_range(daily, start, end)).select("provider", measure)
    return add_share(totals, measure, "percentage")


def percentage_labels(shares: DataFrame, part: str = "transactions") -> DataFrame:
    """Percentage labels for a share table (``provider``, ``part``, ``percentage``)."""
    return add_share_label(shares, part, "percentage", "percentage_label").select(
        "provider", "percentage", "percentage_label"
    )
