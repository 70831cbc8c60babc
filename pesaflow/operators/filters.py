"""Row filters on the canonical daily and transaction tables.

Filters are written so that Catalyst can push them to the Parquet scan: day
ranges also compare the raw ``tdate`` text and time ranges compare the raw
``transaction_date`` number, both of which reach ``PushedFilters``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import periods
from .. import providers as reg

# Type choices that switch the type filter off.
NO_TYPE_FILTER = (None, "", "All")


def filter_provider(rows: DataFrame, choice: str | Iterable[str] | None) -> DataFrame:
    """Keep the chosen providers' rows; ``All``, ``""`` or ``None`` keep every row.

    An unknown provider raises ``ValueError`` before any data is read.
    """
    chosen = reg.resolve(choice)
    if chosen == reg.LABELS:
        return rows
    return rows.where(F.col("provider").isin(*chosen))


def filter_day_range(daily: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Keep rows whose day lies from ``start`` to ``end``, both included.

    A reversed range keeps nothing. A NULL day never matches.
    """
    lo, hi = periods.period(start, end)
    return daily.where(F.col("day").between(F.lit(lo), F.lit(hi)))


def trailing_period(daily: DataFrame, as_of: str | dt.date | None, days: int) -> DataFrame:
    """Keep rows from ``days`` days before ``as_of`` through ``as_of``, both included."""
    lo, hi = periods.trailing(as_of, days)
    return filter_day_range(daily, lo, hi)


def filter_operation_type(daily: DataFrame, operation_type: str | None) -> DataFrame:
    """Keep rows whose type equals ``operation_type`` exactly; ``All``, ``""`` or ``None`` keep all."""
    if operation_type in NO_TYPE_FILTER:
        return daily
    return daily.where(F.col("operation_type") == F.lit(operation_type))


def transactions_in_period(
    txns: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    whole_end_day: bool = False,
) -> DataFrame:
    """Keep transactions from the start day's midnight to the end day's midnight, both included.

    By default the end day counts only its first second (its midnight), as the
    search has always worked; ``whole_end_day=True`` keeps the end day through
    23:59:59. NULL and malformed dates never match.
    """
    lo, hi = periods.period(start, end)
    upper = periods.last_second_key(hi) if whole_end_day else periods.midnight_key(hi)
    return txns.where(F.col("transaction_date").between(F.lit(periods.midnight_key(lo)), F.lit(upper)))


def transactions_by_msisdn(
    txns: DataFrame,
    term: str | int | None,
    start: str | dt.date,
    end: str | dt.date,
    whole_end_day: bool = False,
) -> DataFrame:
    """Transactions in the period whose sender or recipient contains the phone term.

    The term is read as an integer first (see ``periods.phone_term``); an empty
    term means no phone filter. A row matching on both sides appears once, and a
    NULL side does not hide a match on the other.
    """
    digits = periods.phone_term(term)
    rows = transactions_in_period(txns, start, end, whole_end_day)
    if digits is None:
        return rows
    # In a filter, NULL OR TRUE is TRUE and NULL alone drops the row, so a NULL
    # side neither hides nor fakes a match; the plain form reaches the scan.
    return rows.where(F.col("sender").contains(digits) | F.col("recipient").contains(digits))
