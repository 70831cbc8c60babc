"""Transaction search: provider choice, period and optional phone fragment.

A plain search is scans, pushed filters and a union, with no shuffle. Display
numbering (``sn``) and labels are added only on request.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import periods
from .. import providers as reg
from ..functions.labels import magnitude_label
from ..operators.filters import transactions_by_msisdn
from ..operators.ordering import number_rows_counted, provider_rank
from ..sources.tables import TableFolder, union_transactions

log = logging.getLogger(__name__)

SEARCH_COLUMNS = ("provider", "transaction_id", "transaction_date", "sender", "recipient", "amount", "products_brand")
DISPLAY_ORDER = ("provider_rank", "transaction_date", "transaction_id", "sender", "recipient", "amount", "products_brand")


def search_transactions(
    spark: SparkSession,
    tables: TableFolder,
    providers: str | Iterable[str] | None,
    term: str | int | None,
    start: str | dt.date,
    end: str | dt.date,
    whole_end_day: bool = False,
) -> DataFrame:
    """Raw transactions of the chosen providers in the period, optionally by phone fragment.

    Arguments are checked before any data is read; only the chosen feeds are scanned.
    """
    periods.period(start, end)
    periods.phone_term(term)
    txns = union_transactions(spark, tables, providers)
    return transactions_by_msisdn(txns, term, start, end, whole_end_day).select(*SEARCH_COLUMNS)


def number_for_display(rows: DataFrame) -> DataFrame:
    """Add ``provider_rank`` (search sequence) and a gap-free ``sn`` in display order."""
    return _numbered(rows)[0]


def _numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    ranked = rows.withColumn("provider_rank", provider_rank(reg.SEARCH_ORDER))
    order = [F.col(c).asc_nulls_first() for c in DISPLAY_ORDER]
    return number_rows_counted(ranked, order)


def display_search(rows: DataFrame) -> DataFrame:
    """Numbered, labelled search result; logs the number of result rows."""
    numbered, total = _numbered(rows)
    log.info("search found %d transactions", total)
    return numbered.withColumn("amount_label", magnitude_label("amount")).select(
        *SEARCH_COLUMNS, "provider_rank", "sn", "amount_label"
    )
