"""Both summary reports in one frame, for a provider choice, type choice and period.

Rows with ``report = 'operation'`` hold one line per provider, product and
type; rows with ``report = 'type'`` one per provider and type (``operation``
NULL). The type lines are rolled up from the product lines, so the daily rows
are scanned and shuffled once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import periods
from ..operators.filters import filter_day_range, filter_provider
from ..operators.reports import add_magnitude_labels, report_by_operation, type_report_from_operation_report

log = logging.getLogger(__name__)

REPORT_COLUMNS = (
    "report",
    "provider",
    "operation",
    "type",
    "transactions",
    "amount",
    "fee",
    "transactions_label",
    "amount_label",
    "fee_label",
)


@dataclass(frozen=True)
class Reports:
    rows: DataFrame

    def record_counts(self) -> DataFrame:
        """Number of rows of each report: (report, records), zeros included."""
        counts = self.rows.agg(
            F.count(F.when(F.col("report") == "operation", F.lit(1))).alias("operation"),
            F.count(F.when(F.col("report") == "type", F.lit(1))).alias("type"),
        )
        return counts.select(
            F.explode(
                F.array(
                    F.struct(F.lit("operation").alias("report"), F.col("operation").alias("records")),
                    F.struct(F.lit("type").alias("report"), F.col("type").alias("records")),
                )
            ).alias("r")
        ).select("r.report", "r.records")

    def log_record_counts(self) -> dict[str, int]:
        """Compute and log the number of rows of each report (two numbers reach the Spark driver)."""
        counts = {r["report"]: r["records"] for r in self.record_counts().collect()}
        for report, records in counts.items():
            log.info("%s report: %d records", report, records)
        return counts


def reports(
    daily: DataFrame,
    providers: str | Iterable[str] | None,
    operation_type: str | None,
    start: str | dt.date,
    end: str | dt.date,
) -> Reports:
    """Both reports with magnitude labels; sums stay NULL when nothing non-NULL was summed."""
    rows = filter_day_range(filter_provider(daily, providers), start, end)
    by_operation = report_by_operation(rows, operation_type)
    by_type = type_report_from_operation_report(by_operation)
    combined = by_operation.select(F.lit("operation").alias("report"), *by_operation.columns).unionByName(
        by_type.select(F.lit("type").alias("report"), F.lit(None).cast("string").alias("operation"), *by_type.columns)
    )
    return Reports(add_magnitude_labels(combined).select(*REPORT_COLUMNS))


def reports_default(daily: DataFrame, as_of: str | dt.date | None = None) -> Reports:
    """Both reports, all types and all six providers, from seven days before ``as_of`` to ``as_of``."""
    start, end = periods.trailing(as_of, 7)
    return reports(daily, None, None, start, end)
