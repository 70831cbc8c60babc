"""Per-provider totals, zero filling, market totals and market shares.

All five dashboard measures come from one conditional aggregate over one scan.
Providers without rows get a row by adding one zero row per provider before
the aggregate: no join, and the partial aggregate absorbs any hot provider.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import providers as reg
from ..frames import literal_frame
from ..functions.labels import share_label
from ..functions.shares import share
from ..schemas import TOTAL_MONEY

MEASURES = ("transactions", "amount", "fee", "cash_in", "cash_out")
COUNT_MEASURES = ("transactions",)


def measure_columns(daily: DataFrame) -> list[Column]:
    """The five dashboard measures of one daily row, before summing."""
    amount = F.col("sum_amount")
    return [
        F.col("tr_count").alias("transactions"),
        amount.alias("amount"),
        F.col("sum_fee").alias("fee"),
        F.when(F.col("operation_type") == F.lit("IN"), amount).alias("cash_in"),
        F.when(F.col("operation_type") == F.lit("OUT"), amount).alias("cash_out"),
    ]


def _zero_rows(spark: SparkSession, keys: Sequence[str], key_rows: list[tuple], measures: Sequence[str]) -> DataFrame:
    """One row of zeros per key tuple."""
    schema = [(k, "string") for k in keys] + [(m, "bigint" if m in COUNT_MEASURES else "decimal(20,2)") for m in measures]
    zeros = tuple(0 for _ in measures)
    return literal_frame(spark, schema, [tuple(r) + zeros for r in key_rows])


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    out = []
    for m in measures:
        total = F.sum(m)
        out.append((total if m in COUNT_MEASURES else total.cast(TOTAL_MONEY)).alias(m))
    return out


def fill_missing_providers(
    totals: DataFrame,
    measures: Sequence[str] = MEASURES,
    providers: Iterable[str] | None = None,
) -> DataFrame:
    """Give every provider a row, with 0 for measures that are missing or NULL.

    Works on raw rows or on per-provider totals: zero rows are added for every
    provider and the measures are summed per provider.
    """
    labels = list(reg.resolve(providers))
    spark = totals.sparkSession
    measured = totals.select("provider", *measures).where(F.col("provider").isin(*labels))
    padded = measured.unionByName(_zero_rows(spark, ["provider"], [(p,) for p in labels], measures))
    return padded.groupBy("provider").agg(*_sum_measures(measures))


def provider_totals(daily: DataFrame, providers: Iterable[str] | None = None) -> DataFrame:
    """Transactions, amount, fee, cash-in and cash-out per provider, zeros for providers without rows."""
    return fill_missing_providers(daily.select("provider", *measure_columns(daily)), MEASURES, providers)


def provider_day_totals(daily: DataFrame, start, end, providers: Iterable[str] | None = None) -> DataFrame:
    """The five measures per provider and day of ``start..end``, zeros where there are no rows."""
    labels = list(reg.resolve(providers))
    spark = daily.sparkSession
    # A reversed period has no days (sequence() would count down instead).
    key_rows = [(p,) for p in labels] if start <= end else []
    grid = _zero_rows(spark, ["provider"], key_rows, MEASURES).withColumn(
        "day", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    measured = daily.select("provider", "day", *measure_columns(daily)).where(F.col("provider").isin(*labels))
    return measured.unionByName(grid).groupBy("provider", "day").agg(*_sum_measures(MEASURES))


def market_totals(daily: DataFrame) -> DataFrame:
    """The five measures over all providers: always exactly one row, zeros when empty."""
    sums = []
    for m in MEASURES:
        total = F.sum(m)
        zero = F.lit(0) if m in COUNT_MEASURES else F.lit(0).cast(TOTAL_MONEY)
        sums.append(F.coalesce(total if m in COUNT_MEASURES else total.cast(TOTAL_MONEY), zero).alias(m))
    labels = list(reg.LABELS)
    return daily.where(F.col("provider").isin(*labels)).select(*measure_columns(daily)).agg(*sums)


def add_market_totals(totals: DataFrame, measures: Sequence[str] = MEASURES, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``market_<m>`` columns: each measure summed over the provider rows.

    ``totals`` holds at most one row per provider (per ``partition_by`` group),
    so the window is bounded by the registry size.
    """
    w = Window.partitionBy(*partition_by)
    markets = []
    for m in measures:
        market = F.sum(m).over(w)
        markets.append((market if m in COUNT_MEASURES else market.cast(TOTAL_MONEY)).alias(f"market_{m}"))
    return totals.select(*totals.columns, *markets)


def add_share(totals: DataFrame, measure: str, share_col: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the share of ``measure`` over the providers, in percent."""
    total = F.sum(measure).over(Window.partitionBy(*partition_by)).alias("__pf_total")
    with_total = totals.select(*totals.columns, total)
    return with_total.select(*totals.columns, share(measure, "__pf_total").alias(share_col))


def add_share_label(rows: DataFrame, measure: str, share_col: str, label_col: str) -> DataFrame:
    return rows.select(*rows.columns, share_label(measure, share_col).alias(label_col))
