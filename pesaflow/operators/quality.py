"""Load checks of the raw sources, one row per provider.

Exact repeats are found by grouping on every column (NULLs compare equal) with
a per-group count; the flag columns are functions of the group key, so one pass
of partial aggregation yields every figure, and a hot group of copies collapses
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import providers as reg
from ..frames import literal_frame
from ..functions.keys import day_from_tdate, ts_from_transaction_date
from ..sources.tables import provider_of_source

# The operation type codes the providers use.
KNOWN_OPERATION_TYPES = (
    "IN",
    "OUT",
    "P2P",
    "P2P NR",
    "B2P",
    "B2P NR",
    "P2B",
    "B2B",
    "O2P",
    "O2B",
    "A2A",
    "AIRTIME",
    "USER OP",
    "MERCHANT OP",
    "OPER OP",
    "OTH",
)


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _per_provider(rows: DataFrame, columns: list[str], flags: dict[str, Column]) -> DataFrame:
    """rows, exact_repeats and one count per flag, with zeros for a provider without rows.

    Two shuffles: one to group identical rows, one per provider. The zero rows
    join before the second, as groups of size 0 that count as no distinct row.
    """
    groups = rows.groupBy("provider", *columns).agg(F.count(F.lit(1)).alias("__n"))
    names = list(flags)
    per_group = groups.where(F.col("provider").isin(*reg.LABELS)).select(
        "provider",
        F.col("__n"),
        *[(_flag(cond) * F.col("__n")).cast("bigint").alias(name) for name, cond in flags.items()],
    )
    zeros = literal_frame(
        rows.sparkSession,
        [("provider", "string"), ("__n", "bigint"), *[(n, "bigint") for n in names]],
        [(p, 0, *[0] * len(names)) for p in reg.LABELS],
    )
    padded = per_group.unionByName(zeros)
    return padded.groupBy("provider").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        (F.sum("__n") - F.count(F.when(F.col("__n") > 0, F.lit(1)))).cast("bigint").alias("exact_repeats"),
        *[F.sum(n).cast("bigint").alias(n) for n in names],
    )


def transactions_quality(txns: DataFrame) -> DataFrame:
    """Per provider: rows, exact repeats, unusable times and missing or negative values.

    ``txns`` is the provider-tagged union of the raw feeds.
    """
    cols = ["transaction_id", "transaction_date", "sender", "recipient", "amount", "products_brand"]
    flags = {
        "invalid_dates": ts_from_transaction_date("transaction_date").isNull(),
        "null_senders": F.col("sender").isNull(),
        "null_recipients": F.col("recipient").isNull(),
        "null_amounts": F.col("amount").isNull(),
        "negative_amounts": F.coalesce(F.col("amount") < 0, F.lit(False)),
    }
    return _per_provider(txns, cols, flags)


def daily_reports_quality(daily_reports: DataFrame) -> DataFrame:
    """Per provider: rows, exact repeats, bad days, unknown type codes and missing values.

    ``daily_reports`` is the raw daily summary table with its ``source`` column.
    """
    cols = ["source", "tdate", "products_brand", "operation_type", "tr_count", "sum_amount", "sum_fee"]
    t = F.col("operation_type")
    flags = {
        "invalid_days": day_from_tdate("tdate").isNull(),
        "unknown_types": t.isNotNull() & ~t.isin(*KNOWN_OPERATION_TYPES),
        "null_types": t.isNull(),
        "null_counts": F.col("tr_count").isNull(),
        "null_amounts": F.col("sum_amount").isNull(),
    }
    tagged = daily_reports.withColumn("provider", provider_of_source("source"))
    return _per_provider(tagged, cols, flags)
