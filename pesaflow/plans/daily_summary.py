"""Daily summaries built from the raw transaction feeds, and their comparison with the reported ones.

Types and fees come from the charges that the providers booked, matched on the feed's
name and the transaction id. A charge is one booking, so its fee counts once, however
often the feed repeats the transaction. Where no type was booked, it comes from the
operation catalogue, matched on a normalized product name so that the providers' naming
styles (``Send Money``, ``SEND_MONEY``, ``send-money``, ``TTCL Send Money``) meet the
catalogue's; names that match no entry get a NULL type. A product listed under several
types takes the first in alphabetical order. Rows and amounts are counted as delivered,
exact repeats included, like the summaries the providers load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import providers as reg
from ..functions.sql import ident, text
from ..schemas import MONEY, TOTAL_MONEY


def product_key(name: str | Column, provider: str | Column | None = None) -> Column:
    """Case-folded product name with ``_``/``-`` as spaces, single spaces, no provider prefix."""
    n = F.col(name) if isinstance(name, str) else name
    key = F.regexp_replace(F.regexp_replace(F.lower(F.trim(n)), r"[_\-]+", " "), r"\s+", " ")
    if provider is None:
        return key
    p = F.lower(F.col(provider) if isinstance(provider, str) else provider)
    prefix = F.concat(p, F.lit(" "))
    return F.when(F.startswith(key, prefix), F.substr(key, F.length(prefix) + 1)).otherwise(key)


def catalogue_types(catalogue: DataFrame) -> DataFrame:
    """One type per normalized catalogue name (``name``, ``type`` columns of the catalogue)."""
    return (
        catalogue.where(F.col("type").isNotNull())
        .select(product_key("name").alias("product_key"), F.col("type"))
        .groupBy("product_key")
        .agg(F.min("type").alias("operation_type"))
    )


def charge_reference(provider: str = "provider", transaction_id: str = "transaction_id") -> Column:
    """The reference under which a provider's transaction is charged."""
    cases = " ".join(f"WHEN {text(p.label)} THEN {text(p.source)}" for p in reg.PROVIDERS)
    return F.concat(F.expr(f"CASE {ident(provider)} {cases} END"), F.lit(":"), F.col(transaction_id))


def with_charges(txns: DataFrame, charges: DataFrame) -> DataFrame:
    """Transactions with the booked type and fee; repeats of a transaction become one row with their sums.

    The join, the merging of repeats and the choice of the row that gets the fee all
    work on the reference, so the transactions are shuffled once.
    """
    booked = charges.where("reference IS NOT NULL").groupBy("reference").agg(F.min(F.struct("operation_type", "fee")).alias("charge"))
    rows = txns.select(charge_reference().alias("reference"), "provider", "day", "products_brand", "amount").join(booked, "reference", "left")
    merged = rows.groupBy("reference", "provider", "day", "products_brand").agg(
        F.count(F.lit(1)).alias("tr_count"), F.sum("amount").alias("sum_amount"), F.first("charge").alias("charge")
    )
    first = F.row_number().over(Window.partitionBy("reference").orderBy("day", "products_brand")) == 1
    return merged.select("provider", "day", "products_brand", "tr_count", "sum_amount", F.col("charge.operation_type").alias("booked_type"), F.when(first, F.col("charge.fee")).alias("fee"))


def daily_summary_from_transactions(txns: DataFrame, charges: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Canonical daily rows (count, amount, fee) per provider, day, product and type.

    ``txns`` are canonical transactions with a valid time, ``charges`` the providers'
    bookings; ``catalogue`` is an operation catalogue (``name``, ``type``).
    """
    def summed(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy("provider", "day", "products_brand", *by).agg(F.sum("tr_count").alias("tr_count"), F.sum("sum_amount").cast(MONEY).alias("sum_amount"), F.sum("fee").cast(MONEY).alias("fee"))

    # A product's type depends on its name alone, so the few groups are typed, not the transactions.
    summary = summed(with_charges(txns, charges), "booked_type")
    keyed = summary.withColumn("product_key", product_key("products_brand", "provider")).join(catalogue_types(catalogue), "product_key", "left")
    typed = summed(keyed.withColumn("operation_type", F.coalesce("booked_type", "operation_type")), "operation_type")
    return typed.select("provider", "day", "products_brand", "operation_type", "tr_count", "sum_amount", F.col("fee").alias("sum_fee")).where(F.col("provider").isin(*reg.LABELS))


def reconcile(reported: DataFrame, counted: DataFrame) -> DataFrame:
    """Reported and counted daily rows side by side, per provider, day and product.

    Names are compared without outer spaces and case. Both sides are grouped together,
    so a row of either side is in exactly one group, whether the other side has it or not.
    """
    measures = (("transactions", "tr_count"), ("amount", "sum_amount"), ("fee", "sum_fee"))
    sides = {"reported": reported, "counted": counted}
    rows = reduce(DataFrame.unionByName, [df.select("provider", "day", F.lower(F.trim("products_brand")).alias("product"), F.lit(side).alias("side"), *[c for _, c in measures]) for side, df in sides.items()])

    def total(side: str, column: str, name: str) -> Column:
        value = F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0))
        return value.cast("bigint" if name == "transactions" else TOTAL_MONEY).alias(f"{side}_{name}")

    groups = rows.groupBy("provider", "day", "product").agg(
        *[total(side, column, name) for name, column in measures for side in sides], *[F.count_if(F.col("side") == side).alias(side) for side in sides]
    )
    equal = reduce(Column.__and__, [F.col(f"reported_{name}") == F.col(f"counted_{name}") for name, _ in measures])
    status = F.when(F.col("reported") == 0, "not reported").when(F.col("counted") == 0, "no transactions").when(equal, "equal").otherwise("different")
    return groups.withColumn("status", status).drop(*sides)
