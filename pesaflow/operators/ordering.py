"""Display order: provider ranks and gap-free serial numbers.

``number_rows`` numbers a whole result 1..N in a given order without moving
all rows to one task. It range-partitions the rows on the full sort key (plus a
per-row tie-breaker, so even millions of identical rows spread over many
tasks), fixes that partitioning with a checkpoint, counts rows per partition
and adds each partition's running offset. Only the per-partition counts reach
the Spark driver (one number per partition, however large the data), and the
offsets go back as one array literal.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root

log = logging.getLogger(__name__)


def provider_rank(sequence: Sequence[str], provider: str | Column = "provider") -> Column:
    """1-based position of the provider in ``sequence`` (0 if absent), as INT."""
    p = F.col(provider) if isinstance(provider, str) else provider
    return F.array_position(F.array(*[F.lit(s) for s in sequence]), p).cast("int")


def order_by_provider(rows: DataFrame, sequence: Sequence[str], *then: Column | str) -> DataFrame:
    """Add ``provider_rank`` and sort by it, then by ``then`` (default: nothing)."""
    ranked = rows.withColumn("provider_rank", provider_rank(sequence))
    return ranked.orderBy(F.col("provider_rank"), *then)


def number_rows_counted(rows: DataFrame, order: Sequence[Column | str], sn: str = "sn") -> tuple[DataFrame, int]:
    """Add a 1..N serial number column following ``order``; also return N.

    Ties get consecutive numbers in an unspecified order. The rows are
    materialized once in the session's checkpoint folder so that the count and
    the numbering see the same partitions.
    """
    shared_root(rows.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    tie = "__pf_tie"
    ordered = rows.withColumn(tie, F.monotonically_increasing_id()).orderBy(*keys, F.col(tie))
    fixed = ordered.drop(tie).checkpoint(eager=True)
    sizes = dict(fixed.groupBy(F.spark_partition_id().alias("p")).count().collect())
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    part = F.spark_partition_id()
    in_part = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), part + 1)
    log.info("numbered %d rows over %d partitions", total, len(offsets))
    return fixed.withColumn(sn, offset + in_part + F.lit(1)), total


def number_rows(rows: DataFrame, order: Sequence[Column | str], sn: str = "sn") -> DataFrame:
    """Add a 1..N serial number column following ``order`` over the whole result."""
    return number_rows_counted(rows, order, sn)[0]


def running_counts_by_key(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    flags: dict[str, Column],
) -> DataFrame:
    """For each row, how many earlier rows of the same key (in ``order``) have each flag set.

    ``flags`` maps an output column name to a boolean column. A key holding a
    large share of all rows is not processed by one task: the rows are
    range-partitioned on (key, order) and materialized, counts are taken per
    (partition, key), and each partition adds the totals of the same key in the
    partitions before it. Per key, that carry table has at most one row per
    partition.
    """
    spark = rows.sparkSession
    shared_root(spark)
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    tie, part = "__pf_tie", "__pf_part"
    flagged = rows.withColumn(tie, F.monotonically_increasing_id())
    for name, cond in flags.items():
        flagged = flagged.withColumn(f"__pf_f_{name}", F.when(cond, F.lit(1)).otherwise(F.lit(0)))
    fixed = flagged.orderBy(F.col(key), *keys, F.col(tie)).checkpoint(eager=True).withColumn(
        part, F.spark_partition_id()
    )
    local_w = Window.partitionBy(part, key).orderBy(*keys, F.col(tie)).rowsBetween(Window.unboundedPreceding, -1)
    local = fixed
    for name in flags:
        local = local.withColumn(f"__pf_l_{name}", F.coalesce(F.sum(f"__pf_f_{name}").over(local_w), F.lit(0)))
    per_part = fixed.groupBy(part, key).agg(*[F.sum(f"__pf_f_{n}").alias(f"__pf_c_{n}") for n in flags])
    carry_w = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(
        part,
        key,
        *[F.coalesce(F.sum(f"__pf_c_{n}").over(carry_w), F.lit(0)).alias(f"__pf_k_{n}") for n in flags],
    )
    joined = local.join(carry, [part, key], "left")
    out = joined
    for name in flags:
        out = out.withColumn(name, (F.col(f"__pf_l_{name}") + F.coalesce(F.col(f"__pf_k_{name}"), F.lit(0))).cast("bigint"))
    drop = [tie, part] + [f"__pf_{p}_{n}" for n in flags for p in ("f", "l", "k")]
    return out.drop(*drop)
