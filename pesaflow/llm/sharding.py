"""Sharding by best-fit-decreasing bin packing: few shards of a fixed capacity, or a fixed number of nearly equal ones.

Equal texts stay together. Their groups are packed largest first, each into the
shard with the least room that still suffices; a balanced tree over the remaining
capacities finds it. Only groups that are large against a shard are packed one by
one. The many small ones first join bundles, so the list to pack stays short
however many documents there are.

Null texts count as empty with regard to size and form a group of their own. A
group larger than the capacity gets a shard to itself. An empty table gives none.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir

SHARDS = 24
#: Bytes that a row needs besides its text.
ROW_BYTES = 8
#: Bundles for each shard; a group that outweighs an average bundle is packed by itself.
BUNDLES_PER_SHARD = 32
#: Rows of one shard that one task numbers.
ROWS_PER_PART = 1_000_000


class CapacityTree:
    """A multiset of whole numbers that finds the smallest one not below another, in a tree over their binary digits."""

    def __init__(self, largest: int):
        self.depth = max(1, largest.bit_length())
        self.count: Counter[tuple[int, int]] = Counter()

    def add(self, value: int, times: int = 1) -> None:
        for level in range(self.depth + 1):
            self.count[level, value >> level] += times

    def at_least(self, value: int) -> int | None:
        if value >> self.depth:
            return None
        if self.count[0, value]:
            return value
        for level in range(self.depth):
            node = value >> level
            if not node & 1 and self.count[level, node + 1]:
                node += 1
                for below in range(level - 1, -1, -1):
                    node = node * 2 if self.count[below, node * 2] else node * 2 + 1
                return node
        return None


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """A shard number for each size; none holds more than ``capacity`` unless a single size does."""
    tree, open_shards, shards = CapacityTree(capacity), defaultdict(list), [0] * len(sizes)
    n = 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room = tree.at_least(sizes[i])
        if room is None:
            shard, room = n, max(capacity, sizes[i])
            n += 1
        else:
            tree.add(room, -1)
            shard = open_shards[room].pop()
        shards[i] = shard
        left = room - sizes[i]
        tree.add(left)
        open_shards[left].append(shard)
    return shards


def pack_evenly(sizes: Sequence[int], shards: int) -> list[int]:
    """The packing with the smallest capacity found that needs no more than ``shards``."""
    low, high = max(1, math.ceil(sum(sizes) / shards)), max(1, sum(sizes))
    best = [0] * len(sizes)
    while low <= high:
        capacity = (low + high) // 2
        packed = best_fit_decreasing(sizes, capacity)
        if max(packed, default=0) < shards:
            best, high = packed, capacity - 1
        else:
            low = capacity + 1
    return best


def assign_shards(docs: DataFrame, shards: int | None = SHARDS, capacity: int | None = None, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per document: ``size``, ``text_crc32``, ``shard`` and its ``slot``, counted from 0 in each shard.

    Give the number of ``shards``, or ``None`` and a ``capacity`` in bytes.
    """
    spark = docs.sparkSession
    plain = docs.select(docs[id_column].alias(id_column), docs[text].alias("text"))
    measured = plain.select(
        id_column,
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.coalesce(F.md5("text"), F.lit("null")).alias("group"),
    )
    path = new_run_dir(spark, "sharding")
    measured.write.parquet(path)
    rows = spark.read.parquet(path)
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_bundles = BUNDLES_PER_SHARD * (shards or max(1, math.ceil(total / capacity)))
    # Bundles get ever larger shares of the groups, so that small ones are left to fill the last gaps.
    part = F.pmod(F.xxhash64("group"), F.lit(1 << 30)) / float(1 << 30)
    bundle = F.floor(F.sqrt(part) * n_bundles).cast("string")
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes")).withColumn("alone", F.col("bytes") * n_bundles > total)
    packs = groups.groupBy(F.when(F.col("alone"), F.col("group")).otherwise(bundle).alias("pack"), "alone").agg(F.sum("bytes").alias("bytes")).orderBy("pack").collect()
    sizes = [p.bytes for p in packs]
    packed = pack_evenly(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)
    plan = spark.createDataFrame([(p.pack, p.alone, s) for p, s in zip(packs, packed, strict=True)], "pack string, alone boolean, shard int")
    alone = plan.where("alone").select(F.col("pack").alias("group"), F.col("shard").alias("own_shard"))
    bundled = plan.where("not alone").select("pack", "shard")
    placed = (
        rows.join(F.broadcast(alone), "group", "left").withColumn("pack", bundle).join(F.broadcast(bundled), "pack", "left")
        .withColumn("shard", F.coalesce("own_shard", "shard"))
        .withColumn("part", F.pmod(F.xxhash64(id_column), F.lit(8 + n // ROWS_PER_PART)))
    )
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    in_part = F.row_number().over(Window.partitionBy("shard", "part").orderBy(id_column)) - 1
    return placed.withColumn("at", in_part).join(offsets, ["shard", "part"]).select(id_column, "size", "text_crc32", "shard", (F.col("offset") + F.col("at")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
