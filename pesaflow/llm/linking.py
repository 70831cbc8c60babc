"""Linking rows that share keys: which pairs to compare, and what hangs together.

Rows that may be alike share a key. A group's rows are compared inside one task, so
pairs never become rows of a table. What a group returns is a star for each set of
rows that hang together: links from the smallest id to the others, never more than it
has rows. A row that is linked already is not held against its group again from the
other side, so a group of copies takes about one comparison for each row.

Groups of more than GROUP_BYTES are dealt into parts, and every two parts meet in a
task. Memory is bounded then, whatever the size of a group, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most bytes of content that a part of a large group has on average.
GROUP_BYTES = 1 << 23
#: Links that a task gathers before it returns them.
LINKS_AT_ONCE = 10_000
#: Bits of the bitmap that thins out rows before a join.
PLACES = 1 << 24
#: Has Spark remove the files of a query's shuffles when the query ends, not when their owner is garbage.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that ``stored`` made in this run.
_made: set[str] = set()


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder and read them from there. What was shuffled for them is not needed then, and leaves the disks."""
    spark = rows.sparkSession
    before = spark.conf.get(RELEASE_SHUFFLES, None)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(RELEASE_SHUFFLES)
        else:
            spark.conf.set(RELEASE_SHUFFLES, before)
    _made.add(path)
    return spark.read.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``stored`` made in this run, once nothing reads it any more. Any other folder stays."""
    if path in _made:
        _made.remove(path)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def likely_among(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among the wanted values, and few others, without moving any.

    A bitmap has one bit for each hash of a wanted value. ``wanted`` is read twice, so it should be stored.
    """
    def place(frame: DataFrame) -> Column:
        return F.pmod(F.xxhash64(frame[column]), F.lit(PLACES))

    bits = wanted.select(place(wanted).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    marked = rows.withColumn("place", place(rows)).withColumn("bucket", F.bitmap_bucket_number("place")).join(F.broadcast(bits), "bucket")
    bit = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def few_of(rows: DataFrame, wanted: DataFrame, column: str, path: str) -> DataFrame:
    """Join the rows whose ``column`` is among the wanted ones, made for few of many; ``wanted`` is stored at ``path``."""
    wanted = stored(wanted, path)
    return likely_among(rows, wanted, column).join(wanted, column)


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for every id in links ``a``, ``b``.

    Each pass ties the neighbours of every node to the smallest of them, first the
    larger ones, then the rest, until only stars are left. Links with a null end and
    links of a node with itself are left out.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    step = 0
    while True:
        edges = stored(edges, f"{folder}/{step}")
        ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("tied")).union(edges.select("v", F.lit(0)))
        if ends.groupBy("node").agg(F.sum("tied").alias("tied"), F.count("*").alias("n")).where("tied > 0 and n > 1").isEmpty():
            break
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        step += 1
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """The ids and contents of each key, from batches ordered by key; groups of one row are left out."""
    key, ids, contents = None, [], []
    for batch in batches:
        keys, all_ids, all_contents = batch.column(0).to_numpy(), batch.column(1).to_pylist(), batch.column(2).to_pylist()
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ 1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(keys)], strict=True):
            if keys[a] != key:
                if len(ids) > 1:
                    yield ids, contents
                key, ids, contents = keys[a], [], []
            ids += all_ids[a:b]
            contents += all_contents[a:b]
    if len(ids) > 1:
        yield ids, contents


def stars(size: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """The first of each set of rows that hang together, and its others.

    ``alike`` tells which of some rows are linked to a given one.
    """
    left = np.arange(size)
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        found, waiting = [], [first]
        while waiting and len(left):
            linked = alike(waiting.pop(), left)
            if linked.any():
                found.append(left[linked])
                waiting += found[-1].tolist()
                left = left[~linked]
        if found:
            yield first, np.concatenate(found)


def reaching(percent: int, sets: list[bytes], kind: type = np.uint64) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which sets of hashes have a Jaccard similarity of at least ``percent``? None may be empty."""
    joined = np.frombuffer(b"".join(sets), kind)
    size = np.array([len(s) // joined.itemsize for s in sets])
    starts = np.cumsum(size) - size
    known, codes = np.unique(joined, return_inverse=True)

    def alike(one: int, others: np.ndarray) -> np.ndarray:
        marked = np.zeros(len(known), bool)
        marked[codes[starts[one] : starts[one] + size[one]]] = True
        shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)[others]
        return 100 * shared >= percent * (size[one] + size[others] - shared)

    return alike


def link_groups(members: DataFrame, contents: DataFrame, comparison: Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]], folder: str, turns: int = 1) -> DataFrame:
    """``id`` and ``component`` of all ids that are linked to another one of the same key, directly or through others.

    ``members`` has distinct rows of ``key`` and ``id``; ``contents`` has each ``id`` once, with its ``content`` and
    the number of its ``bytes``. ``comparison`` gets the contents of some ids and returns what ``stars`` needs.
    Each key has a copy of its ids' contents. With several ``turns``, only a part of the keys has them at a time.
    """
    # Ids that are alike share many keys. Of keys with the very same ids, one is enough.
    same_ids = [F.bit_xor(F.xxhash64("id")).alias("ids"), F.count("*").alias("n"), F.min("id").alias("low")]
    groups = members.join(contents.select("id", "bytes"), "id").groupBy("key").agg(*same_ids, F.sum("bytes").alias("bytes"))
    groups = groups.where("n > 1").groupBy("ids", "n", "low").agg(F.min("key").alias("key"), F.first("bytes").alias("bytes"))
    groups = stored(groups.select("key", F.when(F.col("bytes") > 2 * GROUP_BYTES, F.ceil(F.col("bytes") / GROUP_BYTES)).otherwise(1).cast("int").alias("parts")), f"{folder}/groups")
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for ids, values in _whole_groups(batches):
            links += [(ids[first], ids[other]) for first, others in stars(len(ids), comparison(values)) for other in others.tolist()]
            if len(links) >= LINKS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(end, pa.int64()) for end in zip(*links, strict=True)], names=["a", "b"])
                links = []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(end, pa.int64()) for end in zip(*links, strict=True)], names=["a", "b"])

    def links(members: DataFrame) -> DataFrame:
        # Each part of a large group meets itself where it meets any other.
        dealt = members.join(groups, "key").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 or part != other")
        met = F.when(F.col("parts") == 1, F.col("key")).otherwise(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
        rows = dealt.select(met.alias("key"), "id").join(contents.select("id", "content"), "id").select("key", "id", "content")
        return rows.repartition("key").sortWithinPartitions("key", "id").mapInArrow(compare, "a long, b long")

    if turns == 1:
        found = links(members)
    else:
        found = reduce(DataFrame.union, [stored(links(members.where(F.pmod(F.xxhash64("key"), F.lit(turns)) == turn)), f"{folder}/turn-{turn}") for turn in range(turns)])
    return components(found, f"{folder}/components")
