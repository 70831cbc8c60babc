"""N-gram Jaccard join: which documents share nearly all their word n-grams?

Sets that are alike have similar sizes and differ in a limited number of members. So
each size band cuts the range of hashes into more parts than that number, and one
part at least is the same in both sets. A tile holds the sets of a band that agree
in one part. Unrelated sets hardly ever do, however common each single n-gram is.

Low thresholds would leave only two or three members to a part. There, a tile holds
the sets of a band that have one of their rarest n-grams in common, since sets that
are alike share one of these. The n-grams that the whole table has most come last,
and otherwise the longest come first, since long words are rare. The counts are kept
in a fixed number of buckets.

Within a tile, bitmaps of hashed n-grams give an upper bound of the overlap. What hangs
together by that bound forms a group, whose sets are then read in full, each once, and
intersected. The result is exact, up to equal 64-bit hashes of different n-grams. Equal
sets are joined once, whatever their number (see ``linking`` for large groups).

Words are runs without white space, A-Z in lower case. A document of fewer words
than the n-gram has its whole sequence as the only member. Null texts and texts
without words have an empty set, and are linked with nothing. Rows that repeat an
id are each judged by their own text. Rows without an id take no part and have no
component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .blocks import Block, blocks, map_texts, mix, ngram_hashes
from .linking import few_of, likely_among, link_groups, reaching, stored
from .packed import flat, shared_keys

#: Buckets that count n-grams.
BUCKETS = 1 << 20
#: Groups in which the tasks' counts are added up first.
MERGED = 1000
#: From this threshold on, the parts of a set are long enough to tell unrelated sets apart.
PARTS_FROM = 85
#: How much larger the largest set of a size band is than the smallest.
BAND_WIDTH = 1.5


def shingle_sets(block: Block, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct n-gram hashes in ascending order, and the number of bytes in each one's words."""
    hashes = ngram_hashes(block.word_hash, n)
    starts, ends = block.word_bounds
    bytes_before = np.concatenate([[0], np.cumsum(ends - starts)])
    for a, b in zip(block.first_word.tolist(), block.first_word[1:].tolist(), strict=False):
        size = min(n, b - a)
        found = hashes[a : b - n + 1] if b - a >= n else ngram_hashes(block.word_hash[a:b], size) if size else hashes[:0]
        found, first = np.unique(found, return_index=True)
        yield found, bytes_before[a + first + size] - bytes_before[a + first]


def _common_ngrams(docs: DataFrame, text: str, n: int) -> np.ndarray:
    """For each bucket of n-grams, how far above the average it is filled: 0 for most, more for common n-grams."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0), fold_case=True):
                total += np.bincount(ngram_hashes(block.word_hash, n) & np.uint64(BUCKETS - 1), minlength=BUCKETS)
        parts = total.reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([p.astype(np.uint32).tobytes() for p in parts], pa.binary())], names=["part", "counts"])

    def added(counted: GroupedData, kind: type) -> DataFrame:
        def add(tables: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(c.as_py(), kind).astype(np.int64) for c in tables.column("counts"))
            return pa.table({"part": pa.array([tables.column("part")[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

        return counted.applyInArrow(add, "part int, counts binary")

    # In two levels, so that no task gathers the counts of all others.
    counted = docs.select(docs[text]).mapInArrow(count, "part int, counts binary")
    counted = added(added(counted.groupBy("part", F.pmod(F.spark_partition_id(), F.lit(MERGED))), np.uint32).groupBy("part"), np.int64)
    total = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(r.counts, np.int64) for r in sorted(counted.collect())]])
    if not total.sum():
        return np.zeros(BUCKETS, np.uint8)
    return np.clip(np.floor(2 * np.log2(np.maximum(total / total.mean(), 1))), 0, 255).astype(np.uint8)


def _shared_by(size: int, percent: int) -> int:
    """So many first members of each set, in any order common to all, hold a shared one if the sets reach the threshold."""
    return size + (-percent * size // 100) + 1


@lru_cache(maxsize=1024)
def _bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """The size bands of a set: its own, and a smaller one that may hold a partner.

    Each has its upper end, the number of its parts, and how many of these are equal
    at least in two sets that reach the threshold. One of these should not be empty.
    """
    out = []
    end = 1
    while True:
        if 100 * end >= percent * size:
            changes = (100 - percent) * end // percent
            parts = changes + 1
            # Some parts may be empty, most of all in the band's smallest sets; a few more parts make up for those.
            while parts < 2 * changes and parts - changes <= (empty := parts * math.exp(-end / BAND_WIDTH / parts)) + 3 * math.sqrt(empty):
                parts += 1
            out.append((end, parts, parts - changes))
        if end >= size:
            return out
        end = max(end + 1, int(end * BAND_WIDTH))


def _part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's tiles by its parts: two sets that reach the threshold have one in common."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found))])
    keys = []
    for end, parts, equal in _bands(len(found), percent):
        cuts = np.searchsorted(found, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)) if parts > 1 else []
        cuts = np.concatenate([[0], cuts, [len(found)]]).astype(np.int64)
        filled = np.flatnonzero(np.diff(cuts))
        band = mix(np.array([end], np.uint64))
        keys.append(mix(sums[cuts[filled + 1]] - sums[cuts[filled]] + mix(band + filled.astype(np.uint64))))
        if equal <= parts - len(filled):
            # All equal parts may be empty if the other set has as many empty ones. Two such sets share one of each one's first members.
            keys.append(mix(found[: _shared_by(len(found), percent)] ^ band))
    return np.concatenate(keys).astype(np.int64)


def _rare_keys(found: np.ndarray, length: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of a set's tiles by its rarest members: two sets that reach the threshold have one in common."""
    order = np.lexsort((found, -length, common[found & np.uint64(BUCKETS - 1)]))[: _shared_by(len(found), percent)]
    return np.concatenate([mix(found[order] + np.uint64(end)) for end, _, _ in _bands(len(found), percent)]).astype(np.int64)


def _bitmap(found: np.ndarray) -> bytes:
    """One bit for each hashed member, in a map of more than eight and at most sixteen bits a member, after the set's size."""
    width = 8 << max(3, len(found).bit_length())
    bits = np.zeros(width, bool)
    bits[found >> np.uint64(32) & np.uint64(width - 1)] = True
    return len(found).to_bytes(8, "little") + np.packbits(bits, bitorder="little").tobytes()


def _set_id(found: np.ndarray) -> int | None:
    """A set's own hash; none for the empty set."""
    return int(mix(np.bitwise_xor.reduce(mix(found), keepdims=True) + np.uint64(len(found))).astype(np.int64)[0]) if len(found) else None


def _tiles(texts: pa.Array, n: int, percent: int, common: np.ndarray | None) -> dict[str, list]:
    """Each text's set size, its set's own hash, its bitmap and the keys of its tiles."""
    out: dict[str, list] = {"n_shingles": [], "set_id": [], "bitmap": [], "keys": []}
    for block in blocks(texts, fold_case=True):
        for found, length in shingle_sets(block, n):
            keys = found[:0].astype(np.int64)
            if len(found):
                keys = _part_keys(found, percent) if common is None else _rare_keys(found, length, percent, common)
            for name, value in zip(out, (len(found), _set_id(found), _bitmap(found), keys), strict=True):
                out[name].append(value)
    return out


def _keys_of_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each set of a batch, once for equal sets, and the sets' own hashes."""
    ids, first = np.unique(batch.column(0).to_numpy(), return_index=True)
    keys = batch.column(1).take(pa.array(first))
    return flat(keys), np.repeat(ids, keys.value_lengths().to_numpy())


def _members(texts: pa.Array, n: int) -> dict[str, list]:
    sets = [found for block in blocks(texts, fold_case=True) for found, _ in shingle_sets(block, n)]
    return {"own_id": map(_set_id, sets), "content": [found.tobytes() for found in sets]}


def _may_reach(percent: int, maps: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Can the overlap reach the threshold? A bit that only one set has stands for a member that the other lacks."""
    size = np.array([int.from_bytes(m[:8], "little") for m in maps])
    width = min(map(len, maps)) // 8 - 1
    bits = np.stack([np.bitwise_or.reduce(np.frombuffer(m, np.uint64, offset=8).reshape(-1, width)) for m in maps])

    def alike(one: int, others: np.ndarray) -> np.ndarray:
        only = [np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (bits[one] & ~bits[others], bits[others] & ~bits[one])]
        most = np.minimum(size[one] - only[0], size[others] - only[1])
        return 100 * most >= percent * (size[one] + size[others] - most)

    return alike


def jaccard_components(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id that links of at least ``percent`` lead to."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "jaccard")
    plain = docs.select(docs[id_column].alias("doc_id"), docs[text].alias("text"))
    common = None if percent >= PARTS_FROM else _common_ngrams(plain, "text", n)
    fields = [("n_shingles", "long"), ("set_id", "long"), ("bitmap", "binary"), ("keys", "array<long>")]
    rows = stored(map_texts(plain, lambda texts: _tiles(texts, n, percent, common), fields), f"{folder}/tiles")
    known = rows.where("doc_id is not null and set_id is not null")
    members = stored(shared_keys(known.select("set_id", "keys"), _keys_of_sets), f"{folder}/members")
    # One row for each set, before anything is joined by it: a text may have any number of copies.
    tiled = likely_among(known, stored(members.select(F.col("id").alias("set_id")).distinct(), f"{folder}/tiled"), "set_id")
    maps = tiled.groupBy(F.col("set_id").alias("id")).agg(F.min("doc_id").alias("doc_id"), F.first("bitmap").alias("content"))
    maps = stored(maps.withColumn("bytes", F.octet_length("content")), f"{folder}/maps")
    near = link_groups(members, maps, partial(_may_reach, percent), f"{folder}/near")

    # Only sets that may have a partner are read in full, each once.
    needed = near.join(maps.select("id", "doc_id"), "id").select("doc_id", F.col("id").alias("set_id"))
    opened = map_texts(few_of(plain, needed, "doc_id", f"{folder}/needed"), lambda t: _members(t, n), [("own_id", "long"), ("content", "binary")], keep=["set_id"])
    # Another text under the same document id has a set of its own.
    full = opened.where("own_id = set_id").groupBy(F.col("set_id").alias("id")).agg(F.first("content").alias("content"))
    full = stored(full.withColumn("bytes", F.octet_length("content")), f"{folder}/full")
    found = link_groups(near.select(F.col("component").alias("key"), "id"), full, partial(reaching, percent), f"{folder}/links")
    owners = known.groupBy("set_id").agg(F.min("doc_id").alias("smallest"))
    linked = found.withColumnRenamed("id", "set_id").join(owners, "set_id")
    smallest = linked.join(linked.groupBy("component").agg(F.min("smallest").alias("component_id")), "component").select("set_id", "component_id")
    placed = rows.join(owners.join(smallest, "set_id", "left").select("set_id", F.coalesce("component_id", "smallest").alias("component_id")), "set_id", "left")
    return placed.select(F.col("doc_id").alias(id_column), "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that a document of a smaller id is linked to, directly or through others."""
    found = jaccard_components(docs, n, percent)
    removed = found.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(removed, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link documents that share 90 percent of their three-word n-grams."""
    return jaccard_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), n=3, percent=90)
