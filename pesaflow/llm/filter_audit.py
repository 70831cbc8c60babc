"""How quality filters interact: what each removes, in every order, and what it costs.

Each document gets the letters of the filters that it fails. Copies are found with
compressed tries of whole texts, whose terminals hold the smallest id inserted there.
First, every task fills tries with the texts that it reads. Copies that lose there are
settled, so of a text that fills a third of the table only one row a trie moves on.
The others are range-partitioned by the beginning of their text and meet in one trie
for each range. Spark picks the ranges from a sample; where many texts begin alike, a
hash of the whole text cuts further.

The documents then shrink to counts for each part and set of failed filters, from
which all orders are read off.

Null counts as an empty text. A row without an id is never a copy, nor is another row a
copy of it; rows that repeat an id aren't copies of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .blocks import Block, blocks, small_batches
from .linking import stored

#: Bytes of text that one trie takes in.
TRIE_BYTES = 1 << 25
#: Characters that ranges of texts are cut by.
PREFIX = 256
COPY = "E"


class TextTrie:
    """A compressed trie of texts; where a text ends, it holds the smallest id inserted with it."""

    def __init__(self) -> None:
        self.labels: list[bytes] = [b""]
        self.children: list[dict[int, int] | None] = [None]
        self.least: list[int | None] = [None]

    def _add(self, label: bytes, children: dict[int, int] | None) -> int:
        self.labels.append(label)
        self.children.append(children)
        self.least.append(None)
        return len(self.labels) - 1

    def insert(self, text: bytes, number: int | None) -> int:
        """Add a text; returns its terminal."""
        node, at, size = 0, 0, len(text)
        while at < size:
            below = self.children[node]
            if below is None:
                below = self.children[node] = {}
            child = below.get(text[at])
            if child is None:
                node = below[text[at]] = self._add(text[at:], None)
                break
            label = self.labels[child]
            if not text.startswith(label, at):
                # The label is cut where the texts part.
                same = shared_length(label, text, at)
                upper = self._add(label[:same], {label[same]: child})
                self.labels[child] = label[same:]
                below[text[at]] = child = upper
                label = self.labels[upper]
            node, at = child, at + len(label)
        if number is not None and (self.least[node] is None or number < self.least[node]):
            self.least[node] = number
        return node


def shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of a label equal the text from a position on; not all of them do."""
    low, high = 0, len(label)
    while high - low > 1:
        middle = (low + high) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle
    return low


def _letters(checks: dict[str, np.ndarray]) -> pa.Array:
    """The letters of the checks that each row fails, joined."""
    out = np.full(len(next(iter(checks.values()))), "", f"<U{len(checks)}")
    for letter, failed in checks.items():
        out = np.char.add(out, np.where(failed, letter, ""))
    return pa.array(out.tolist(), pa.string())


def text_checks(block: Block) -> dict[str, np.ndarray]:
    """Too few words; too many repeated ones; too many capitals; characters of markup."""
    words, data = block.n_words, block.data
    order = np.lexsort((block.word_hash, block.word_row))
    hashes, rows = block.word_hash[order], block.word_row[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    distinct = np.bincount(rows[new], minlength=block.rows)
    return {
        "A": words < 100,
        "B": 100 * distinct < 80 * words,
        "C": 100 * block.count((data >= 0x41) & (data <= 0x5A)) > 10 * block.count((data & 0xC0) != 0x80),
        "D": block.count(np.isin(data, np.frombuffer(b"#$%&*|", np.uint8))) > 0,
    }


def failed_filters(docs: DataFrame, folder: str, checks: Callable[[Block], dict[str, np.ndarray]] = text_checks) -> DataFrame:
    """``doc_id``, ``part`` (the language, or an empty string) and ``fails``, the letters of the failed filters.

    ``checks`` gives the filters that look at one text each; E stands for copies.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, waiting, size = TextTrie(), [], 0
        for batch in (part for whole in batches for part in small_batches(whole, 2)):
            texts = batch.column(2).fill_null("")
            fails = pa.concat_arrays([_letters(checks(block)) for block in blocks(texts)])
            ends = [trie.insert(t.encode(), n) for t, n in zip(texts.to_pylist(), batch.column(0).to_pylist(), strict=True)]
            waiting.append((batch, texts, fails, ends))
            size += texts.nbytes
            if size >= TRIE_BYTES:
                yield from settled(trie, waiting)
                trie, waiting, size = TextTrie(), [], 0
        yield from settled(trie, waiting)

    def settled(trie: TextTrie, waiting: list[tuple]) -> Iterator[pa.RecordBatch]:
        for batch, texts, fails, ends in waiting:
            # Rows without an id have nothing to settle and don't move on.
            numbers = batch.column(0).to_pylist()
            copy = pa.array([n is not None and n > trie.least[end] for n, end in zip(numbers, ends, strict=True)], pa.bool_())
            moves = [i if n is not None and n == trie.least[end] else None for i, (n, end) in enumerate(zip(numbers, ends, strict=True))]
            kept = texts.take(pa.array(moves, pa.int64()))
            size = pc.binary_length(kept).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], fails, copy, kept, size], names=["doc_id", "part", "fails", "copy", "text", "size"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, waiting = TextTrie(), []
        for batch in batches:
            ends = [trie.insert(t.encode(), n) for t, n in zip(batch.column(3).to_pylist(), batch.column(0).to_pylist(), strict=True)]
            waiting.append((pa.RecordBatch.from_arrays(batch.columns[:3], names=["doc_id", "part", "fails"]), ends))
        for batch, ends in waiting:
            copy = pa.array([n > trie.least[end] for n, end in zip(batch.column(0).to_pylist(), ends, strict=True)], pa.bool_())
            yield batch.append_column("copy", copy)

    told = "doc_id bigint, part string, fails string, copy boolean"
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    first = stored(rows.mapInArrow(settle, f"{told}, text string, size bigint"), f"{folder}/settled")
    open_bytes = first.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(shuffles, -(-open_bytes // TRIE_BYTES))
    moving = first.where("text is not null").select("doc_id", "part", "fails", "text")
    met = moving.repartitionByRange(ranges, F.substring("text", 1, PREFIX), F.xxhash64("text")).mapInArrow(meet, told)
    every = first.where("text is null").select("doc_id", "part", "fails", "copy").union(met)
    return every.select("doc_id", "part", F.concat("fails", F.when(F.col("copy"), COPY).otherwise("")).alias("fails"))


def order_report(counts: DataFrame, filters: str) -> DataFrame:
    """For each part, order of the filters and step in it: what the step's filter does there.

    ``counts`` has the number ``n`` of documents, and of ``good`` and ``toxic`` ones,
    for each ``part`` and set ``fails`` of failed filters.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = (
        counts.select("*", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("before", F.expr("substring(filter_order, 1, step - 1)"))
        .withColumn("gone", F.expr("translate(before, fails, '') != before"))
        .withColumn("hit", F.expr("contains(fails, filter)"))
    )
    here = F.col("hit") & ~F.col("gone")

    def total(condition: Column, column: str | Column = "n") -> Column:
        value = F.col(column) if isinstance(column, str) else column
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    # A document that fails k filters is removed by each of them in one k-th of all orders.
    share = (F.col("n") * len(list(permutations(filters))) / F.length("fails")).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~F.col("gone") & ~F.col("hit")).alias("kept"),
        total(here).alias("removed"),
        total(F.col("hit") & F.col("gone")).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
        total(F.col("hit"), share).alias("shapley"),
    )


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit five filters over the whole ``documents`` table, with what is known from ``labels``."""
    marked = failed_filters(spark.read.parquet(f"{tables_dir}/documents.parquet"), new_run_dir(spark, "filter_audit"))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = marked.join(labels, "doc_id", "left").groupBy("part", "fails").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return order_report(counts, "ABCDE")
