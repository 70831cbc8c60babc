"""Benchmark decontamination: find and remove the test questions a corpus contains.

Every run of ten words of a benchmark item is a phrase to look for; an item of
fewer words is one phrase as a whole. The training texts are cut into shards, each
with an FM-index of its own, and backward search finds all phrases at once. Words
that no phrase has can't be part of a match, so the index holds only runs of the
others that are long enough for a phrase. Overlapping matches merge into spans.

Words are letters and digits, A-Z in lower case. Null and empty texts have no words
and no matches, as have items without words or id. Repeated items count once. The
phrases travel to the tasks in pieces of limited size, with one pass for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .blocks import NOT_ALPHANUMERIC, SPANS, Block, blocks, cut_words, small_batches
from .fm_index import FMIndex

PHRASE_WORDS = 10
SHARD_BYTES = 1 << 21
#: Characters of benchmark text that one pass over the corpus takes along.
PASS_CHARS = 1 << 24


@dataclass
class Phrases:
    """Phrases as rows of word numbers, filled from the right, and the items each belongs to."""

    words: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    phrase: np.ndarray
    names: list[str]


def phrases(items: list[tuple[str, str]], size: int = PHRASE_WORDS) -> Phrases | None:
    """The distinct phrases of (id, text) items; None if no item has a word."""
    names = sorted({name for name, _ in items})
    numbers = {name: i for i, name in enumerate(names)}
    rows, owners = [], []
    texts = pa.array([text for _, text in items], pa.string())
    for block in blocks(texts, NOT_ALPHANUMERIC, True):
        for row, (a, b) in enumerate(zip(block.first_word, block.first_word[1:], strict=False)):
            words = block.word_hash[a:b]
            for i in range(max(1, len(words) - size + 1) if len(words) else 0):
                rows.append(np.concatenate([np.zeros(max(0, size - len(words)), np.uint64), words[i : i + size]]))
                owners.append(numbers[items[block.first + row][0]])
    if not rows:
        return None
    table, phrase = np.unique(np.array(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([phrase.ravel(), owners]), axis=1)
    words = np.unique(table[table > 0])
    patterns = np.where(table > 0, np.searchsorted(words, table) + 1, 0)
    return Phrases(words, patterns, (table > 0).sum(axis=1), pairs[1], pairs[0], names)


def _numbered(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each word's number among the sorted ``words``, or 0."""
    maybe = np.zeros(1 << 16, bool)
    maybe[words & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
    place = np.minimum(np.searchsorted(words, hashes[at]), len(words) - 1)
    out = np.zeros(len(hashes), np.int64)
    out[at] = np.where(words[place] == hashes[at], place + 1, 0)
    return out


def _matches(block: Block, known: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences in a shard: phrase, first word, number of words."""
    nothing = np.zeros(0, np.int64)
    symbols = _numbered(block.word_hash, known.words)
    # A run is a stretch of known words within one text.
    inside = symbols > 0
    new = np.ones(len(symbols) + 1, bool)
    new[1:-1] = (inside[1:] != inside[:-1]) | (block.word_row[1:] != block.word_row[:-1])
    edges = np.flatnonzero(new)
    starts, sizes = edges[:-1], np.diff(edges)
    keep = inside[starts] & (sizes >= known.lengths.min()) if len(starts) else np.zeros(0, bool)
    starts, sizes = starts[keep], sizes[keep]
    if not len(starts):
        return nothing, nothing, nothing
    # Runs one after the other, with a 0 after each; word[i] is where symbol i stands in the shard.
    offset = np.concatenate([[0], np.cumsum(sizes + 1)])
    word = np.arange(offset[-1]) + np.repeat(starts - offset[:-1], sizes + 1)
    text = symbols[np.minimum(word, len(symbols) - 1)]
    text[offset[1:] - 1] = 0
    index = FMIndex(text, len(known.words))
    low, high = index.search(known.patterns, known.lengths)
    count = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    return phrase, word[index.locate(rows)], known.lengths[phrase]


def _merged(hit: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of marked words, apart where a text begins."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[cuts] = True
    before = np.concatenate([[False], hit])
    after = np.concatenate([hit, [False]])
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def _search(texts: pa.Array, known: Phrases, spans: list, items: list) -> tuple[list[int], list, list]:
    """Words, merged spans and items of each text, together with those found before."""
    n_words = []
    for block in blocks(texts, NOT_ALPHANUMERIC, True, SHARD_BYTES):
        n_words += block.n_words.tolist()
        phrase, first, size = _matches(block, known)
        before = [(row, s) for row in range(block.rows) for s in spans[block.first + row] or ()]
        if not len(phrase) and not before:
            continue
        change = np.zeros(len(block.word_row) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + size, -1)
        for row, s in before:
            change[block.first_word[row] + s["start"]] += 1
            change[block.first_word[row] + s["end"]] -= 1
        starts, ends = _merged(np.cumsum(change[:-1]) > 0, block.first_word)
        row = block.word_row[starts]
        for r in np.unique(row):
            mine = row == r
            spans[block.first + r] = [{"start": a, "end": b} for a, b in zip((starts[mine] - block.first_word[r]).tolist(), (ends[mine] - block.first_word[r]).tolist(), strict=True)]
        # A phrase can belong to several items.
        low, high = np.searchsorted(known.phrase, phrase), np.searchsorted(known.phrase, phrase, "right")
        count = high - low
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        for r, item in np.unique(np.stack([np.repeat(block.word_row[first], count), known.item[at]]), axis=1).T.tolist():
            items[block.first + r] = sorted({*(items[block.first + r] or ()), known.names[item]})
    return n_words, spans, items


def _passes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in lists of limited length."""
    part, chars = [], 0
    for name, words in benchmark.select(benchmark[item_id].cast("string"), benchmark[text]).dropna().toLocalIterator():
        if part and chars + len(words) > PASS_CHARS:
            yield part
            part, chars = [], 0
        part.append((name, words))
        chars += len(words)
    yield part


def _searched(docs: DataFrame, benchmark: DataFrame, text: str, item_id: str, item_text: str, cut: bool) -> DataFrame:
    """The documents with ``n_words``, ``spans`` and ``items``; ``cut`` takes the spans out of the text in the last pass."""
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.lit(None).cast(SPANS), "items": F.lit(None).cast("array<string>")})
    at, words, spans, items = (found.columns.index(c) for c in (text, "n_words", "spans", "items"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])
    passes = _passes(benchmark, item_id, item_text)
    part = next(passes, None)
    while part is not None:
        known = phrases(part) or Phrases(np.ones(1, np.uint64), np.ones((1, 1), np.int64), np.ones(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64), ["none"])
        part = next(passes, None)

        def run(batches: Iterator[pa.RecordBatch], known: Phrases = known, cut: bool = cut and part is None) -> Iterator[pa.RecordBatch]:
            for batch in (some for whole in batches for some in small_batches(whole, at)):
                new = dict(zip((words, spans, items), _search(batch.column(at), known, batch.column(spans).to_pylist(), batch.column(items).to_pylist()), strict=True))
                if cut and any(new[spans]):
                    new[at] = [cut_words(t, s, NOT_ALPHANUMERIC) for t, s in zip(batch.column(at).to_pylist(), new[spans], strict=True)]
                columns = [pa.array(new[i], c.type) if i in new else c for i, c in enumerate(batch.columns)]
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

        found = found.mapInArrow(run, schema)
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents with three more columns: ``n_words``, the ``spans`` of matched words and the matched ``items``.

    Existing columns of these names are replaced.
    """
    return _searched(docs, benchmark, text, item_id, item_text, cut=False)


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without the passages they share with the benchmark, with the columns they had.

    The task that finds passages cuts them too, so each text is sent to Python once.
    """
    others = [c for c in docs.columns if c != text]
    plain = docs.select(F.struct(F.lit(True).alias(text), *[docs[c] for c in others]).alias("row"), docs[text].alias("text"))
    clean = _searched(plain, benchmark, "text", "item_id", "text", cut=True)
    return clean.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark phrases, and which items they come from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    hit = F.expr("aggregate(coalesce(spans, array()), 0L, (n, s) -> n + s.end - s.start)")
    items = F.coalesce("items", F.array())
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")
