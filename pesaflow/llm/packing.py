"""Packing token ids into sequences of a fixed capacity, by multiway differencing.

Each document becomes ids with an end id after them. What fills whole sequences is
cut off first. The rests of many documents are dealt into windows: differencing merges
the two partial partitions with the largest imbalances, so that the fullest windows of
one meet the emptiest of the other. This gives windows of nearly equal length; if the
longest exceeds the capacity, it starts again with more windows. Rests are few and
large, so each longer one also gives one small piece, which evens the windows out.

A task packs the documents that it reads, a bundle at a time, without any shuffle.
Only its last bundle can be a small one, so little is padded even in small partitions.
Sequence numbers hold the partition's number in their upper bits and are the same
when a lost task runs again.

Null counts as an empty text and gives the end id alone. Rows with repeated or null
ids are packed like all others. The strings of special tokens in a text become these
tokens, as the library has it.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .blocks import small_batches

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 2048
#: Windows that are balanced together.
BUNDLE_WINDOWS = 512
#: The longest window usually exceeds the mean by less than this part of the capacity.
UNEVEN = 200
#: Sizes of the small pieces that rests of at least twice the largest size give in turn.
SMALL_PIECES = (128, 64, 32, 16)
#: How byte-level tokenizers cut texts before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Byte strings and ids of a plain byte-level tokenizer whose ids follow the order of its merges; else None."""
    model, split = definition["model"], definition["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and model["type"] == "BPE"
    if not plain or definition["normalizer"] or model.get("dropout") or model.get("ignore_merges"):
        return None
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or not t["special"] for t in definition["added_tokens"]):
        return None
    merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if [model["vocab"].get(m) for m in merges] != list(range(256, 256 + len(merges))):
        return None
    # Bytes that show as a character stand for themselves, the others for characters from 256 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    codes = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(codes[c] for c in token): model["vocab"][token] for token in [*codes, *merges]}


class TextEncoder:
    """Encodes texts with the ids that the tokenizers library gives, without added ones.

    Where a tokenizer is of the kind that tiktoken knows, that library finds the same ids in less time.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        known = json.loads(definition)
        ranks = _byte_ranks(known)
        special = {t["content"]: t["id"] for t in known["added_tokens"]}
        self.fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special) if ranks else None

    def encode(self, text: str) -> list[int]:
        if self.fast:
            try:
                return self.fast.encode(text, allowed_special="all", disallowed_special=())
            except ValueError:
                # Its pattern gives up on very long white space.
                pass
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def balanced_windows(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """The window of each item, and the longest window's length, by largest differencing.

    A partial partition holds its windows' lengths in falling order, and for each the
    bag of items in it; windows not listed are empty.
    """
    order = np.argsort(-sizes, kind="stable")
    heap = [(-int(sizes[i]), turn, sizes[i : i + 1], np.array([i])) for turn, i in enumerate(order)]
    bags, turn = len(sizes), len(sizes)
    merged: list[tuple[int, np.ndarray, np.ndarray]] = []
    while len(heap) > 1:
        (_, _, a, of_a), (_, _, b, of_b) = heapq.heappop(heap), heapq.heappop(heap)
        b, of_b = b[::-1], of_b[::-1]
        both = max(0, len(a) + len(b) - windows)
        lengths, held = np.concatenate([a, b[both:]]), np.concatenate([of_a, of_b[both:]])
        if both:
            shared = slice(len(a) - both, len(a))
            lengths[shared] += b[:both]
            merged.append((bags, of_a[shared], of_b[:both]))
            held[shared] = np.arange(bags, bags + both)
            bags += both
        fullest = np.argsort(-lengths, kind="stable")
        lengths, held = lengths[fullest], held[fullest]
        turn += 1
        imbalance = int(lengths[0]) - (int(lengths[-1]) if len(lengths) == windows else 0)
        heapq.heappush(heap, (-imbalance, turn, lengths, held))
    _, _, lengths, held = heap[0]
    window = np.zeros(bags, np.int64)
    window[held] = np.arange(len(held))
    for first, left, right in reversed(merged):
        window[left] = window[right] = window[first : first + len(left)]
    return window[: len(sizes)], int(lengths[0])


def fitting_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, with as many windows as it takes for none to exceed the capacity."""
    total = int(sizes.sum())
    windows = -(-total // (capacity - capacity // UNEVEN))
    while True:
        window, longest = balanced_windows(sizes, windows)
        if longest <= capacity:
            return window
        # The excess over the mean length tells how low the mean has to be.
        room = capacity - (longest - total / windows)
        windows = max(windows + 1, int(total / room) if room > 0 else 0)


class Bundle:
    """Pieces of documents that wait for their windows, and the numbers of the sequences made so far."""

    def __init__(self, capacity: int, partition: int):
        self.capacity = capacity
        self.sequence = partition << 33
        self.small = 0
        self.clear()

    def clear(self) -> None:
        self.rests: list[tuple] = []
        self.tokens = 0

    def add(self, row, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document; what fills sequences alone is returned at once."""
        size, start = len(ids), 0
        while size - start >= self.capacity:
            yield row, start, ids[start : start + self.capacity], size, self.sequence, 0
            self.sequence += 1
            start += self.capacity
        end = size
        if end - start >= 2 * SMALL_PIECES[0]:
            end -= SMALL_PIECES[self.small % len(SMALL_PIECES)]
            self.small += 1
            self.rests.append((row, end, ids[end:], size))
        if end > start:
            self.rests.append((row, start, ids[start:end], size))
        self.tokens += size - start

    def pack(self) -> Iterator[tuple]:
        """Deal the waiting pieces into sequences."""
        if not self.rests:
            return
        window = fitting_windows(np.array([len(r[2]) for r in self.rests]), self.capacity)
        last, offset = -1, 0
        for i in np.argsort(window, kind="stable"):
            row, start, ids, size = self.rests[i]
            offset = offset + len(self.rests[before][2]) if window[i] == last else 0
            last, before = window[i], i
            yield row, start, ids, size, self.sequence + int(last), offset
        self.sequence += int(window.max()) + 1
        self.clear()


_ENCODERS: dict[int, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer; a worker keeps the last one it used."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]


def pack_texts(docs: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Every piece of every document with its ids, and where it lies in which sequence.

    ``definition`` is a tokenizer file's content. Only the id and the text are read.
    """
    id_field = docs.schema[id_column]
    pieces = T.StructType([T.StructField(id_column, id_field.dataType), *T._parse_datatype_string("start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long").fields])

    def table(made: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        rows, starts, ids, sizes, sequences, offsets = zip(*made, strict=True)
        lengths = [len(i) for i in ids]
        flat = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), np.concatenate(ids))
        columns = [pa.array(rows, id_type), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), flat, pa.array(sizes, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=pieces.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        bundle = Bundle(capacity, TaskContext.get().partitionId())
        id_type = pa.null()
        for batch in (part for whole in batches for part in small_batches(whole, 1)):
            id_type = batch.column(0).type
            made = []
            for row, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                made.extend(bundle.add(row, np.array([*encoder.encode(value.as_py() or ""), end_id], np.int32)))
                if bundle.tokens >= BUNDLE_WINDOWS * capacity:
                    made.extend(bundle.pack())
            if made:
                yield table(made, id_type)
        if made := list(bundle.pack()):
            yield table(made, id_type)

    return docs.select(id_column, text).mapInArrow(run, pieces)


def ids_checksum(ids: Column) -> Column:
    """CRC-32 of ids as little-endian unsigned 32-bit numbers."""

    @F.pandas_udf("long")
    def checksum(column: pd.Series) -> pd.Series:
        return column.map(lambda piece: zlib.crc32(np.ascontiguousarray(piece, "<u4")))

    return checksum(ids)


def read_definition(path: str | None = None) -> str:
    """A tokenizer file's content; by default that of the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table, with id 1 at each document's end; a checksum stands for the ids."""
    pieces = pack_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_definition(), end_id=1)
    return pieces.select("doc_id", "start", "length", ids_checksum(F.col("ids")).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
