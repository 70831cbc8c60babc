"""Words, lines and n-grams of many texts at once, as numpy arrays.

Texts arrive in Arrow batches. ``blocks`` cuts a batch into runs of whole texts
of limited size, so memory depends on the longest text and not on the batch.
Every separator the operators use is an ASCII character, so words are found on
the UTF-8 bytes directly. A word's 64-bit hash comes from running sums over its
bytes; an n-gram's hash comes from its words' hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 19
#: Bytes of text whose results are made and returned at once.
BATCH_BYTES = 1 << 22
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_MASK = (1 << 64) - 1

WHITE_SPACE = tuple(range(0x09, 0x0E)) + (0x20,)
#: Stretches of words, from the first one's number up to the one after the last.
SPANS = "array<struct<start:int,end:int>>"
NOT_ALPHANUMERIC = tuple(b for b in range(0x80) if not chr(b).isalnum())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, for every position of a block."""
    steps = np.full(size, _STEP, np.uint64)
    back = np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
    steps[0] = back[0] = 1
    return np.multiply.accumulate(steps), np.multiply.accumulate(back)


@lru_cache(maxsize=8)
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    if fold_case:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


@lru_cache(maxsize=8)
def _in_word(separators: tuple[int, ...]) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


@dataclass
class Block:
    """Some whole texts, joined: their bytes and where each one starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    separators: tuple[int, ...] = WHITE_SPACE
    fold_case: bool = False
    _sums: np.ndarray | None = field(default=None, repr=False)

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        return _in_word(self.separators)[self.data]

    @cached_property
    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions where words start, and where they end."""
        inside = self.in_word
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.offsets] = True
        edge = np.empty(len(inside) + 1, bool)
        edge[0], edge[-1] = inside[0], False
        edge[1:-1] = inside[1:] & (~inside[:-1] | cut[1:-1])
        starts = np.flatnonzero(edge)
        edge[0], edge[-1] = False, inside[-1]
        edge[1:-1] = inside[:-1] & (~inside[1:] | cut[1:-1])
        return starts, np.flatnonzero(edge)

    @cached_property
    def word_row(self) -> np.ndarray:
        """The text, counted within the block, that each word belongs to."""
        return np.repeat(np.arange(self.rows), self.n_words)

    @cached_property
    def first_word(self) -> np.ndarray:
        """Each text's first word, and the number of words at the end."""
        return np.searchsorted(self.word_bounds[0], self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span; equal bytes give equal hashes anywhere."""
        size = max(BLOCK_BYTES, 1 << int(len(self.data)).bit_length())
        steps, back = _powers(size)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_byte_codes(self.fold_case)[self.data] * steps[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * back[np.minimum(starts, size - 1)])

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self.span_hash(*self.word_bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(sums[self.offsets])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words; the caller leaves out runs that cross texts."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    h = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        h = h * np.uint64(_STEP) + words[i : len(words) - n + 1 + i]
    return mix(h)


def whole_ngrams(block: Block, n: int) -> np.ndarray:
    """True for each n-gram position whose words lie in one text."""
    row = block.word_row
    return row[: max(0, len(row) - n + 1)] == row[n - 1 :]


def blocks(texts: pa.Array, separators: tuple[int, ...] = WHITE_SPACE, fold_case: bool = False, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut an Arrow array of texts into blocks of whole texts; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield Block(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], separators, fold_case)
        i = j


def small_batches(batch: pa.RecordBatch, text: int, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have limited size together, or single rows."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + size, "right")))
        yield batch.slice(i, j - i)
        i = j


def release_memory() -> None:
    """Give back what a task no longer uses. Workers live on between tasks, beside others of the same executor."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.Array], dict[str, Sequence]],
    fields: Sequence[tuple[str, str]],
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """One output row per row: the kept columns, then the columns ``kernel`` derives from the text.

    Only the kept columns and the text are read, so other columns of any name do no harm.
    """
    kept = [docs.schema[c] for c in keep]
    added = [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in fields]
    n = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for batch in (part for whole in batches for part in small_batches(whole, n)):
            out = kernel(batch.column(n))
            columns = [pa.array(out[f.name], to_arrow_type(f.dataType)) for f in added]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], *columns], names=[f.name for f in (*kept, *added)])
            del batch, out, columns
        release_memory()

    return docs.select(*[docs[c] for c in keep], docs[text]).mapInArrow(run, T.StructType([*kept, *added]))


def cut_words(text: str | None, spans: Iterable | None, separators: tuple[int, ...]) -> str | None:
    """A text without some spans of its words, given in order; what stood around a span stays."""
    if not text or spans is None or not len(spans):
        return text
    (block,) = blocks(pa.array([text]), separators)
    starts, ends = block.word_bounds
    raw, out, at = text.encode(), [], 0
    for span in spans:
        out.append(raw[at : starts[span["start"]]])
        at = int(ends[span["end"] - 1])
    return b"".join([*out, raw[at:]]).decode()


def without_words(text: Column, spans: Column, separators: tuple[int, ...] = WHITE_SPACE) -> Column:
    """The text without some spans of its words, given in order; what stood around a span stays."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, s, separators) for t, s in zip(texts, found, strict=True)], dtype=object)

    return F.when(F.size(spans) > 0, cut(text, F.when(F.size(spans) > 0, spans))).otherwise(text)
