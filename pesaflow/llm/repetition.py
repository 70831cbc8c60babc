"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Boilerplate, keyword lists and broken extractions repeat themselves; prose hardly
does. The rolling hash of every n-gram of several lengths shows which ones occur
more than once in the same text, and the characters they cover, each counted
once, are compared with a limit for that length.

Null and empty texts have no words and fail the minimum length. Repeated rows are
judged alike. Only the id and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .blocks import Block, blocks, map_texts, mix, ngram_hashes, release_memory, small_batches, whole_ngrams

#: Largest allowed share of word characters inside repeated n-grams, by n-gram length in words.
NGRAM_LIMITS = {5: 0.40, 6: 0.38, 7: 0.36, 8: 0.34, 9: 0.32, 10: 0.30}
#: Largest allowed share of word characters inside repeated lines.
LINE_LIMIT = 0.40
#: A text of fewer words, or with a larger percentage of words in repeated windows, fails outright.
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30

FIELDS = [
    ("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"), ("n_repeat_words", "long"),
    ("base_failed", "boolean"), ("kept", "boolean"), ("line_coverage", "double"), ("ngram_coverage", "array<double>"),
]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True for every key that occurs at least twice."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """True for the words inside any n-gram that begins at ``starts``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + n, -1)
    return np.cumsum(change[:-1]) > 0


def _lines(block: Block, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines equal to an earlier one, and characters of words in lines that repeat."""
    ends = np.flatnonzero(block.data == 0x0A)
    starts = np.union1d(block.offsets[:-1], ends + 1)
    starts = starts[starts < len(block.data)]
    stops = np.concatenate([starts[1:], [len(block.data)]])[: len(starts)]
    stops = stops - ((stops > starts) & (block.data[stops - 1] == 0x0A))
    filled = chars[stops] > chars[starts]
    starts, stops = starts[filled], stops[filled]
    row = np.searchsorted(block.offsets, starts, "right") - 1
    keys = mix(block.span_hash(starts, stops) + row.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    weight = np.where(_repeated(keys), chars[stops] - chars[starts], 0)
    return np.bincount(row, later, block.rows), np.bincount(row, weight, block.rows)


def _block_statistics(block: Block) -> dict[str, np.ndarray]:
    rows, n_words = block.rows, block.n_words
    starts, ends = block.word_bounds
    visible = block.in_word & ((block.data & 0xC0) != 0x80)
    chars = np.concatenate([[0], np.cumsum(visible, dtype=np.int64)])
    word_chars = np.diff(chars[block.offsets])
    dup_lines, line_chars = _lines(block, chars)
    letters = chars[ends] - chars[starts]
    total = np.maximum(word_chars, 1)
    coverage, repeat_words = [], np.zeros(rows)
    salt = mix(block.word_row.astype(np.uint64) + np.uint64(1))
    candidates = np.flatnonzero(whole_ngrams(block, min(NGRAM_LIMITS)))
    for n in sorted({*NGRAM_LIMITS, WINDOW}):
        # A repeated n-gram starts with a repeated shorter one, so the candidates shrink with the length.
        candidates = candidates[candidates + n <= len(starts)]
        candidates = candidates[block.word_row[candidates] == block.word_row[candidates + n - 1]]
        if len(candidates):
            hashes = ngram_hashes(block.word_hash, n)
            candidates = candidates[_repeated(mix(hashes[candidates] ^ salt[candidates]))]
        inside = _covered(candidates, n, len(starts))
        if n in NGRAM_LIMITS:
            coverage.append(np.bincount(block.word_row, inside * letters, rows) / total)
        if n == WINDOW:
            repeat_words = np.bincount(block.word_row, inside, rows)
    coverage = np.array(coverage).T
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_PERCENT * n_words)
    line_coverage = line_chars / total
    kept = ~failed & (line_coverage <= LINE_LIMIT) & (coverage <= [NGRAM_LIMITS[n] for n in sorted(NGRAM_LIMITS)]).all(axis=1)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": block.count(_SYMBOLS[block.data]), "n_dup_lines": dup_lines.astype(np.int64),
        "n_repeat_words": repeat_words.astype(np.int64), "base_failed": failed, "kept": kept, "line_coverage": line_coverage, "ngram_coverage": coverage,
    }


def _statistics(texts: pa.Array) -> dict[str, list]:
    parts = [_block_statistics(b) for b in blocks(texts)]
    return {name: [x for part in parts for x in part[name].tolist()] for name, _ in FIELDS}


def repetition_statistics(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per document: word, symbol and repetition counts, coverages and the verdict ``kept``."""
    return map_texts(docs, _statistics, FIELDS, text, [id_column])


def keep_unrepetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in small_batches(whole, at)):
            yield batch.filter(pa.array(_statistics(batch.column(at))["kept"], pa.bool_()))
            del batch
        release_memory()

    return docs.mapInArrow(run, docs.schema)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repetition rules over the whole ``documents`` table."""
    return repetition_statistics(spark.read.parquet(f"{tables_dir}/documents.parquet"))
