"""Language identification by cross-parsing: which language's sample explains a text in the fewest phrases?

For each language a suffix automaton holds every substring of some labelled text.
A new text is cut greedily into the longest phrases found there. Few, long phrases
mean that the text resembles the sample; phrases per character estimate the cross
entropy, and the smallest one wins.

Letters count in lower case and every stretch of other characters as one space.
Long texts are parsed in segments, all of them, many segments at a time. A text
that is null or has no letter is undetermined (``und``, score 0). Ties go to the
first language in alphabetical order. Without labelled text all is undetermined.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import blocks, map_texts

#: Characters of labelled text per language that the automata hold.
SAMPLE_CHARS = 40_000
#: Labelled documents per language to take them from.
SAMPLE_DOCS = 64
SEGMENT = 256
PARSE_BYTES = 1 << 21
UNDETERMINED = "und"
_NEW_PHRASE = 1 << 30


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """Every code point's lower-case letter, or a space."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0x20 for i in range(0x110000)], np.uint32)


def _letters(text: str) -> np.ndarray:
    codes = _lower_letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    return codes[(codes != 0x20) | (np.concatenate([[0x20], codes[:-1]]) != 0x20)]


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                split = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = split
                    p = link[p]
                link[q] = link[new] = split
        last = new
    return follow


class CrossParser:
    """Counts phrases of texts against one sample per language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        texts = [_letters(sample) for _, sample in samples]
        # Every letter of the samples has a symbol of its own; all others, which no sample has, share the last.
        letters = np.unique(np.concatenate(texts)) if texts else np.zeros(0, np.int64)
        self.symbol = np.full(0x110000, len(letters), np.int32)
        self.symbol[letters] = np.arange(len(letters))
        self.width, self.roots = len(letters) + 1, []
        if self.width > 64:
            self._build_sparse(texts)
            return
        tables, size = [], 0
        for text in texts:
            follow = suffix_automaton(self.symbol[text].tolist())
            table = np.full((len(follow), 64), -1, np.int64)
            state = np.repeat(np.arange(len(follow)), [len(f) for f in follow])
            table[state, [c for f in follow for c in f]] = [s for f in follow for s in f.values()]
            # Where no phrase goes on, the character begins the next one; one that the sample lacks is a phrase of its own.
            begin = np.maximum(table[0], 0) | _NEW_PHRASE
            table[0] = -1
            table = np.where(table < 0, begin, table) + size
            tables.append(table)
            self.roots.append(size)
            size += len(follow)
        self.table = np.concatenate(tables).astype(np.int32).ravel() if tables else np.zeros(0, np.int32)

    def _build_sparse(self, texts: list[np.ndarray]) -> None:
        """Sorted transitions instead of a table, which would be too large for many letters."""
        keys, following, begins, size = [], [], [], 0
        for text in texts:
            follow = suffix_automaton(self.symbol[text].tolist())
            begin = np.zeros(self.width, np.int64)
            begin[list(follow[0])] = list(follow[0].values())
            begins.append((begin + size) | _NEW_PHRASE)
            keys += [(state + size) * self.width + c for state, f in enumerate(follow) if state for c in f]
            following += [s + size for f in follow[1:] for s in f.values()]
            self.roots.append(size)
            size += len(follow)
        order = np.argsort(np.array(keys, np.int64))
        self.keys, self.following = np.array(keys, np.int64)[order], np.array(following, np.int32)[order]
        self.begins = np.array(begins, np.int32)

    def _next(self, state: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Where each state goes with the next symbol, marked if that begins a phrase."""
        if self.width <= 64:
            return self.table[(state << 6) + codes]
        key = state.astype(np.int64) * self.width + codes
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.following[at], self.begins[:, codes])

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text, by language."""
        codes = self.symbol[np.concatenate(texts)]
        sizes = np.array([len(t) for t in texts])
        n_segments = -(-sizes // SEGMENT)
        row = np.repeat(np.arange(len(texts)), n_segments)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n_segments) - n_segments, n_segments)
        start = (np.cumsum(sizes) - sizes)[row] + nth * SEGMENT
        length = np.minimum(SEGMENT, sizes[row] - nth * SEGMENT)
        order = np.argsort(-length, kind="stable")
        row, start, length = row[order], start[order], length[order]
        active = np.searchsorted(-length, -np.arange(SEGMENT), "left")
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(row), axis=1)
        count = np.zeros(state.shape, np.int32)
        for step in range(int(length.max(initial=0))):
            n = active[step]
            found = self._next(state[:, :n], codes[start[:n] + step])
            count[:, :n] += found >> 30
            state[:, :n] = found & (_NEW_PHRASE - 1)
        return np.array([np.bincount(row, c, len(texts)) for c in count])

    def classify(self, texts: pa.Array) -> dict[str, list]:
        names, scores = [], []
        for block in blocks(texts, size=PARSE_BYTES):
            letters = [_letters(t or "") for t in texts.slice(block.first, block.rows).to_pylist()]
            filled = np.array([bool((t != 0x20).any()) for t in letters])
            found = np.zeros(block.rows, np.int64)
            score = np.zeros(block.rows)
            if self.languages and filled.any():
                rates = self.phrases(letters)
                found = rates.argmin(axis=0)
                ranked = np.sort(rates, axis=0)
                score = np.where(filled, 1 - ranked[0] / np.maximum(ranked[min(1, len(ranked) - 1)], 1) if len(ranked) > 1 else 1.0, 0.0)
            names += [self.languages[i] if ok and self.languages else UNDETERMINED for i, ok in zip(found, filled, strict=True)]
            scores += score.tolist()
        return {"lang_pred": names, "score": scores}


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """A worker builds the automata once and keeps them."""
    return CrossParser(samples)


def _even_parts(texts: list[str], room: int) -> list[str]:
    """The beginnings of the texts, of equal length as far as they reach; what short ones leave goes to the others."""
    for i, size in enumerate(sorted(map(len, texts))):
        share = room // (len(texts) - i)
        if size > share:
            return [text[:share] for text in texts]
        room -= size
    return texts


def labelled_samples(docs: DataFrame, text: str = "text", lang: str = "lang", id_column: str = "doc_id") -> tuple[tuple[str, str], ...]:
    """Up to SAMPLE_CHARS characters of labelled text for each language, from documents spread by a hash."""
    rows = docs.select(docs[lang].alias("lang"), docs[text].alias("text"), F.xxhash64(docs[id_column]).alias("pick")).dropna()
    picked = rows.groupBy("lang", F.pmod("pick", F.lit(SAMPLE_DOCS)).alias("part")).agg(F.min("pick").alias("pick")).select("lang", "pick")
    samples: dict[str, list[str]] = {}
    chosen = rows.join(F.broadcast(picked), ["lang", "pick"]).select("lang", "pick", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    for name, _, sample in sorted(chosen.collect()):
        samples.setdefault(name, []).append(sample)
    return tuple((name, " ".join(_even_parts(parts, SAMPLE_CHARS - len(parts) + 1))) for name, parts in sorted(samples.items()))


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: the language whose sample explains the whole text best, and the margin to the next as score."""
    return map_texts(docs, lambda texts: _parser(samples).classify(texts), [("lang_pred", "string"), ("score", "double")], text, keep)


def is_held_out(id_column: str = "doc_id") -> Column:
    """A quarter of the documents, by their id, is never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the languages of ``documents`` from their labels, then identify each document's from its text alone."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify(docs, labelled_samples(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
