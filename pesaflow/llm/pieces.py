"""SentencePiece encoding and decoding of merge-type (BPE) models by backtracking.

The library merges symbols pair by pair, best score first. The same result can be
read off the text from left to right: take the longest piece that fits, and accept
it if merging it again together with the piece before it gives back these two. If
not, try the next shorter piece, and with none left go back one piece. A bit for
each position remembers where no encoding can continue, so no work repeats. A
sequence is the library's encoding exactly if every adjacent pair passes.

Pieces never reach over certain characters (such as from a word into the next
space), so texts are encoded in small chunks, and a chunk met before is looked up.

Null counts as an empty text and gives no ids. Only the id and the text are read.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import map_texts

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Chunks, and pairs of pieces, remembered by a worker; beyond it, the memory starts anew.
REMEMBERED = 250_000
#: Chunks remembered with their ids as text.
TOLD = 500_000
#: Chunks met once that wait to be met again; most never are, and would fill the memory.
WAITING = 60_000


class PieceTokenizer:
    """Encodes and decodes like the library's processor for the same model, without sampling or added ids."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if processor.normalize(" a  ﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError("only models that keep the text as it is and add a leading space are supported")
        size = processor.vocab_size()
        ordinary = [i for i in range(size) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        self.pieces = [processor.id_to_piece(i) for i in range(size)]
        self.ids = {self.pieces[i]: i for i in ordinary}
        self.scores = {self.pieces[i]: processor.get_score(i) for i in ordinary}
        self.bytes = {i: int(self.pieces[i][3:5], 16) for i in range(size) if processor.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.unknown = processor.unk_id()
        self.unshown = {i for i in range(size) if processor.is_control(i)}
        self.shown = {i: "" if i in self.unshown else p.replace(SPACE, " ") for i, p in enumerate(self.pieces) if i not in self.bytes}
        self.longest = ahocorasick.Automaton()
        for piece in self.ids:
            self.longest.add_word(piece, piece)
        self.longest.make_automaton()
        self.reach = max(map(len, self.ids))
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None) for p in self.ids}
        self.split = self._chunk_pattern()
        self._chunks: dict[str, tuple[int, ...]] = {}
        self._waiting: dict[str, tuple[int, ...]] = {}
        self._told: dict[str, tuple[int, str, str]] = {}
        self._pairs: dict[tuple[str | None, str], bool] = {}

    def _chunk_pattern(self) -> re.Pattern:
        """Splits before a space or mark that no piece has after another character."""
        inner = {(a, b) for p in self.ids for a, b in zip(p, p[1:], strict=False)}
        alone = "".join(c for c in "\n\t" if not any(c in pair for pair in inner))
        if any(b == SPACE and a != SPACE for a, b in inner):
            return re.compile(r"(?s).+")
        marks = "".join(c for c in ".,;:!?" if not any(b == c and a.isalpha() for a, b in inner))
        lone = f"[{re.escape(alone)}]|" if alone else ""
        # Marks in a row may form one piece, also with what follows; only the step from a letter to a mark is a border.
        letters = rf"{SPACE}*[^\W\d_]+(?=[{re.escape(marks)}{re.escape(alone)}{SPACE}]|\Z)|" if marks else ""
        return re.compile(rf"{lone}{letters}{SPACE}*[^{SPACE}{re.escape(alone)}]+|{SPACE}+")

    def _merged(self, text: str) -> list[str]:
        """Merge adjacent symbols, best score first and leftmost among equals, until none is left to merge."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: self.scores.get(parts[i] + parts[i + 1], float("-inf")))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _fits(self, before: str | None, piece: str) -> bool:
        """Does merging both again give the same two pieces?"""
        known = self._pairs.get((before, piece))
        if known is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            known = self._merged((before or "") + piece) == ([piece] if before is None else [before, piece])
            self._pairs[before, piece] = known
        return known

    def _longest_at(self, text: str, at: int) -> str:
        n = self.longest.longest_prefix(text[at : at + self.reach])
        while text[at : at + n] not in self.ids:
            n -= 1
        return text[at : at + n]

    def _backtrack(self, text: str) -> list[str]:
        """The pieces of a text of known characters."""
        found, at, size = [], 0, len(text)
        failed = bytearray(size // 8 + 1)
        known, fits, shorter = self._pairs.get, self._fits, self.shorter
        before: str | None = None
        piece: str | None = self._longest_at(text, 0)
        while at < size:
            while piece and (failed[(end := at + len(piece)) >> 3] >> (end & 7) & 1 or not (fits(before, piece) if (fit := known((before, piece))) is None else fit)):
                piece = shorter[piece]
            if piece:
                found.append(piece)
                before = piece
                at += len(piece)
                piece = self._longest_at(text, at) if at < size else None
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = found.pop()
                before = found[-1] if found else None
                at -= len(last)
                piece = shorter[last]
        return found

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        pieces = [p for _, p in self.longest.iter_long(chunk)]
        ids = self.ids
        if sum(map(len, pieces)) == len(chunk):
            if not all(map(self._fits, [None, *pieces], pieces)):
                pieces = self._backtrack(chunk)
            return tuple([ids[p] for p in pieces])
        out: list[int] = []
        start = 0
        for i in [i for i, c in enumerate(chunk) if c not in ids] + [len(chunk)]:
            if i > start:
                out += [ids[p] for p in self._backtrack(chunk[start:i])]
            out += [self.byte_ids.get(b, self.unknown) for b in chunk[i : i + 1].encode()]
            start = i + 1
        return tuple(out)

    def chunks(self, text: str) -> list[str]:
        return self.split.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def chunk_ids(self, chunk: str) -> tuple[int, ...]:
        ids = self._chunks.get(chunk)
        if ids is None:
            ids = self._waiting.pop(chunk, None)
            if ids is None:
                if len(self._waiting) >= WAITING:
                    self._waiting.clear()
                ids = self._waiting[chunk] = self._encode_chunk(chunk)
            else:
                if len(self._chunks) >= REMEMBERED:
                    self._chunks.clear()
                self._chunks[chunk] = ids
        return ids

    def told(self, chunks: Iterable[str]) -> list[tuple[int, str, str]]:
        """For each chunk, its number of ids, the ids as text, and what they spell."""
        told = self._told
        if len(told) >= TOLD:
            told.clear()
        for chunk in chunks:
            if chunk not in told:
                ids = self._encode_chunk(chunk)
                told[chunk] = len(ids), ",".join(map(str, ids)), self.spell(ids)
        return [told[c] for c in chunks]

    def encode(self, text: str | None) -> list[int]:
        out: list[int] = []
        known = self._chunks.get
        for chunk in self.chunks(text or ""):
            out += known(chunk) or self.chunk_ids(chunk)
        return out

    def spell(self, ids: Sequence[int]) -> str:
        """The text of some ids, with the leading space that encoding added."""
        try:
            return "".join(map(self.shown.__getitem__, ids))
        except KeyError:
            return self._spell_bytes(ids)

    def _spell_bytes(self, ids: Sequence[int]) -> str:
        """The text of ids of which some stand for single bytes."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self.bytes:
                raw.append(self.bytes[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            out.append(self.shown[i])
        out.append(raw.decode("utf-8", "replace"))
        return "".join(out)

    def decode(self, ids: Sequence[int]) -> str:
        return self.spell(ids).removeprefix(" ")


_TOKENIZERS: dict[bytes, PieceTokenizer] = {}


def tokenizer(model: bytes) -> PieceTokenizer:
    """The tokenizer of a model; a worker keeps the last one it used."""
    key = hashlib.sha256(model).digest()
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = PieceTokenizer(model)
    return _TOKENIZERS[key]


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per document: its ``ids``, and whether they decode to the very same text."""

    def kernel(texts: pa.Array) -> dict[str, list]:
        known = tokenizer(model)
        ids, exact = [], []
        for value in texts:
            text = value.as_py() or ""
            found = known.encode(text)
            ids.append(np.array(found, np.int32))
            exact.append(known.decode(found) == text)
        return {"ids": ids, "exact": exact}

    return map_texts(docs, kernel, [("ids", "array<int>"), ("exact", "boolean")], text, keep)


def decode_ids(rows: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that ids stand for; null for null."""

    @F.pandas_udf("string")
    def spelled(column: pd.Series) -> pd.Series:
        known = tokenizer(model)
        return pd.Series([None if x is None else known.decode(x) for x in column], dtype=object)

    return rows.withColumn(text, spelled(ids))


def encode_digests(docs: DataFrame, model: bytes, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per document: the number of ids and digests of the ids and of the decoded text."""

    def kernel(texts: pa.Array) -> dict[str, list]:
        known = tokenizer(model)
        rows = []
        for value in texts:
            parts = known.told(known.chunks(value.as_py() or ""))
            decoded = "".join([p[2] for p in parts]).removeprefix(" ")
            rows.append((sum([p[0] for p in parts]), hashlib.sha256(",".join([p[1] for p in parts]).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
        n, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
        return {"n_tokens": n, "ids_sha256": ids, "decoded_sha256": decoded}

    return map_texts(docs, kernel, [("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string")], text, [id_column])


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table; return token counts and digests."""
    return encode_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_model())
