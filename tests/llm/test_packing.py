"""Packed sequences against the tokenizer's own ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pesaflow.llm.packing import TOKENIZER_FILE, TextEncoder, balanced_windows, fitting_windows, pack_texts, packed_documents, read_definition
from tests.llm.conftest import ODD_TEXTS, prose

ODD_SPACES = ["a  b\n\n c \t d", " x\x1cy \x1c z", "!\x1c? \x85 　 end", "it's   we'll go ", "tail   ", "<|endoftext|> in <|endoftext|>text", "é" * 300, "ab12!?" * 900]


def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def test_the_library_ids():
    rng = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS] + ODD_SPACES + ["".join(rng.choices("ab '.!1\n\t \x1c\x85é中", k=40)) for _ in range(500)]
    encoder, plain = TextEncoder(read_definition()), library()
    for text in [*texts, " " * 1_000_000 + "x", "ab" * 100_000]:
        assert encoder.encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_other_tokenizers():
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = TextEncoder(definition)
    assert encoder.fast is None and encoder.encode("Some words") == Tokenizer.from_str(definition).encode("Some words", add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(5))
def test_windows_hold_every_item_once_and_are_even(seed):
    sizes = np.random.default_rng(seed).integers(1, 2048, 60 * (seed + 1))
    window, longest = balanced_windows(sizes, 12)
    lengths = np.bincount(window, sizes, 12)
    assert lengths.max() == longest and lengths.sum() == sizes.sum()
    assert longest - lengths.min() < 1000 / (seed + 1)
    assert np.bincount(fitting_windows(sizes, 2048), sizes).max() <= 2048


def check(texts: dict, rows: list, capacity: int = 2048) -> float:
    """Every id lies in one piece, sequences have no gaps; returns the share that is padded."""
    plain, pieces, sequences = library(), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for number, text in texts.items():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for piece in sorted(pieces[number], key=lambda r: r.start):
            assert piece.start == at and piece.length > 0 and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[at : at + piece.length], "<u4").tobytes())
            at += piece.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for piece in sorted(members, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= capacity
    return 1 - sum(r.length for r in rows) / capacity / len(sequences)


def test_odd_and_long_texts(spark, scratch, documents):
    texts = ODD_TEXTS + ODD_SPACES + [prose(i, n) for i, n in enumerate((30_000, 700, 2048, 900))]
    documents(texts).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    check(dict(enumerate(texts)), packed_documents(spark, scratch).collect())


def test_little_is_padded(spark, scratch, documents):
    texts = [prose(i, 40 + i * 37 % 900) for i in range(600)]
    documents(texts).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    assert check(dict(enumerate(texts)), packed_documents(spark, scratch).collect()) < 0.02


def test_repeated_ids_and_no_rows(spark, documents):
    docs = documents(["one two", "three"]).withColumnRenamed("doc_id", "number").selectExpr("cast(null as string) as number", "text")
    rows = pack_texts(docs.union(docs), read_definition(), end_id=1, capacity=4, id_column="number").collect()
    assert sorted(r.length for r in rows) == [2, 2, 3, 3] and len({r.sequence_id for r in rows}) == 3 + (rows[0].sequence_id >> 33 != rows[-1].sequence_id >> 33)
    assert pack_texts(docs.limit(0), read_definition(), end_id=1, id_column="number").collect() == []
