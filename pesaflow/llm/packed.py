"""Grouping very many hashes: tasks send them as packed columns, a row for each part of their range.

A table of one row for each hash costs far more than the hashes: each row is built,
hashed and sorted on its own. Here a batch's hashes are sorted once and cut into PARTS
runs by their highest bits. Runs of the same part meet in one task, as numpy arrays.
A batch sends nothing twice, so copies of a text hardly add to a part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import new_run_dir
from .linking import stored

#: Parts of the range of hashes. A task holds one at a time.
PART_BITS = 10
PARTS = 1 << PART_BITS
#: Bits of a bitmap of hashes.
PLACE_BITS = 26
#: Bytes of a hash that are sent to find repeated ones, besides its part.
SENT_BYTES = 5


def part_cuts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts that sorted unsigned hashes fall into, and where each one's begin, with the end of the last."""
    starts = np.searchsorted(hashes, np.arange(PARTS, dtype=np.uint64) << np.uint64(64 - PART_BITS))
    filled = np.flatnonzero(np.diff(starts, append=len(hashes)))
    return filled.astype(np.int32), np.append(starts[filled], len(hashes))


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary value for each run of rows between two cuts."""
    values = np.ascontiguousarray(values)
    width = values.nbytes // max(1, len(values))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * width).astype(np.int32)), pa.py_buffer(values)])


def unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """All values of a column of packed ones."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def flat(column: pa.Array) -> np.ndarray:
    """The elements of all lists of a column."""
    return column.flatten().to_numpy(zero_copy_only=False)


def is_marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit in a bitmap?"""
    place = hashes & np.uint64((1 << PLACE_BITS) - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def repeated_hashes(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """A bitmap of fixed size with a bit for each hash that comes more than once.

    ``hashes`` gives those of a batch, in one array or several. Others may share a bit, so it only tells which may be repeated.
    """
    dropped = np.uint64(64 - PART_BITS - 8 * SENT_BYTES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in hashes(batch):
                # The bits that number a hash's place come first.
                found, n = np.unique(found << np.uint64(64 - PLACE_BITS) | found >> np.uint64(PLACE_BITS), return_counts=True)
                parts, cuts = part_cuts(found := np.repeat(found, np.minimum(n, 2)))
                sent = (found >> dropped).view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]
                yield pa.RecordBatch.from_arrays([pa.array(parts), packed(sent, cuts)], names=["part", "hashes"])

    def meet(table: pa.Table) -> pa.Table:
        sent = unpacked(table.column("hashes"), np.uint8).reshape(-1, SENT_BYTES)
        found = np.zeros((len(sent), 8), np.uint8)
        found[:, :SENT_BYTES] = sent
        found = np.sort(found.view(np.uint64).ravel())
        bits = np.zeros(1 << (PLACE_BITS - PART_BITS), bool)
        bits[found[1:][found[1:] == found[:-1]] >> np.uint64(8 * SENT_BYTES + PART_BITS - PLACE_BITS)] = True
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    out = np.zeros((PARTS, 1 << (PLACE_BITS - PART_BITS - 3)), np.uint8)
    marked = rows.mapInArrow(send, "part int, hashes binary").groupBy("part").applyInArrow(meet, "part int, bits binary")
    for part, bits in stored(marked, new_run_dir(rows.sparkSession, "hashes")).toLocalIterator():
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def shared_keys(rows: DataFrame, pairs: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The distinct pairs of ``key`` and ``id`` whose key has more than one id; ``pairs`` gives the keys and ids of a batch."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = pairs(batch)
            keys = keys.view(np.uint64)
            order = np.argsort(keys)
            parts, cuts = part_cuts(keys := keys[order])
            yield pa.RecordBatch.from_arrays([pa.array(parts), packed(keys, cuts), packed(ids[order], cuts)], names=["part", "keys", "ids"])

    def meet(table: pa.Table) -> pa.Table:
        keys, ids = unpacked(table.column("keys"), np.int64), unpacked(table.column("ids"), np.int64)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        same = keys[1:] == keys[:-1]
        new = np.concatenate([[True], ~same | (ids[1:] != ids[:-1])])
        keys, ids = keys[new], ids[new]
        same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        several = same[1:] | same[:-1]
        return pa.table({"key": keys[several], "id": ids[several]})

    return rows.mapInArrow(send, "part int, keys binary, ids binary").groupBy("part").applyInArrow(meet, "key long, id long")
