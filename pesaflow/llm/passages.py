"""Substring deduplication: find passages that documents repeat from one another, and keep each once.

A passage is repeated where every window of MIN_WORDS words has a copy in another
document: an equal one, or one whose set of five-word shingles has a Jaccard
similarity of SIMILAR_PERCENT percent. So each stretch is held against a copy that shares all of
it, whichever document that is in, and no shorter common line counts.

Equal windows are found at every word. For edited ones, windows are taken where the
words themselves say so: wherever a hash of three words is the smallest among its
neighbours. Their MinHash signatures are cut into bands; windows that begin alike and
collide in a band are compared, and what hangs together is one component. An edited
passage then ends where it no longer agrees with the other copy. The copy in
the document of the smallest id is kept. Edited passages of fewer than MIN_WORDS +
SPACING - 1 words may have no such window.

Most text is repeated nowhere. Seeds, half of all runs of SEED words by their hash,
show where: a window counts only if other documents have its seeds too.

Words are runs without white space, A-Z in lower case. Null, empty and short texts
have no windows. Repetition within one document only, and rows without an id,
don't count. Rows that repeat an id are taken for the same document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_run_dir
from .blocks import Block, blocks, map_texts, mix, ngram_hashes, small_batches, whole_ngrams, without_words
from .linking import discard, few_of, link_groups, reaching, stored
from .packed import flat, is_marked, packed, part_cuts, repeated_hashes, shared_keys, unpacked

#: Shortest passage that counts as repeated, and the size of the windows that are compared.
MIN_WORDS = 50
#: Of any so many windows in a row, one at least is compared with edited copies.
SPACING = 5
SEED = 12
SHINGLE = 5
#: Bands, and signature values in each: two windows of similarity s collide with 1 - (1 - s^3)^6, 98.6 percent at 0.8.
BANDS, BAND_ROWS = 6, 3
SIMILAR_PERCENT = 80
#: Edited windows are compared in so many turns, since each is sent once for every band it shares.
TURNS = 2


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``size`` values in a row."""
    width = 1
    while width * 2 <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def _chosen(order: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Words at which windows to compare begin: the smallest ``order`` of any SPACING possible ones in a row."""
    reach = MIN_WORDS + SPACING - 1
    if len(row) < reach:
        return np.zeros(0, np.int64)
    order = order[: len(row) - MIN_WORDS + 1] | np.uint64(1)
    least = _sliding(order, SPACING, np.minimum)
    # Runs that reach into another text choose nothing.
    least = np.where(row[: len(least)] == row[reach - 1 :], least, 0)
    padded = np.concatenate([np.zeros(SPACING - 1, np.uint64), least, np.zeros(SPACING - 1, np.uint64)])
    return np.flatnonzero(_sliding(padded, SPACING, np.maximum) == order)


def _seeds(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Where seeds begin, and their hashes. Whether a run of words is a seed depends on nothing around it."""
    hashes = ngram_hashes(block.word_hash, SEED)
    at = np.flatnonzero((hashes >> np.uint64(63) == 0) & whole_ngrams(block, SEED))
    return at, hashes[at]


def _by_text(block: Block, at: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Each text's part of ``at``, counted from its first word, and of the columns."""
    cuts = np.searchsorted(at, block.first_word)
    for row, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        yield (at[a:b] - block.first_word[row]).astype(np.int32), *[column[a:b] for column in columns]


def _bands(shingles: np.ndarray, beginning: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of band keys for each window; those of windows that begin differently differ."""
    inside = shingles[at[:, None] + np.arange(MIN_WORDS - SHINGLE + 1)]
    inside ^= inside >> np.uint64(29)
    keys = np.empty((len(at), BANDS), np.int64)
    for band in range(BANDS):
        key = beginning[at] + np.uint64(band)
        for i in range(BAND_ROWS):
            permuted = inside * (np.uint64(0xD6E8FEB86659FD93) ^ (np.uint64(2 * (band * BAND_ROWS + i) + 1) << np.uint64(17)))
            key = mix(key + (permuted ^ (permuted >> np.uint64(32))).min(axis=1))
        keys[:, band] = key.astype(np.int64)
    return keys


def _windows(texts: pa.Array, repeated: np.ndarray) -> dict[str, list]:
    """Each text's windows that may have equal copies, and those to compare with edited ones, with their bands."""
    out: dict[str, list] = {"starts": [], "contents": [], "places": [], "ids": [], "bands": []}
    chunk = int.from_bytes(os.urandom(8), "little", signed=True)
    for block in blocks(texts, fold_case=True):
        words, row = block.word_hash, block.word_row
        n = max(0, len(words) - MIN_WORDS + 1)
        seeds, hashes = _seeds(block)
        single = seeds[~is_marked(repeated, hashes)]
        window = np.arange(n)
        whole = row[:n] == row[MIN_WORDS - 1 :]
        contents = ngram_hashes(words, MIN_WORDS).astype(np.int64)
        equal = np.flatnonzero(whole & (np.searchsorted(single, window) == np.searchsorted(single, window + MIN_WORDS - SEED, "right")))
        # A similarity of 0.8 leaves room for one edit, besides some within the outermost words.
        beginning = ngram_hashes(words, 3)
        at = _chosen(beginning, row)
        first, last = np.searchsorted(single, at + SHINGLE - 1), np.searchsorted(single, at + MIN_WORDS - SEED - SHINGLE + 1, "right") - 1
        if len(single):
            at = at[(last <= first) | (single[np.maximum(last, 0)] - single[np.minimum(first, len(single) - 1)] < SEED)]
        bands = _bands(ngram_hashes(words, SHINGLE), beginning, at) if len(at) else np.zeros((0, BANDS), np.int64)
        for (starts, equals), (places, ids, keys) in zip(_by_text(block, equal, contents[equal]), _by_text(block, at, contents[at], bands), strict=True):
            for name, value in zip(out, (starts, equals, places, ids, keys.ravel()), strict=True):
                out[name].append(value)
    # Texts that are read together get a number in common.
    return out | {"chunk": [chunk] * len(texts)}


def _around(texts: pa.Array, places: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each wanted window of each text: row, place, the words before it, its shingles, and the words after it, as hashes."""
    for block in blocks(texts, fold_case=True):
        for row in range(block.rows):
            words = block.word_hash[block.first_word[row] : block.first_word[row + 1]]
            shingles, words = ngram_hashes(words, SHINGLE).astype(np.int64), words.astype(np.int64)
            for start in places[block.first + row].as_py():
                end = start + MIN_WORDS
                if end <= len(words):
                    yield block.first + row, start, words[max(0, start - MIN_WORDS) : start][::-1], shingles[start : end - SHINGLE + 1], words[end : end + MIN_WORDS]


def _excerpts(docs: DataFrame, places: DataFrame, path: str) -> DataFrame:
    """Shingles of the windows at ``doc_id``, ``start``, and up to MIN_WORDS words on either side, nearest first."""
    wanted = places.groupBy("doc_id").agg(F.collect_set("start").alias("places"))
    rows = few_of(docs.select("doc_id", "text"), wanted, "doc_id", path).select("doc_id", "text", "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "before", "shingles", "after"]
        kinds = [pa.int32(), *[pa.list_(pa.int64())] * 3]
        for batch in (part for whole in batches for part in small_batches(whole, 1)):
            found = list(zip(*_around(batch.column(1), batch.column(2)), strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found[0], pa.int64())), *[pa.array(c, k) for c, k in zip(found[1:], kinds, strict=True)]], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start int, before array<long>, shingles array<long>, after array<long>").dropDuplicates(["doc_id", "start"])


def _shingle_sets(docs: DataFrame, samples: DataFrame, path: str) -> DataFrame:
    """Each sample's ``content`` as ``id``, and the distinct shingles of the window at its ``doc_id``, ``start``, as hashes of 32 bits."""
    wanted = samples.groupBy("doc_id").agg(F.collect_list(F.struct("start", "content")).alias("places"))
    rows = few_of(docs.select("doc_id", "text"), wanted, "doc_id", path).select("text", F.col("places.start").alias("starts"), F.col("places.content").alias("contents"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in small_batches(whole, 0)):
            contents, sets = [], []
            for row, found in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                known = dict(zip(*found, strict=True))
                for _, start, _, shingles, _ in _around(batch.column(0).slice(row, 1), batch.column(1).slice(row, 1)):
                    contents.append(known[start])
                    sets.append(np.unique(shingles.astype(np.int32)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(contents, pa.int64()), pa.array(sets, pa.binary())], names=["id", "content"])

    return rows.mapInArrow(run, "id long, content binary").dropDuplicates(["id"]).withColumn("bytes", F.octet_length("content"))


def _agreeing(own: str, other: str) -> Column:
    """How many values two arrays have in common from their beginning."""
    same = F.zip_with(own, other, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, F.lit(False))
    return F.when(first == 0, F.size(same)).otherwise(first - 1).cast("int")


def _growth() -> Column:
    """Words by which an outermost window grows, or shrinks where its end is not in the other copy."""
    more = _agreeing("mine", "theirs")
    missing = F.array_position(F.transform("my_shingles", lambda s: F.array_contains("their_shingles", s)), True) - 1
    return F.when((missing > 0) & (more < SHINGLE), -missing).otherwise(more).cast("int")


def _document_seeds(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The seeds of a batch's texts, each once for a document that has it."""
    for part in small_batches(batch, 0):
        yield np.concatenate([np.unique(seeds) for block in blocks(part.column(0), fold_case=True) for _, seeds in _by_text(block, *_seeds(block))])


def _ranked(ids: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct document ids in order, and the rank of each row's."""
    return np.unique(ids.to_numpy() if isinstance(ids, pa.ChunkedArray) else ids.to_numpy(zero_copy_only=False), return_inverse=True)


def _first_owners(windows: DataFrame, kind: T.DataType) -> DataFrame:
    """For each ``chunk``, which ``contents`` of its windows several documents have, and the smallest of these documents."""
    from pyspark.sql.pandas.types import to_arrow_type

    arrow = to_arrow_type(kind)

    def lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, arrow))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(chunks, prepend=chunks[:1] ^ 1)).tolist()
            for a, b in zip(starts, [*starts[1:], len(chunks)], strict=True):
                names, rank = _ranked(batch.column(1)[a:b])
                found = batch.column(2)[a:b]
                contents, rank = flat(found).view(np.uint64), np.repeat(rank, found.value_lengths().to_numpy())
                order = np.lexsort((rank, contents))
                contents, rank = contents[order], rank[order]
                # The smallest and the largest document are enough.
                first = np.flatnonzero(np.diff(contents, prepend=~contents[:1]))
                last = np.append(first[1:], len(contents)) - 1
                sent = np.sort(np.concatenate([first, last[rank[last] != rank[first]]]))
                parts, cuts = part_cuts(contents := contents[sent])
                yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.full(len(parts), chunks[a])), packed(contents, cuts), lists(names[rank[sent]], cuts)], names=["part", "chunk", "contents", "owners"])

    def answer(table: pa.Table) -> pa.Table:
        contents = unpacked(table.column("contents"), np.int64)
        names, rank = _ranked(table.column("owners").combine_chunks().flatten())
        order = np.lexsort((rank, contents))
        starts = np.flatnonzero(np.concatenate([[True], np.diff(contents[order]) != 0]))
        group = np.empty(len(order), np.int64)
        group[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
        low, high = rank[order[starts]], rank[order[np.append(starts[1:], len(order)) - 1]]
        shared = (low != high)[group]
        ends = np.cumsum([len(c) // 8 for c in table.column("contents").to_pylist()])
        cuts = np.concatenate([[0], np.cumsum(shared)])[np.concatenate([[0], ends])]
        return pa.table({"chunk": table.column("chunk"), "contents": packed(contents[shared], cuts), "owners": lists(names[low[group[shared]]], cuts)})

    owners = f"array<{kind.simpleString()}>"
    asked = windows.select("chunk", "doc_id", "contents").where("size(contents) > 0").mapInArrow(ask, f"part int, chunk long, contents binary, owners {owners}")
    return asked.groupBy("part").applyInArrow(answer, f"chunk long, contents binary, owners {owners}").where("octet_length(contents) > 0")


def _equal(windows: DataFrame) -> DataFrame:
    """Stretches of windows with an equal copy in another document; those that are kept, or removed, are apart."""
    kind = windows.schema["doc_id"].dataType

    def join(own: pa.Table, answers: pa.Table) -> pa.Table:
        known = unpacked(answers.column("contents"), np.int64)
        owners = answers.column("owners").combine_chunks().flatten()
        order = np.argsort(known)
        known = known[order]
        found, starts = own.column("contents").combine_chunks(), flat(own.column("starts").combine_chunks())
        contents, row = flat(found), np.repeat(np.arange(own.num_rows), found.value_lengths().to_numpy())
        at = np.minimum(np.searchsorted(known, contents), max(0, len(known) - 1))
        shared = np.flatnonzero(known[at] == contents) if len(known) else at[:0]
        starts, contents, row, first = starts[shared], contents[shared], row[shared], owners.take(pa.array(order[at[shared]]))
        ids = own.column("doc_id").combine_chunks()
        kept = pc.equal(ids.take(pa.array(row)), first).to_numpy(zero_copy_only=False).astype(bool)
        heads, ends = [], []
        for some in (np.flatnonzero(kept), np.flatnonzero(~kept)):
            new = np.concatenate([[True], (np.diff(row[some]) != 0) | (np.diff(starts[some]) > MIN_WORDS)])[: len(some)]
            heads.append(some[new])
            ends.append(starts[some[np.append(new[1:], True)[: len(some)]]] + MIN_WORDS)
        head, end = np.concatenate(heads), np.concatenate(ends)
        return pa.table({"doc_id": ids.take(pa.array(row[head])), "start": starts[head], "end": end.astype(np.int32), "first_doc_id": first.take(pa.array(head)), "passage_id": contents[head], "equal": np.ones(len(head), bool), "kept": kept[head]})

    own = windows.select("chunk", "doc_id", "starts", "contents").where("size(contents) > 0").groupBy("chunk")
    name = kind.simpleString()
    return own.cogroup(_first_owners(windows, kind).groupBy("chunk")).applyInArrow(join, f"doc_id {name}, start int, end int, first_doc_id {name}, passage_id long, equal boolean, kept boolean")


def _band_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The band keys of each window of a batch, once for equal windows, and the windows' contents."""
    ids, first = np.unique(flat(batch.column(0)), return_index=True)
    return flat(batch.column(1)).reshape(-1, BANDS)[first].ravel(), np.repeat(ids, BANDS)


def _edited(docs: DataFrame, places: DataFrame, members: DataFrame, folder: str) -> DataFrame:
    """Passages with a similar copy in another document, as far as they agree with it at both ends.

    ``places`` has the ``content`` of the window at each ``doc_id``, ``start``, and ``members`` the contents that share a band's ``key``, as ``id``.
    """
    colliding = few_of(places, members.select(F.col("id").alias("content")).distinct(), "content", f"{folder}/colliding")
    samples = colliding.groupBy("content").agg(F.min(F.struct("doc_id", "start")).alias("at")).select("content", "at.*")
    sets = stored(_shingle_sets(docs, samples, f"{folder}/sampled"), f"{folder}/sets")
    found = link_groups(members, sets, partial(reaching, SIMILAR_PERCENT, kind=np.int32), f"{folder}/links", TURNS)
    for done in ("members", "sets"):
        discard(docs.sparkSession, f"{folder}/{done}")

    alike = stored(few_of(places, found.select(F.col("id").alias("content"), "component"), "content", f"{folder}/found").select("doc_id", "start", "component"), f"{folder}/alike")
    ends = alike.groupBy("component").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last")).where("first.doc_id != last.doc_id")
    other = F.when(F.col("first.doc_id") == F.col("doc_id"), F.col("last")).otherwise(F.col("first"))
    copies = alike.join(ends, "component").select("doc_id", "start", "component", F.col("first.doc_id").alias("first_doc_id"), other.alias("other"))

    # Overlapping windows form one passage, whose outermost windows grow.
    in_text = Window.partitionBy("doc_id", "kept").orderBy("start")
    new = F.coalesce(F.col("start") - F.lag("start").over(in_text) > MIN_WORDS, F.lit(True)).cast("int")
    numbered = copies.withColumn("kept", F.col("first_doc_id") == F.col("doc_id")).withColumn("new", new).withColumn("run", F.sum("new").over(in_text))
    at = F.struct("start", "component", "first_doc_id", "other")
    runs = stored(numbered.groupBy("doc_id", "kept", "run").agg(F.min(at).alias("head"), F.max(at).alias("tail")), f"{folder}/runs")
    edges = [F.struct("doc_id", F.col(f"{end}.start").alias("start")) for end in ("head", "tail")] + [F.struct(F.col(f"{end}.other.doc_id").alias("doc_id"), F.col(f"{end}.other.start").alias("start")) for end in ("head", "tail")]
    around = stored(_excerpts(docs, runs.select(F.explode(F.array(*edges)).alias("e")).select("e.*").distinct(), f"{folder}/outermost"), f"{folder}/edges")
    grown = runs
    for end, side in (("head", "before"), ("tail", "after")):
        # From the outer end inwards.
        shingles = F.col("shingles") if end == "head" else F.reverse("shingles")
        mine = around.select("doc_id", F.col("start").alias(f"{end}_start"), F.col(side).alias("mine"), shingles.alias("my_shingles"))
        theirs = around.select(F.col("doc_id").alias("their_id"), F.col("start").alias("their_start"), F.col(side).alias("theirs"), F.col("shingles").alias("their_shingles"))
        grown = (
            grown.withColumns({f"{end}_start": F.col(f"{end}.start"), "their_id": F.col(f"{end}.other.doc_id"), "their_start": F.col(f"{end}.other.start")})
            .join(mine, ["doc_id", f"{end}_start"]).join(theirs, ["their_id", "their_start"])
            .withColumn(side, _growth()).drop("mine", "theirs", "my_shingles", "their_shingles", "their_id", "their_start")
        )
    start, stop = F.col("head_start") - F.col("before"), F.col("tail_start") + MIN_WORDS + F.col("after")
    return grown.select("doc_id", start.alias("start"), stop.alias("end"), F.col("head.first_doc_id").alias("first_doc_id"), F.col("head.component").alias("passage_id"), F.lit(False).alias("equal"), "kept")


def repeated_passages(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """A row for each repeated passage of each document.

    ``start`` and ``end`` count words; ``kept`` is true in the document of the smallest id that has it,
    ``first_doc_id``, and ``passage_id`` is common to its copies.
    """
    folder = new_run_dir(docs.sparkSession, "passages")
    plain = docs.select(docs[id_column].alias("doc_id"), docs[text].alias("text")).where("doc_id is not null")
    seeds = docs.sparkSession.sparkContext.broadcast(repeated_hashes(plain.select("text"), _document_seeds))
    fields = [("starts", "array<int>"), ("contents", "array<long>"), ("places", "array<int>"), ("ids", "array<long>"), ("bands", "array<long>"), ("chunk", "long")]
    windows = stored(map_texts(plain, lambda texts: _windows(texts, seeds.value), fields), f"{folder}/windows")
    members = stored(shared_keys(windows.select("ids", "bands"), _band_keys), f"{folder}/members")
    equal = stored(_equal(windows), f"{folder}/equal")
    chosen = windows.select("doc_id", F.explode(F.arrays_zip("places", "ids")).alias("p")).select("doc_id", F.col("p.places").alias("start"), F.col("p.ids").alias("content"))
    places = stored(chosen, f"{folder}/places")
    # These take more room than all that follows.
    discard(docs.sparkSession, f"{folder}/windows")

    # Overlapping stretches that are kept, or removed, together form one passage.
    in_text = Window.partitionBy("doc_id", "kept").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    numbered = equal.union(_edited(plain, places, members, folder)).withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("doc_id", "kept", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.struct("equal", "start", "first_doc_id", "passage_id")).alias("head"))
    return merged.select(F.col("doc_id").alias(id_column), "start", "end", "kept", "head.first_doc_id", "head.passage_id")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """The documents, each without the passages that one of a smaller id has too."""
    found = repeated_passages(docs).where("not kept").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    # Grown passages may overlap; each word is removed once.
    apart = F.expr("transform(spans, (s, i) -> struct(greatest(s.start, coalesce(array_max(transform(slice(spans, 1, i), p -> p.end)), 0)) as start, s.end as end))")
    spans = found.select(F.col("doc_id").alias("passage_doc"), F.filter(apart, lambda s: s["start"] < s["end"]).alias("passage_spans"))
    joined = docs.join(spans, docs["doc_id"] == spans["passage_doc"], "left")
    return joined.select(*[without_words(docs[c], spans["passage_spans"]).alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeated passages of the whole ``documents`` table."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
