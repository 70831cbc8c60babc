"""Operators that compare or place documents together, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from pesaflow.llm import jaccard, linking, packed, passages, sharding, warc

from .conftest import ODD_TEXTS, prose


def _near(text: str, seed: int, edits: int) -> str:
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), edits):
        words[i] = f"new{seed}"
    return " ".join(words)


def _linked(texts: list, n: int, percent: int) -> list[tuple[int, int]]:
    """Set sizes and smallest connected ids, from all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def test_jaccard_components_equal_all_pairs(documents):
    base = prose(1, 200).replace("\n", " ")
    texts = [*ODD_TEXTS, "one", "ONE two", *[_near(base, s, s % 9) for s in range(60)], *[prose(s, 40) for s in range(10)], prose(3, 40) + " more"]
    docs = documents(texts)
    for n, percent in ((3, 90), (5, 80)):
        found = jaccard.jaccard_components(docs, n, percent).orderBy("doc_id").collect()
        assert [(r.n_shingles, r.component_id) for r in found] == _linked(texts, n, percent)
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [i for i, (_, root) in enumerate(_linked(texts, 5, 80)) if root == i]
    assert jaccard.jaccard_components(docs.limit(0)).count() == 0


def test_repeated_passages(documents):
    shared, line = prose(7, 60).replace("\n", " "), "all rights reserved by the owner of this page"
    texts = [*ODD_TEXTS]
    first = len(texts)
    texts += [f"{prose(s, 40)} {line} {shared} {prose(s + 50, 30)}" for s in range(4)] + [f"{prose(s, 80)} {line}" for s in range(20, 26)]
    docs = documents(texts)
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert sorted(found) == list(range(first, first + 4))
    for i, r in found.items():
        assert texts[i].lower().split()[r.start : r.end] == f"{line} {shared}".split()
        assert r.first_doc_id == first and r.kept == (i == first)
    cut = {r.doc_id: r.text for r in passages.remove_repeated(docs).collect()}
    assert len(cut) == len(texts) and shared in cut[first]
    assert all(shared[20:60] not in cut[i] for i in range(first + 1, first + 4))
    assert all(cut[i] == t for i, t in enumerate(texts) if i not in range(first + 1, first + 4))
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def _found_words(docs) -> dict[int, set[int]]:
    found: dict[int, set[int]] = defaultdict(set)
    for r in passages.repeated_passages(docs).collect():
        found[r.doc_id] |= set(range(r.start, r.end))
    return found


def test_passages_around_a_common_line(documents):
    texts = [f"{prose(900 + k, 30)} {' '.join(prose(k, 55).split()[15:40])} {prose(950 + k, 30)}" for k in range(40)]
    first = len(texts)
    texts += [f"{prose(1000 + 2 * k + side, 40)} {prose(k, 55)} {prose(1100 + 2 * k + side, 40)}" for k in range(40) for side in range(2)]
    found = _found_words(documents(texts))
    assert found == {i: set(range(40, 95)) for i in range(first, len(texts))}


def test_two_common_lines_are_no_passage(documents):
    one, two = prose(1, 28).replace("\n", " "), prose(2, 28).replace("\n", " ")
    texts = [f"{prose(10, 40)} {one} {prose(11, 40)}", f"{prose(12, 40)} {two} {prose(13, 40)}", f"{prose(14, 40)} {one} {two} {prose(15, 40)}"]
    assert not _found_words(documents(texts))


def test_edited_passages(documents):
    texts = []
    for k in range(60):
        words = prose(k, 80 + k % 19).split()
        edited = [*words[: len(words) // 2], "edited", *words[len(words) // 2 + 1 :]]
        texts += [f"{prose(1000 + 2 * k + side, 40)} {' '.join(copy)} {prose(1200 + 2 * k + side, 40)}" for side, copy in enumerate((words, edited))]
    found = _found_words(documents(texts))
    assert all(found[i] == set(range(40, 120 + i // 2 % 19)) for i in range(len(texts)))


def test_shards(documents):
    texts = [*ODD_TEXTS, *[prose(s % 150, 5 + s % 90) for s in range(400)]]
    found = sharding.assign_shards(documents(texts), 5).collect()
    assert len(found) == len(texts)
    by_shard, of_text = defaultdict(list), {}
    for r in found:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        assert of_text.setdefault(texts[r.doc_id], r.shard) == r.shard
        by_shard[r.shard].append(r)
    assert sorted(by_shard) == [0, 1, 2, 3, 4]
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by_shard.values())
    sizes = [sum(r.size for r in rows) for rows in by_shard.values()]
    assert max(sizes) < 1.1 * min(sizes)
    assert sharding.assign_shards(documents([]), 5).count() == 0


def test_best_fit_equals_plain_search():
    rng = random.Random(4)
    for _ in range(50):
        sizes, capacity = [rng.randint(0, 60) for _ in range(60)], 50
        rooms: list[int] = []
        for size in sorted(sizes, reverse=True):
            fitting = [r for r in rooms if r >= size]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else max(capacity, size)) - size)
        packed = sharding.best_fit_decreasing(sizes, capacity)
        assert max(packed) + 1 == len(rooms)
        assert sorted(max(capacity, *[s for s, p in zip(sizes, packed, strict=True) if p == shard]) - sum(s for s, p in zip(sizes, packed, strict=True) if p == shard) for shard in set(packed)) == sorted(rooms)


def test_archives(spark, scratch):
    long, short = "<p>" + "é" * 80, "<p>short"
    pages = [(5, "http://a/\r\nx", long), (3, None, long), (9, "http://b", long), (4, "http://c", short), (6, "http://d", short), (7, "http://e", None), (8, "http://f", "\r\n\r\n" * 40)]
    pages += [(100 + i, f"http://g/{i}", f"<p>{prose(i, 50)}") for i in range(50)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(found) == len(pages) and not any(r.problem for r in found.values())
    for page_id, _, html in pages:
        raw, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if page_id in (5, 9) else ("response", None))


def test_archives_keep_rows_without_or_with_repeated_ids(spark, scratch):
    one, other = "<p>" + "a" * 200, "<p>" + "b" * 200
    pages = [(None, one), (None, other), (None, "<p>"), (1, one), (1, one), (2, one), (2, other), (2, None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("http://a")), f"{scratch}/repeated")
    found = warc.read_archives(spark, f"{scratch}/repeated").collect()
    digest = lambda html: hashlib.sha256((html or "").encode()).hexdigest()
    assert not any(r.problem for r in found)
    assert Counter((r.page_id, r.payload_digest) for r in found) == Counter((page_id, digest(html)) for page_id, html in pages)
    assert {(r.page_id, r.refers_to) for r in found if r.payload_digest == digest(one)} == {(None, 1), (1, None), (2, 1)}


def test_damaged_records_are_reported():
    record = warc._record(1, "http://a", b"body", 4, hashlib.sha256(b"body").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(record)[-1] is None
    assert "digest" in warc.parse_record(record.replace(b"body", b"bodx"))[-1]
    assert "length" in warc.parse_record(record.replace(b"body", b"bodies"))[-1]
    assert "header" in warc.parse_record(b"nonsense")[-1]
    assert list(warc.decompress_records(b"".join(warc.compress_records(iter([record, record]))))) == [record, record]


def test_similar_sets_share_a_tile():
    random = np.random.default_rng(5)
    for size in (1, 2, 9, 10, 19, 20, 60, 300, 2000):
        for _ in range(50):
            members = random.permutation(np.unique(random.integers(0, 1 << 64, 2 * size, dtype=np.uint64)))
            changed = random.integers(0, size // 19 + 1)
            one, other = np.sort(members[:size]), np.sort(members[changed : size + changed])
            assert np.intersect1d(jaccard._part_keys(one, 90), jaccard._part_keys(other, 90)).size
        if size > 100:
            assert not np.intersect1d(jaccard._part_keys(one, 90), jaccard._part_keys(np.sort(members[size:]), 90)).size


def test_large_groups_give_few_links(spark, scratch, monkeypatch):
    monkeypatch.setattr(linking, "GROUP_BYTES", 8000)
    # Three families whose sets share 19 of 20 members, and sets that are like no other, all under one key.
    sets = [[family * 1000 + m for m in range(19)] + [10_000 + 3 * i + family] for i in range(80) for family in range(3)] + [list(range(20_000 + 20 * i, 20_020 + 20 * i)) for i in range(40)]
    rows = [(i, bytearray(np.array(s, np.uint64).tobytes()), 160) for i, s in enumerate(sets)]
    members = spark.createDataFrame([(7, i) for i in range(len(sets))], "key long, id long")
    found = linking.link_groups(members, spark.createDataFrame(rows, "id long, content binary, bytes int"), lambda s: linking.reaching(90, s), f"{scratch}/large")
    assert {r.id: r.component for r in found.collect()} == {i: i % 3 for i in range(240)}
    parts = spark.read.parquet(f"{scratch}/large/groups").first().parts
    assert parts > 2 and spark.read.parquet(f"{scratch}/large/components/0").count() < parts * len(sets)


def test_groups_compared_in_turns(spark, scratch):
    # Neighbours share a key, and ten in a row are equal, so each set of copies hangs together over several keys.
    rows = [(i, bytearray(np.arange(i // 10 * 50, i // 10 * 50 + 20, dtype=np.uint64).tobytes()), 160) for i in range(100)]
    members = spark.createDataFrame([(i, j) for i in range(99) for j in (i, i + 1)], "key long, id long")
    found = linking.link_groups(members, spark.createDataFrame(rows, "id long, content binary, bytes int"), lambda s: linking.reaching(90, s), f"{scratch}/turns", 3)
    assert sorted(map(tuple, found.collect())) == [(i, i // 10 * 10) for i in range(100)]


def test_stored_rows_leave_no_shuffled_data(spark, scratch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert linking.stored(counts, f"{scratch}/counts").count() == 7
    deadline = time.monotonic() + 20
    # The count itself leaves one small file for each of its tasks.
    while len(left := {f.split("_")[1] for f in shuffled() - before}) > 1 and time.monotonic() < deadline:
        time.sleep(0.2)
    assert len(left) <= 1


def test_windows_are_deleted_once_compared(documents, scratch, monkeypatch):
    monkeypatch.setattr(passages, "new_run_dir", lambda spark, job: f"{scratch}/{job}")
    os.makedirs(f"{scratch}/other")
    docs = documents([prose(1, 80), prose(1, 80)])
    assert passages.repeated_passages(docs).count() == 2
    linking.discard(docs.sparkSession, f"{scratch}/other")
    kept = os.listdir(f"{scratch}/passages")
    assert "places" in kept and not {"windows", "members", "sets"} & set(kept)
    assert os.path.isdir(f"{scratch}/other")


def test_keys_that_several_ids_share(spark):
    pairs = [(key % 700 * 0x9E3779B97F4A7C15 % (1 << 63), key * key % 13) for key in range(2000)]
    rows = spark.createDataFrame([*pairs, *pairs[:500]], "key long, id long").repartition(5)
    ids = defaultdict(set)
    for key, one in pairs:
        ids[key].add(one)
    found = packed.shared_keys(rows, lambda batch: (batch.column(0).to_numpy(), batch.column(1).to_numpy())).collect()
    assert sorted(map(tuple, found)) == sorted((key, one) for key, some in ids.items() if len(some) > 1 for one in some)


def test_passages_that_a_copy_has_twice(documents):
    shared = prose(7, 60)
    texts = [f"{prose(1, 30)} {shared} {prose(2, 30)}", f"{prose(3, 30)} {shared} {prose(4, 70)} {shared} {prose(5, 30)}"]
    assert _found_words(documents(texts).coalesce(1)) == {0: set(range(30, 90)), 1: {*range(30, 90), *range(160, 220)}}


def test_equal_windows_travel_in_few_rows(spark, documents):
    shared = prose(7, 5000)
    docs = documents([shared] * 40).coalesce(1).select("doc_id", "text")
    bitmap = packed.repeated_hashes(docs.select("text"), passages._document_seeds)
    fields = [("starts", "array<int>"), ("contents", "array<long>"), ("places", "array<int>"), ("ids", "array<long>"), ("bands", "array<long>"), ("chunk", "long")]
    windows = passages.map_texts(docs, lambda texts: passages._windows(texts, bitmap), fields).cache()
    owners = passages._first_owners(windows, docs.schema["doc_id"].dataType).collect()
    assert len(owners) <= packed.PARTS and sum(len(r.owners) for r in owners) == 2 * 4951
    assert {owner for r in owners for owner in r.owners} == {0}
