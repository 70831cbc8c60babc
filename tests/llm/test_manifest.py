"""The dataset manifest against trees that are built whole."""

from __future__ import annotations

import hashlib
from zlib import crc32

import pytest

from pesaflow.llm.manifest import folded, manifest, verified_documents
from tests.llm.conftest import ODD_TEXTS


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def whole_tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and for each leaf its place and siblings, level by level."""
    nodes, under, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for place, child in enumerate(run):
                for leaf in under[child]:
                    proofs[leaf].append((place, [nodes[i] for i in run if i != child]))
        under = [[leaf for child in run for leaf in under[child]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("rows", [1, 2, 8, 9, 65, 4096, 4097, 9000])
def test_witnesses_equal_those_of_whole_trees(spark, scratch, rows):
    """Two trees, the first without a name; large ones take several rounds of blocks."""
    data = spark.range(rows + 3).selectExpr(f"if(id < {rows}, null, 'b') as kind", "id as number", "sha2(cast(id as string), 256) as leaf", "'x' as tree", "'y' as node")
    found, root = manifest(data, "leaf", "kind", "number", scratch + "/m", keep=["tree"])
    trees = [whole_tree([sha(str(i)) for i in part]) for part in (range(rows), range(rows, rows + 3))]
    expected_root, tops = whole_tree([t[0] for t in trees])
    assert root == expected_root
    got = {r.number: r for r in found.withColumn("folded", folded(found["witness"], found["leaf"])).collect()}
    assert len(got) == rows + 3 and {r.folded for r in got.values()} == {root} and {r.tree for r in got.values()} == {"x"}
    for at, (subroot, proofs) in enumerate(trees):
        for i, proof in enumerate(proofs):
            row = got[at * rows + i]
            assert row.subroot == subroot
            assert [(step.place, step.siblings) for step in row.witness] == proof + tops[at]


def test_changed_texts_fail(spark, scratch):
    texts = [*ODD_TEXTS, "No Capitals Lost", "none here", "ÄÖ only"]
    rows = [(i if i != 5 else None, t, [None, "", "en"][i % 3], "web" if i % 2 else None, len(t or "") if i % 4 else None, "clash") for i, t in enumerate(texts * 6)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, leaf string").write.parquet(f"{scratch}/documents.parquet")

    def leaf(number, text, lang, source, chars):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (number, source, lang, chars, text)))

    got = verified_documents(spark, scratch).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    subroots = []
    for lang in (None, "", "en"):
        part = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0]))
        root, proofs = whole_tree([leaf(*r[:5]) for r in part])
        subroots.append(root)
        for row, proof in zip(part, proofs, strict=True):
            assert by_id[row[0]].leaf == leaf(*row[:5]) and by_id[row[0]].subroot == root
    root, tops = whole_tree(subroots)
    for number, text, lang, *_ in rows:
        row = by_id[number]
        changed = number is not None and crc32(str(number).encode()) % 3 == 0 and text is not None and text.translate(lower) != text
        assert row.root == root and row.verified == (not changed) == (row.folded_root == root)


def test_no_rows_give_no_root(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    assert verified_documents(spark, scratch).collect() == []
