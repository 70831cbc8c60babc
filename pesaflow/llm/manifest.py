"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

The rows of each tree are leaves in order. Eight consecutive nodes, or the fewer that
are left at the end, become their parent, until one node remains; the trees' roots are
the leaves of one more tree, whose root stands for the whole dataset.

Witnesses grow while leaves are appended. A node that completes takes the earlier
members of its run as a first part of its leaves' witnesses, and is itself added to
the witnesses of all leaves below those earlier members. Tasks do this for aligned
blocks of leaves. The roots of the blocks are appended in the same way in a next
round, and what they gain as witnesses extends those of the leaves in their block.

Rows of a tree are ordered by the given column, nulls first, and then by digest, so
repeated ids have a fixed order too. Null trees come first. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from ..session import new_run_dir
from .linking import stored

#: Children of a node, and the levels of a block that one task appends.
CHILDREN = 8
BLOCK_LEVELS = 4
BLOCK = CHILDREN**BLOCK_LEVELS
WITNESS = "array<struct<place:int,siblings:array<string>>>"
_WITNESS = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))


def node_digest(children: Sequence[str]) -> str:
    """SHA-256 of the children's digests as lower-case hex text."""
    return hashlib.sha256("".join(children).encode()).hexdigest()


def levels_above(leaves: int) -> int:
    """How often runs of nodes become their parents until one node is left."""
    levels = 0
    while leaves > 1:
        leaves = -(-leaves // CHILDREN)
        levels += 1
    return levels


class OpenTree:
    """Takes up to ``size`` leaves, one after the other, and keeps the witness of each up to date."""

    def __init__(self, size: int, levels: int):
        self.levels = levels
        self.nodes: list[str] = []
        self.runs: list[list[int]] = [[] for _ in range(levels + 1)]
        self.done = [0] * (levels + 1)
        self.siblings = np.full((size, levels, CHILDREN - 1), -1, np.int32)

    def append(self, digest: str, level: int = 0) -> None:
        """Add a completed node, a leaf if the level is 0."""
        node = len(self.nodes)
        self.nodes.append(digest)
        run = self.runs[level]
        if level < self.levels:
            width, place = CHILDREN**level, len(run)
            first = self.done[level] * width
            self.siblings[first : first + width, level, :place] = run
            self.siblings[first - place * width : first, level, place - 1] = node
        run.append(node)
        self.done[level] += 1
        if level < self.levels and len(run) == CHILDREN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        self.append(node_digest([self.nodes[i] for i in run]), level + 1)

    def root(self) -> str:
        """Complete the runs that are still open; the digest of the last level's only node."""
        for level in range(self.levels):
            if self.runs[level]:
                self._close(level)
        return self.nodes[self.runs[self.levels][0]]


def _grown(leaves: pa.Table) -> tuple[OpenTree, str]:
    """Append a block's leaves in their order."""
    tree = OpenTree(leaves.num_rows, min(BLOCK_LEVELS, levels_above(leaves["tree_size"][0].as_py())))
    for digest in leaves["node"].to_pylist():
        tree.append(digest)
    return tree, tree.root()


def _block_roots(leaves: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("place")
    _, root = _grown(leaves)
    place, size = leaves["place"][0].as_py() // BLOCK, -(-leaves["tree_size"][0].as_py() // BLOCK)
    return pa.table({"tree": leaves["tree"][:1], "place": [place], "tree_size": [size], "node": [root]})


def _extended(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """The block's leaves with their witnesses, continued by those of the block's root."""
    leaves = leaves.sort_by("place")
    tree, _ = _grown(leaves)
    rows, levels = leaves.num_rows, tree.levels
    higher = above["witness"][0].as_py()
    siblings = np.full((rows, levels + len(higher), CHILDREN - 1), -1, np.int32)
    siblings[:, :levels] = tree.siblings
    places = np.zeros(siblings.shape[:2], np.int32)
    at = leaves["place"].to_numpy() % BLOCK
    for level in range(levels):
        places[:, level] = at // CHILDREN**level % CHILDREN
    nodes = tree.nodes
    for level, step in enumerate(higher, levels):
        places[:, level] = step["place"]
        siblings[:, level, : len(step["siblings"])] = np.arange(len(nodes), len(nodes) + len(step["siblings"]))
        nodes = nodes + step["siblings"]
    known = siblings >= 0
    ends = np.concatenate([[0], np.cumsum(known.sum(axis=2).ravel())]).astype(np.int32)
    digests = pa.ListArray.from_arrays(ends, pa.array(nodes, pa.string()).take(pa.array(siblings[known])))
    steps = pa.StructArray.from_arrays([pa.array(places.ravel()), digests], fields=list(_WITNESS.value_type))
    witness = pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * siblings.shape[1], steps)
    out = leaves.drop_columns(["tree_size", "block"])
    return out.append_column("subroot", pa.array(above["subroot"].to_pylist() * rows, pa.string())).append_column("witness", witness)


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Give every node its place in its ``tree`` and the tree's size; no tree has to fit into a task."""
    numbered = number_rows(nodes, ["tree", *order], "place")
    trees = numbered.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("tree_size"))
    return numbered.join(trees, "tree").withColumn("place", F.col("place") - F.col("first")).drop("first")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}"))


def _rounds(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Append blocks, then the blocks' roots, until each tree has one; every round's nodes, and the roots."""
    rounds, roots = [stored(nodes, f"{folder}/0")], None
    while True:
        made = _blocks(rounds[-1]).select("tree", "place", "tree_size", "node", "block").groupBy("tree", "block").applyInArrow(_block_roots, "tree string, place bigint, tree_size bigint, node string")
        made = stored(made, f"{folder}/{len(rounds)}")
        done = made.where("tree_size = 1").select("tree", "node")
        roots = done if roots is None else roots.union(done)
        more = made.where("tree_size > 1")
        if more.isEmpty():
            return rounds, roots
        rounds.append(more)


def _witnessed(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the roots' witnesses down, round by round; ``tops`` has ``tree``, ``subroot`` and ``witness``."""
    tops = tops.select("tree", F.lit(0).cast("bigint").alias("block"), "subroot", "witness")
    above = tops
    for step in reversed(range(len(rounds))):
        kept = [f for f in rounds[step].schema.fields if f.name != "tree_size"]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + f", subroot string, witness {WITNESS}"
        found = _blocks(rounds[step]).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_extended_if_any, schema)
        # Trees that had their root before this round start from it.
        ended = tops.join(rounds[step].select("tree").distinct(), "tree", "left_anti").select(tops.columns)
        above = found.select("tree", F.col("place").alias("block"), "subroot", "witness").union(ended)
    return found


def _extended_if_any(leaves: pa.Table, above: pa.Table) -> pa.Table:
    if leaves.num_rows:
        return _extended(leaves, above)
    schema = [f for f in leaves.schema if f.name not in ("tree_size", "block")]
    return pa.schema([*schema, pa.field("subroot", pa.string()), pa.field("witness", _WITNESS)]).empty_table()


def manifest(rows: DataFrame, leaf: str, tree: str, order: str, folder: str, keep: Sequence[str] = ()) -> tuple[DataFrame, str | None]:
    """Every row's leaf digest, the root of its tree and its witness up to the dataset's root; and that root.

    ``leaf`` names a column of digests, ``tree`` the one whose values form a tree each
    and ``order`` the one that orders its leaves. Only these and the columns in
    ``keep`` are read. A witness has one step for each level, from the leaf up: the
    siblings' digests, and how many of them stand before the node. The root of an
    empty table is None. What the rounds store is written below ``folder``.
    """
    spark = rows.sparkSession
    named = rows.select(
        F.when(F.col(tree).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(tree).cast("string"))).alias("tree"),
        F.col(order).alias("order"),
        F.col(leaf).alias("node"),
        F.struct(F.col(order), *[F.col(c) for c in keep]).alias("row"),
    )
    rounds, roots = _rounds(_placed(named, ["order", "node"]).select("tree", "place", "tree_size", "node", "row"), f"{folder}/leaves")
    top = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    top_rounds, last = _rounds(top, f"{folder}/roots")
    root = last.first()
    if root is None:
        return spark.createDataFrame([], _result_schema(rows, order, keep)), None
    start = spark.range(1).select(F.lit("").alias("tree"), F.lit(root["node"]).alias("subroot"), F.array().cast(WITNESS).alias("witness"))
    tops = stored(_witnessed(top_rounds, start).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "witness"), f"{folder}/tops")
    found = _witnessed(rounds, tops)
    return found.select("row.*", F.col("node").alias("leaf"), "subroot", "witness"), root["node"]


def _result_schema(rows: DataFrame, order: str, keep: Sequence[str]) -> str:
    fields = [rows.schema[c] for c in (order, *keep)]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", leaf string, subroot string, witness {WITNESS}"


def folded(witness: Column, leaf: Column) -> Column:
    """The root digest that a leaf and a witness give."""
    def parent(node: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], F.lit(1), step["place"])
        after = F.slice(step["siblings"], step["place"] + 1, F.size(step["siblings"]) - step["place"])
        return F.sha2(F.concat(F.array_join(before, ""), node, F.array_join(after, "")), 256)

    return F.aggregate(witness, leaf, parent)


def row_digest(*columns: Column) -> Column:
    """SHA-256 of some values, each with its UTF-8 length before it; null is a dash."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the whole ``documents`` table, and a test of every proof against it.

    One document in three is presented with its letters A to Z in lower case. Its
    proof must fail unless that changes nothing; all others must lead to the root.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")

    def digest(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"), F.when(chosen, digest(F.translate("text", UPPER, LOWER))).alias("changed"))
    rows, root = manifest(leaves, "leaf", "lang", "doc_id", new_run_dir(spark, "manifest"), keep=["changed"])
    proof = F.sha2(F.array_join(F.flatten(F.transform("witness", lambda step: step["siblings"])), ""), 256)
    presented = F.coalesce("changed", "leaf")
    checked = rows.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), proof.alias("proof_sha256"), folded(F.col("witness"), presented).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
