"""A hash tree over the documents of a dataset, and a proof for each document.

Documents are leaves, in order of their ids within their group (by default their language). Runs of
eight nodes become their common hash until one node is left for the group; the groups' nodes, in
order, are the leaves of one more tree, whose top is the root of the dataset. A proof names the
siblings on a leaf's way to the root.

Proofs are made for whole partitions of neighbouring leaves (an octopus multiproof): a partition
works out which nodes its leaves need and don't give by themselves, fetches these once, derives the
nodes in between, and expands the proof of each leaf from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.operators.ranking import global_row_number

FANOUT = 8
PART = FANOUT**4  # neighbouring leaves of a group that are proved together
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

Nodes = dict[tuple[int, int], str]


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of the values as text, each with its length in bytes before it; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def place_leaves(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree``, ``id``, ``leaf`` and others) with their place ``at`` from 0 in their tree, the
    number of leaves (``size``) and the ``part`` of the tree that they are proved with."""
    numbered = global_row_number(rows, [F.col("tree"), F.col("id"), F.col("leaf")], "number")
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    at = F.col("number") - F.col("first")
    return numbered.join(trees, "tree").select(
        *rows.columns, "size", at.alias("at"), F.floor(at / PART).alias("part")
    ).checkpoint()


def level_sizes(size: int) -> list[int]:
    """The number of nodes on each level of a tree, leaves first."""
    sizes = [size]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FANOUT))
    return sizes


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _run(parent: int, size: int) -> range:
    """The children of a node, on a level of ``size`` nodes."""
    return range(parent * FANOUT, min((parent + 1) * FANOUT, size))


def _derive(nodes: Nodes, held: np.ndarray, sizes: Sequence[int], level: int = 0) -> None:
    """Add all nodes above the places ``held`` on ``level``; their siblings must be known."""
    for k, size in enumerate(sizes[:-1]):
        held = np.unique(held // FANOUT)
        for parent in held.tolist():
            nodes[level + k + 1, parent] = _hash("".join(nodes[level + k, i] for i in _run(parent, size)))


def build_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over placed leaves: ``tree``, ``level`` (0: leaves), ``at`` and ``node``."""

    def climb(base: int):
        def run(table: pa.Table) -> pa.Table:
            tree, at = table.column("tree")[0].as_py(), table.column("at").to_numpy()
            sizes = level_sizes(table.column("size")[0].as_py())[base : base + 5]
            nodes = dict(zip(((base, i) for i in at.tolist()), table.column("node").to_pylist(), strict=True))
            _derive(nodes, at, sizes, base)
            above = [(level, i, node) for (level, i), node in nodes.items() if level > base]
            levels, places, hashes = zip(*above, strict=True) if above else ((), (), ())
            return pa.table({
                "tree": pa.array([tree] * len(above), pa.string()), "size": pa.array([table.column("size")[0]] * len(above), pa.int64()),
                "level": pa.array(levels, pa.int32()), "at": pa.array(places, pa.int64()), "node": pa.array(hashes, pa.string()),
            })

        return run

    level = leaves.select("tree", "size", F.lit(0).alias("level"), "at", F.col("leaf").alias("node"))
    found, base = level, 0
    widest = leaves.agg(F.max("size")).first()[0] or 0
    while base + 1 < len(level_sizes(widest)):
        blocks = level.groupBy("tree", F.floor(F.col("at") / PART).alias("block"))
        above = blocks.applyInArrow(climb(base), "tree string, size long, level int, at long, node string").checkpoint()
        base += 4
        found, level = found.union(above), above.where(F.col("level") == base)
    return found.select("tree", "level", "at", "node")


def missing_nodes(held: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the places of the nodes that the leaves ``held`` need for their proofs and that don't
    follow from the leaves."""
    for level, n in enumerate(level_sizes(size)[:-1]):
        parents = np.unique(held // FANOUT)
        run = (parents[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        yield level, np.setdiff1d(run[run < n], held)
        held = parents


def _wanted(table: pa.Table) -> pa.Table:
    wanted = list(missing_nodes(np.unique(table.column("at").to_numpy()), table.column("size")[0].as_py()))
    at = np.concatenate([np.zeros(0, np.int64), *(places for _, places in wanted)])
    level = np.repeat([k for k, _ in wanted] or [0], [len(p) for _, p in wanted] or [0]).astype(np.int32)
    same = lambda c: pa.array([table.column(c)[0]] * len(at), table.schema.field(c).type)
    return pa.table({"tree": same("tree"), "part": same("part"), "level": level, "at": at})


def _branches(leaves: pa.Table, fetched: pa.Table) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of the tree, and for each leaf the siblings before and after it on each level."""
    at, sizes = leaves.column("at").to_numpy(), level_sizes(leaves.column("size")[0].as_py())
    nodes: Nodes = {(x["level"], x["at"]): x["node"] for x in fetched.column("lacks")[0].as_py() or ()}
    nodes |= zip(((0, i) for i in at.tolist()), leaves.column("leaf").to_pylist(), strict=True)
    _derive(nodes, at, sizes)
    beside: dict[tuple[int, int], tuple[str, str]] = {}

    def branch(place: int) -> list[tuple[str, str]]:
        found = []
        for level, size in enumerate(sizes[:-1]):
            if (level, place) not in beside:
                run = _run(place // FANOUT, size)
                before, after = range(run.start, place), range(place + 1, run.stop)
                beside[level, place] = tuple("".join(nodes[level, i] for i in part) for part in (before, after))
            found.append(beside[level, place])
            place //= FANOUT
        return found

    return nodes[len(sizes) - 1, 0], [branch(i) for i in at.tolist()]


def _fetch(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """A row per part of the leaves (``of`` its tree, its ``own`` number): the nodes that it ``lacks``."""
    wanted = leaves.select("tree", "part", "at", "size").groupBy("tree", "part").applyInArrow(
        _wanted, "tree string, part long, level int, at long"
    )
    lacks = wanted.join(nodes, ["tree", "level", "at"]).groupBy("tree", "part").agg(
        F.collect_list(F.struct("level", "at", "node")).alias("lacks")
    )
    return leaves.select("tree", "part").distinct().join(lacks, ["tree", "part"], "left").toDF("of", "own", "lacks")


def _root_branches(nodes: DataFrame) -> DataFrame:
    """Per ``tree``: the ``root`` of the dataset and the siblings (``before``, ``after``) on the way to it."""

    def run(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        root, branches = _branches(leaves, fetched)
        return pa.table({
            "tree": leaves.column("id"), "root": pa.array([root] * leaves.num_rows, pa.string()),
            "before": pa.array([[b for b, _ in x] for x in branches], pa.list_(pa.string())),
            "after": pa.array([[a for _, a in x] for x in branches], pa.list_(pa.string())),
        })

    tops = nodes.groupBy("tree").agg(F.max_by("node", "level").alias("leaf"))
    trees = place_leaves(tops.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "leaf"))
    return trees.groupBy("tree", "part").cogroup(_fetch(trees, build_nodes(trees)).groupBy("of", "own")).applyInArrow(
        run, "tree string, root string, before array<string>, after array<string>"
    )


def prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """A proof for each of the placed ``leaves``, which may be some or all of those that ``nodes`` were
    built from: ``id``, ``leaf``, ``subroot`` of its tree, ``root``, ``proof_sha256`` (of all siblings on the
    way to the root), ``folded_root`` (the root that follows from ``changed``, or else ``leaf``, and these
    siblings) and whether it is the root (``verified``)."""

    def run(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        subroot, branches = _branches(leaves, fetched)
        root, before, after = (fetched.column(c)[0].as_py() for c in ("root", "before", "after"))
        above = list(zip(before, after, strict=True))
        leaf, changed = (leaves.column(c).to_pylist() for c in ("leaf", "changed"))
        proofs, folded = [], []
        for node, other, branch in zip(leaf, changed, branches, strict=True):
            proofs.append(_hash("".join(b + a for b, a in branch + above)))
            node = other or node
            for b, a in branch + above:
                node = _hash(b + node + a)
            folded.append(node)
        n = len(leaf)
        return pa.table({
            "id": leaves.column("id"), "leaf": leaves.column("leaf"), "subroot": [subroot] * n, "root": [root] * n,
            "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded],
        })

    parts = _fetch(leaves, nodes).join(_root_branches(nodes).withColumnRenamed("tree", "of"), "of")
    schema = f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return leaves.groupBy("tree", "part").cogroup(parts.groupBy("of", "own")).applyInArrow(run, schema)


def document_leaves(docs: DataFrame, group: str = "lang") -> DataFrame:
    """The placed leaves of documents. The text of every third document or so, by the CRC-32 of its id, is
    tampered with for a test of the proofs: its leaf with lower-case letters A to Z is ``changed``."""
    tampered = F.translate("text", ascii_uppercase, ascii_lowercase)
    chosen = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 0
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"), F.col("doc_id").alias("id"),
        leaf_hash([F.col(c) for c in FIELDS]).alias("leaf"),
        F.when(chosen, leaf_hash([tampered if c == "text" else F.col(c) for c in FIELDS])).alias("changed"),
    )
    return place_leaves(rows)


def proof_report(docs: DataFrame) -> DataFrame:
    """One row per document: its leaf, the roots above it, a digest of its proof, and whether the proof
    still holds after the text was tampered with.

    Groups are ordered by language, null first. Rows that repeat an id are ordered by their leaves;
    those alike in everything are leaves of their own. Null and empty values have different hashes.
    """
    leaves = document_leaves(docs)
    return prove(leaves, build_nodes(leaves)).withColumnRenamed("id", "doc_id")
