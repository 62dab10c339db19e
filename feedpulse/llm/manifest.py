"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows of a group (such as a source) are the leaves of one tree, the groups' roots those
of a last tree; every node is the hash of up to ``FANOUT`` children. Builders take
aligned blocks of leaves and append the nodes to a log in the order of their completion,
a child always before its parent. Where a node stands in its log follows from the sizes
of the subtrees before it, so that the siblings a proof needs are addressed directly.
The roots of blocks are the leaves of the next tier of blocks, up to the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import materialized

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
PATH = "array<struct<left: binary, right: binary>>"


def completion_log(leaves: list[bytes], whole_tree: bool) -> list[bytes]:
    """The nodes over ``leaves`` (hex digests), each where the last of its children is
    complete. A whole tree ends at its root, a part of one after ``BLOCK_LEVELS``."""
    height = tree_height(len(leaves)) if whole_tree else BLOCK_LEVELS
    log, waiting = [], [[] for _ in range(height + 1)]

    def close(level: int) -> None:
        node = sha256(b"".join(waiting[level])).hexdigest().encode()
        waiting[level].clear()
        append(level + 1, node)

    def append(level: int, node: bytes) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == FANOUT:
            close(level)

    for leaf in leaves:
        append(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def tree_height(leaves: int) -> int:
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FANOUT), height + 1
    return height


def log_positions(leaves: int, height: int, level: int, nodes: np.ndarray) -> np.ndarray:
    """Where the log of a block holds the given nodes of a level: after all nodes below
    them and before, and after the higher nodes that end before they begin."""
    below = sum(np.minimum(-(-leaves // FANOUT**k), (nodes + 1) * FANOUT ** (level - k)) for k in range(level))
    return below + nodes + sum(nodes // FANOUT ** (k - level) for k in range(level + 1, height + 1))


def sibling_paths(log: list[bytes], leaves: int) -> list[list[tuple[bytes, bytes]]]:
    """For each leaf of a block, level by level, its siblings to the left and right."""
    height = next(h for h in range(BLOCK_LEVELS + 1)
                  if sum(-(-leaves // FANOUT**k) for k in range(h + 1)) == len(log))
    paths = [[] for _ in range(leaves)]
    for level in range(height):
        nodes = np.arange(-(-leaves // FANOUT**level))
        found = [log[p] for p in log_positions(leaves, height, level, nodes).tolist()]
        sides = []
        for node in nodes.tolist():
            first = node - node % FANOUT
            sides.append((b"".join(found[first:node]), b"".join(found[node + 1 : first + FANOUT])))
        for leaf, path in enumerate(paths):
            path.append(sides[leaf // FANOUT**level])
    return paths


def numbered_leaves(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree``, ``key``, ``digest`` and others) with a gapless ``number`` from 0
    per tree in the order of key and digest, and ``total``, the number of its leaves."""

    def work(batches):
        last, seen = None, 0  # the tree that the next batch may go on with
        for batch in batches:
            trees = batch.column(batch.schema.get_field_index("tree")).dictionary_encode()
            codes = trees.indices.to_numpy()
            within = np.zeros(len(codes), np.int64)
            for code, tree in enumerate(trees.dictionary.to_pylist()):
                here = np.flatnonzero(codes == code)
                start = seen if tree == last else 0
                within[here] = np.arange(len(here)) + start
                last, seen = tree, start + len(here)
            part = pa.array([TaskContext.get().partitionId()] * len(codes), pa.int32())
            yield batch.append_column("part", part).append_column("within", pa.array(within))

    order = ["tree", "key", "digest"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialized(ranged.mapInArrow(work, f"{schema}, part int, within long"), "manifest-leaves")
    of_tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").count().select(
        "tree", "part", F.sum("count").over(of_tree).alias("total"),
        (F.sum("count").over(of_tree.orderBy("part")) - F.col("count")).alias("before"))
    return (placed.join(parts, ["tree", "part"]).withColumn("number", F.col("before") + F.col("within"))
            .drop("part", "within", "before"))


def _block(number: str = "number") -> Column:
    return F.floor(F.col(number) / BLOCK).alias("block")


def _logs(leaves: DataFrame) -> DataFrame:
    """The log of every block of ``leaves`` (``tree``, ``number``, ``total``, ``digest``)."""

    def work(block: pa.Table) -> pa.Table:
        block = block.sort_by("number")
        total = block.column("total")[0].as_py()
        log = completion_log(block.column("digest").to_pylist(), total <= BLOCK)
        return pa.table([block.column("tree")[:1], block.column("block")[:1], pa.array([total]),
                         pa.array([log], pa.list_(pa.binary()))], ["tree", "block", "total", "log"])

    rows = leaves.select("tree", _block(), "number", "total", "digest")
    return rows.groupBy("tree", "block").applyInArrow(
        work, "tree string, block long, total long, log array<binary>")


@dataclass
class Forest:
    """Trees over ``leaves``; ``tiers`` holds the logs of their blocks, the lowest first."""

    leaves: DataFrame
    tiers: list[DataFrame]

    @classmethod
    def grown(cls, rows: DataFrame) -> Forest:
        leaves = numbered_leaves(rows)
        most = leaves.agg(F.max("total")).first()[0] or 0
        tier, tiers = leaves, []
        while True:
            tiers.append(materialized(_logs(tier), "manifest-log"))
            if most <= BLOCK:
                return cls(leaves, tiers)
            most = -(-most // BLOCK)
            tier = tiers[-1].where(F.col("total") > BLOCK).select(
                "tree", F.col("block").alias("number"), F.ceil(F.col("total") / BLOCK).alias("total"),
                F.element_at("log", -1).alias("digest"))

    def roots(self) -> DataFrame:
        """``tree`` and ``root`` of every tree."""
        tops = [t.where(F.col("total") <= BLOCK).select("tree", F.element_at("log", -1).alias("root"))
                for t in self.tiers]
        out = tops[0]
        for top in tops[1:]:
            out = out.unionByName(top)
        return out

    def logs_with_paths(self, above: DataFrame) -> DataFrame:
        """The lowest tier's blocks with the siblings above each block's root, up to the
        roots of the trees and on by the paths that ``above`` has for those (``tree``, ``path``)."""
        paths = None
        for tier in reversed(self.tiers):
            tops = tier.where(F.col("total") <= BLOCK).join(above, "tree")
            if paths is not None:
                tops = tops.unionByName(tier.where(F.col("total") > BLOCK).join(paths, ["tree", "block"]))
            paths = _leaf_paths(tops).select("tree", F.col("number").alias("block"), "path")
        return tops


def _leaf_paths(logs: DataFrame) -> DataFrame:
    """Every leaf's whole path, from logs with the paths of their roots."""

    def work(batches):
        for batch in batches:
            for tree, block, total, log, path in zip(*(c.to_pylist() for c in batch.columns)):
                count = min(BLOCK, total - block * BLOCK)
                paths = [[{"left": a, "right": b} for a, b in own] + path for own in sibling_paths(log, count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * count, pa.string()), pa.array(np.arange(count) + block * BLOCK),
                     pa.array(paths, pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())])))],
                    ["tree", "number", "path"])

    return logs.select("tree", "block", "total", "log", "path").mapInArrow(
        work, f"tree string, number long, path {PATH}")


def row_digest(columns: list[str]) -> Column:
    """SHA-256 (hex) of a row: each value as its UTF-8 length, ``:`` and text, or ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass
class Manifest:
    """The trees of a dataset's groups and the tree over their roots."""

    groups: Forest
    top: Forest
    id_col: str
    group_col: str
    columns: list[str]

    def root(self) -> str | None:
        """The hash of the whole dataset, null if it has no rows."""
        row = self.top.roots().first()
        return row and row.root.decode()


def _leaf_rows(docs: DataFrame, id_col: str, group_col: str, columns: list[str]) -> DataFrame:
    """One slim row per row; ``copy`` tells rows of equal ids apart."""
    slim = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("key"), row_digest(columns).cast("binary").alias("digest"))
    copies = Window.partitionBy("key").orderBy("tree", "digest")
    return materialized(slim, "manifest-rows").withColumn("copy", F.row_number().over(copies))


def build_manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source") -> Manifest:
    """The manifest of the named columns of ``docs``.

    Leaves are ordered by id within a group, and groups by name, a null group first. Null
    ids come first too, rows of equal ids in the order of their digests. Other columns
    are not read. An empty table has no root.
    """
    groups = Forest.grown(_leaf_rows(docs, id_col, group_col, columns))
    roots = groups.roots().select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"))
    return Manifest(groups, Forest.grown(roots), id_col, group_col, columns)


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Checks rows, changed perhaps, against the proofs of the rows with their ids.

    Returns per row of the manifest that ``docs`` still has its id, ``leaf``, ``subroot``
    (of its group) and ``root`` as the manifest has them, ``proof_sha256`` (the hash of all
    siblings on the way to the root), ``folded_root``, which the given row and those
    siblings lead to, and ``verified``: whether this is the root.
    """
    top = manifest.top
    no_path = top.roots().select("tree", F.expr(f"cast(array() as {PATH})").alias("path"))
    above = _leaf_paths(top.logs_with_paths(no_path)).select("number", "path").join(
        top.leaves.select("number", F.col("key").alias("tree"), F.col("digest").alias("subroot")), "number")
    logs = manifest.groups.logs_with_paths(above.select("tree", "path")).join(above.select("tree", "subroot"), "tree")

    given = _leaf_rows(docs, manifest.id_col, manifest.group_col, manifest.columns)
    given = given.select(F.col("key").alias("given_key"), F.col("copy").alias("given_copy"), F.col("digest").alias("given"))
    leaves = manifest.groups.leaves.join(
        given, F.col("key").eqNullSafe(F.col("given_key")) & (F.col("copy") == F.col("given_copy")))
    root = (manifest.root() or "").encode()

    def work(rows: pa.Table, block: pa.Table) -> pa.Table:
        log, path, subroot, total = (block.column(c)[0].as_py() for c in ("log", "path", "subroot", "total"))
        first = block.column("block")[0].as_py() * BLOCK
        own = sibling_paths(log, min(BLOCK, total - first))
        path = [(p["left"], p["right"]) for p in path]
        rest, folds, proofs, folded = b"".join(a + b for a, b in path), {}, [], []
        for number, node in zip(rows.column("number").to_pylist(), rows.column("given").to_pylist()):
            proof = sha256()
            for left, right in own[number - first]:
                proof.update(left + right)
                node = sha256(left + node + right).hexdigest().encode()
            if node not in folds:
                end = node
                for left, right in path:
                    end = sha256(left + end + right).hexdigest().encode()
                folds[node] = end
            proof.update(rest)
            proofs.append(proof.hexdigest())
            folded.append(folds[node])
        return pa.table([rows.column("key"), rows.column("digest").cast(pa.string()),
                         pa.array([subroot.decode()] * len(rows), pa.string()),
                         pa.array([root.decode()] * len(rows), pa.string()), pa.array(proofs, pa.string()),
                         pa.array([f.decode() for f in folded], pa.string()),
                         pa.array([f == root for f in folded], pa.bool_())],
                        ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    key = leaves.schema["key"].dataType.simpleString()
    rows = leaves.select("tree", _block(), "number", "key", "digest", "given")
    out = rows.groupBy("tree", "block").cogroup(logs.groupBy("tree", "block")).applyInArrow(
        work, f"key {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
              "verified boolean")
    return out.withColumnRenamed("key", manifest.id_col)
