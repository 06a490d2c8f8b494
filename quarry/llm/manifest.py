"""A Merkle manifest of a corpus: one root that fixes every document, and for each document
the digests with which a received copy is checked against that root.

Every language has a binary tree over its documents in the order of their ids, and the roots
of these trees are the leaves of the tree above them.  Trees are stored in blocks of up to
``2**height`` leaves.  Within a block, nodes lie in van Emde Boas order: the subtree of the
upper half of its levels first, then those of the lower half one by one, each laid out alike,
so the nodes on a way to the root lie close together at every scale.  The roots of the blocks
are the leaves of the next layer of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.base import numbered, written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEIGHT = 10
#: Stands for the node below in what is hashed into the node above.
HOLE = b"*"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document: of each field its length in bytes, a colon and its value, or ``-``
    for NULL.  ``changed`` replaces fields by other columns."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(framed(changed.get(name, F.col(name))) for name in FIELDS)), 256)


def digest(data: bytes) -> bytes:
    return hashlib.sha256(data).hexdigest().encode()


@lru_cache
def addresses(levels: int) -> np.ndarray:
    """Where the nodes of a complete binary tree are stored, for its nodes level by level."""
    if levels == 1:
        return np.zeros(1, dtype=np.int64)
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    starts = len(upper) + len(lower) * np.arange(len(upper) + 1)[:, None]
    depths = range(levels - levels // 2)
    return np.concatenate([upper, *((starts + lower[2**d - 1 : 2 ** (d + 1) - 1]).ravel() for d in depths)])


def levels_above(leaves: int, height: int) -> int:
    """Levels that a block adds above its leaves, in a tree with so many of them in this layer."""
    return min(height, (leaves - 1).bit_length())


def grow(leaves: list[bytes], levels: int) -> np.ndarray:
    """A block's nodes, the root first.  Two neighbours have a common parent; the last may be alone."""
    at = addresses(levels + 1)
    nodes, row = np.zeros(len(at), dtype="S64"), leaves
    for depth in range(levels, -1, -1):
        nodes[at[2**depth - 1 :][: len(row)]] = row
        row = [digest(b"".join(row[i : i + 2])) for i in range(0, len(row), 2)]
    return nodes


def steps_up(nodes: np.ndarray, levels: int, leaf: int) -> list[bytes]:
    """What is hashed at each step from a leaf to the root of its block, with a hole for the node below."""
    at, steps = addresses(levels + 1), []
    for depth in range(levels, 0, -1):
        sibling = nodes[at[2**depth - 1 + (leaf ^ 1)]]
        steps.append(sibling + HOLE if leaf & 1 else HOLE + sibling)
        leaf >>= 1
    return steps


def grow_layers(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Layers of blocks from ``leaves`` (tree, n_leaves, position, digest) up to one root per tree."""

    def block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        tree, n_leaves, position = (rows[name][0].as_py() for name in ("tree", "n_leaves", "position"))
        nodes = grow([x.encode() for x in rows["digest"].to_pylist()], levels_above(n_leaves, height))
        return pa.table(
            {"tree": [tree], "n_leaves": [n_leaves], "block": [position >> height], "nodes": [nodes.tobytes()], "root": [nodes[0].decode()]}
        )

    layers, largest = [], leaves.agg(F.max("n_leaves")).first()[0] or 0
    while True:
        groups = leaves.groupBy("tree", F.shiftright("position", height))
        layers.append(written(groups.applyInArrow(block, "tree long, n_leaves long, block long, nodes binary, root string"), "blocks"))
        if largest <= 1 << height:
            return layers
        largest = (largest - 1 >> height) + 1
        above = (F.shiftright(F.col("n_leaves") - 1, height) + 1).alias("n_leaves")
        leaves = layers[-1].select("tree", above, F.col("block").alias("position"), F.col("root").alias("digest"))


def along_paths(
    rows: DataFrame, blocks: DataFrame, fn: Callable[[pa.Table, list[list[bytes]], dict], pa.Table], schema: str, height: int
) -> DataFrame:
    """``fn`` over the rows of each block, each row's steps up to the root of all, and the block.

    ``rows`` have tree and position; ``blocks`` have above, the steps from their root on.
    """

    def visit(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        nodes, levels = np.frombuffer(block["nodes"], dtype="S64"), levels_above(block["n_leaves"], height)
        block["above"] = [step.encode() for step in block["above"]]
        places = (position & (1 << height) - 1 for position in rows["position"].to_pylist())
        return fn(rows, [steps_up(nodes, levels, place) + block["above"] for place in places], block)

    groups = rows.groupBy("tree", F.shiftright("position", height))
    return groups.cogroup(blocks.groupBy("tree", "block")).applyInArrow(visit, schema)


def downwards(layers: list[DataFrame]) -> list[tuple[DataFrame, DataFrame]]:
    """Each layer but the lowest, from the top, with the blocks below and their places in it."""
    below = (
        blocks.select("tree", F.col("block").alias("position"), F.col("tree").alias("child"), F.col("block").alias("child_block"))
        for blocks in layers[-2::-1]
    )
    return list(zip(layers[:0:-1], below))


def steps_for_leaves(rows: pa.Table, steps: list[list[bytes]], block: dict) -> pa.Table:
    above = pa.array([[step.decode() for step in path] for path in steps], pa.list_(pa.string()))
    return pa.table({"tree": rows["child"], "block": rows["child_block"], "above": above})


def check_leaves(rows: pa.Table, steps: list[list[bytes]], block: dict) -> pa.Table:
    """The digest of each leaf's proof and the root to which its received copy leads."""

    def fold(node: bytes, path: list[bytes]) -> str:
        for step in path:
            node = digest(step.replace(HOLE, node))
        return node.decode()

    to_subroot = (block["n_leaves"] - 1).bit_length() - len(steps[0]) + len(block["above"])
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "leaf": rows["leaf"],
            "subroot": [fold(block["root"].encode(), block["above"][:to_subroot])] * len(rows),
            "proof_sha256": [digest(b"".join(path).replace(HOLE, b"")).decode() for path in steps],
            "folded_root": [fold(node.encode(), path) for node, path in zip(rows["received"].to_pylist(), steps)],
        }
    )


def audit(docs: DataFrame, received: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """Every document with its leaf, its language's root, the root of all, a digest of its
    proof, and whether the received copy leads to the root.

    ``received`` is the leaf digest of the copy to check, by default of the document itself.
    The proof holds the siblings from the leaf up to the root; ``proof_sha256`` is the digest
    of them all.  Documents with equal ids follow in the order of their leaves; those without a
    language have a tree of their own.  An empty table has no root and no rows.
    """
    leaf = leaf_digest()
    received = leaf if received is None else received
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", leaf.alias("leaf"), received.alias("received"))
    placed = numbered(written(found, "leaves"), "lang", "doc_id", "leaf")
    # A tree is named by the place of its first leaf among all, which keeps the order of languages.
    trees = placed.groupBy(F.col("lang").alias("tree_lang")).agg(F.min("position").alias("tree"), F.count("*").alias("n_leaves"))
    leaves = placed.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang"))).withColumn("position", F.col("position") - F.col("tree"))

    by_lang = grow_layers(leaves.select("tree", "n_leaves", "position", F.col("leaf").alias("digest")), height)
    tops = by_lang[-1].select(F.col("tree").alias("child"), F.col("block").alias("child_block"), F.col("root").alias("digest"))
    tops = written(numbered(tops, "child"), "tops")
    tops = tops.select("*", F.lit(0).cast("long").alias("tree"), F.lit(tops.count()).alias("n_leaves"))
    over_langs = grow_layers(tops, height)

    above = over_langs[-1].select("tree", "block", F.array().cast("array<string>").alias("above"))
    for blocks, children in [*downwards(over_langs), (over_langs[0], tops), *downwards(by_lang)]:
        known = blocks.join(above, ["tree", "block"])
        above = written(along_paths(children, known, steps_for_leaves, "tree long, block long, above array<string>", height), "steps")
    checked = along_paths(
        leaves.select("tree", "position", "doc_id", "leaf", "received"),
        by_lang[0].join(above, ["tree", "block"]),
        check_leaves,
        "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string",
        height,
    )
    root = (over_langs[-1].first() or {"root": None})["root"]
    return checked.select(
        "doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
