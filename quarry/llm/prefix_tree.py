"""The prefix tree of conversations: which of them share their first turns, and what training
saves when shared turns are read once.

Conversations are sorted so that those with a common start are neighbours.  Two neighbours
share a known number of turns, the depth of the edge between them.  Within a block of sorted
conversations, a union-find takes these edges from the deepest to the shallowest, and each
merge is a node of the tree.  Only nodes on the ways to a block's first and last conversation
can go on in its neighbours; with these two ways a block is contracted, and the contracted
blocks are merged in the same manner until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.base import numbered, per_batch, to_arrow, written

#: Conversations in a block, and conversation ids in a piece of text to hash, as powers of two.
BLOCK_BITS, CHUNK_BITS = 15, 12
KEY_BYTES = 16
ROOT = bytes(KEY_BYTES)


class Part(NamedTuple):
    """What is known of a node from some of its conversations."""

    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def plus(self, other: Part) -> Part:
        first = min((x for x in (self.conv_id, other.conv_id) if x is not None), default=None)
        return Part(first, *(a + b for a, b in zip(self[1:], other[1:])))


NOTHING = Part()
PARTS = "parts array<struct<depth:int, conv_id:long, n_convs:long, n_children:long, n_leaves:long, saved_tokens:long>>"
WAY = f"keys binary, sizes array<long>, {PARTS}"
NODE = "key binary, parent_key binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class Way(NamedTuple):
    """The nodes from the root to the end of a conversation: each node's key, the length of its
    last text, and by depth what is known of it."""

    keys: bytes
    sizes: list[int]
    parts: dict[int, Part]

    def key(self, depth: int) -> bytes:
        return self.keys[KEY_BYTES * (depth - 1) : KEY_BYTES * depth] if depth else ROOT


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conv_id with its turns in order, each as a digest of role and text and the
    text's length, so that no text is moved.

    NULL turns come first, and turns of equal number in the order of their digests.  NULL roles
    and texts count as empty.  Rows without a conv_id belong to no conversation and are left
    out.  A conversation's digests must fit in one row."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    framed = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", F.unhex(F.md5(framed)).alias("digest"), F.length(text).cast("long").alias("size"))
    in_order = F.sort_array(F.collect_list(turn))
    digests = F.transform(in_order, lambda t: F.struct(t.digest.alias("digest"), t["size"].alias("size")))
    return turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(digests.alias("turns"))


def ways(conversations: DataFrame) -> DataFrame:
    """Each conversation's way through the tree; a node's key is a digest of all turns up to it."""

    def keys_of(columns: list[list]) -> dict[str, list]:
        keys, ends, sizes = [], [], []
        for turns in columns[1]:
            key, way = ROOT, []
            for turn in turns:
                key = hashlib.md5(key + turn["digest"]).digest()
                way.append(key)
            keys.append(b"".join(way))
            ends.append(key)
            sizes.append([turn["size"] for turn in turns])
        return {"conv_id": columns[0], "keys": keys, "end": ends, "sizes": sizes}

    return per_batch(conversations, ["conv_id", "turns"], keys_of, "conv_id long, keys binary, end binary, sizes array<long>")


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations share, by bisection over the keys of their nodes."""
    low, high = 0, min(len(a), len(b)) // KEY_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        end = KEY_BYTES * middle
        low, high = (middle, high) if a[end - KEY_BYTES : end] == b[end - KEY_BYTES : end] else (low, middle - 1)
    return low


def merge(block: list[Way], whole: bool) -> tuple[list[tuple], list[Way]]:
    """The finished nodes of a block of sorted conversations, and its first and last way with
    the nodes that may go on beyond it; none if the block is the ``whole`` table."""
    last = len(block) - 1
    shared = [0, *(shared_turns(a.keys, b.keys) for a, b in zip(block, block[1:]))]
    parts = [dict(way.parts) for way in block]
    for i in range(last, 0, -1):  # what two neighbours share is kept with the first that has it
        for depth in [depth for depth in parts[i] if depth <= shared[i]]:
            parts[i - 1][depth] = parts[i - 1].get(depth, NOTHING).plus(parts[i].pop(depth))

    leader, end = list(range(last + 1)), list(range(last + 1))
    depth = [len(way.sizes) for way in block]
    state = [own.pop(d, NOTHING) for own, d in zip(parts, depth)]
    done, open_parts = [], ({}, {})

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    def climb(i: int, to: int) -> None:
        """Finish the nodes of a component down to depth ``to``, which stays unfinished."""
        while depth[i] > to:
            at, node = depth[i], state[i]
            if not whole and (i == 0 or end[i] == last):
                open_parts[i != 0][at] = node
                above = NOTHING
            else:
                size = block[i].sizes[at - 1] if at else 0
                leaves, saved = node.n_leaves or 1, node.saved_tokens + (node.n_convs - 1) * size
                parent = block[i].key(at - 1) if at else None
                done.append((block[i].key(at), parent, at, node.conv_id, node.n_convs, node.n_children, leaves, saved))
                above = Part(node.conv_id, node.n_convs, 1, leaves, saved)
            depth[i] = at - 1
            state[i] = above.plus(parts[i].pop(at - 1, NOTHING))

    for edge in sorted(range(1, last + 1), key=shared.__getitem__, reverse=True):
        a, b = find(edge - 1), edge  # a component is led by its first conversation
        climb(a, shared[edge])
        climb(b, shared[edge])
        state[a] = state[a].plus(state[b])
        leader[b], end[a] = a, end[b]
    climb(0, -1)
    sides = [] if whole else [block[0], block[last]] if last else [block[0]]
    return done, [Way(way.keys, way.sizes, open_parts[i]) for i, way in enumerate(sides)]


def merge_blocks(rows: DataFrame, bits: int, whole: bool) -> DataFrame:
    """Finished nodes and remaining ways of each block of 2**``bits`` positions, in one table."""
    fields = rows.sparkSession.createDataFrame([], f"{NODE}, position long, {WAY}").schema
    schema = to_arrow(fields)

    def block(table: pa.Table) -> pa.Table:
        table = table.sort_by("position").to_pylist()
        found = [
            Way(row["keys"], row["sizes"], {part.pop("depth"): Part(**part) for part in row["parts"]}) for row in table
        ]
        nodes, left = merge(found, whole)
        firsts = {node[0]: node[3] for node in nodes}
        out = [dict(zip(schema.names, (*node[:4], firsts.get(node[1]), *node[4:]))) for node in nodes]
        for side, way in enumerate(left):
            parts = [{"depth": depth, **part._asdict()} for depth, part in way.parts.items()]
            position = 2 * (table[0]["position"] >> bits) + side
            out.append({"position": position, "keys": way.keys, "sizes": way.sizes, "parts": parts})
        return pa.Table.from_pylist(out, schema=schema)

    return written(rows.groupBy(F.shiftright("position", bits)).applyInArrow(block, fields), "merged")


def hash_ends(placed: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in ascending order.

    Ids are joined into pieces where they lie; the pieces of a node pass one hash in order, so
    a node with very many ids needs little memory."""
    pieces = placed.groupBy("end", F.shiftright("position", CHUNK_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            out = []
            for end, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if end == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key is not None:
                    out.append(finished(key, digest))
                key, digest = end, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        if key is not None:
            yield pa.RecordBatch.from_pylist([finished(key, digest)], schema=schema)

    def finished(key: bytes, digest) -> dict:
        return {"key": key, "ends_sha256": digest.hexdigest()}

    in_order = pieces.repartition("end").sortWithinPartitions("end", "piece").select("end", "ids")
    return in_order.mapInArrow(run, "key binary, ends_sha256 string")


def prefix_tree(conversations: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """One row per node of the tree over ``conversations``, as ``gather_turns`` gives them.

    A node stands for the conversations that start with the same ``depth`` turns: the smallest
    conv_id names it, ``n_convs`` counts them.  ``saved_tokens`` sums over its subtree the
    length of each node's last text, once for every conversation but one.  ``ends_sha256`` is
    the digest of the ids that end at the node.  Conversations without turns end at the root.
    An empty table has no nodes."""
    placed = numbered(written(ways(conversations), "ways"), "keys", "conv_id")
    placed = written(placed, "placed")
    own = F.struct(F.size("sizes").alias("depth"), "conv_id", *(F.lit(n).cast("long").alias(name) for name, n in zip(Part._fields[1:], (1, 0, 0, 0))))
    left, n = placed.select("position", "keys", "sizes", F.array(own).alias("parts")), placed.count()
    rounds = []
    while n:
        whole = n <= 1 << bits
        merged = merge_blocks(left, bits, whole)
        rounds.append(merged.where("key is not null").select(*(name.split()[0] for name in NODE.split(", "))))
        left = merged.where("key is null").select("position", "keys", "sizes", "parts")
        n = 0 if whole else 2 * ((n - 1 >> bits) + 1)
    ends = hash_ends(placed)
    nodes = rounds[0] if rounds else conversations.sparkSession.createDataFrame([], NODE)
    for later in rounds[1:]:
        # A node whose parent was finished in a later round takes the parent's name from there.
        names = later.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("later_conv_id"))
        open_ended = F.col("parent_conv_id").isNull() & (F.col("depth") > 0)
        found = nodes.where(open_ended).join(names, "parent_key", "left").withColumn("parent_conv_id", F.col("later_conv_id"))
        nodes = nodes.where(~open_ended).union(found.select(later.columns)).union(later)
    return nodes.join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
