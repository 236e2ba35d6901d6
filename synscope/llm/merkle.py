"""A dataset manifest: one digest over all documents, and a proof for each.

The documents of every source form a Merkle tree, and so do the sources'
roots. A tree is stored as blocks: aligned subtrees of a fixed height, whose
roots are the leaves of the next layer of blocks. Inside a block the nodes lie
in van Emde Boas order, so a walk from a leaf to the root stays within few
stretches of memory.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from synscope.llm.frames import pack, stored, unpack
from synscope.llm.order import running_total

FANOUT = 3
# Levels of a block above its leaves; a full block has 729 leaves.
HEIGHT = 6
BLOCK_LEAVES = FANOUT**HEIGHT

BLOCKS = "tree string, block long, nodes binary, root string"
PATH = "array<struct<left: string, right: string>>"


def digest(*texts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts, concatenated."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in UTF-8 bytes before it, or ``-`` where it is null."""
    text = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


# ------------------------------------------------------------------ layout

def node_count(levels: int) -> int:
    return (FANOUT**levels - 1) // (FANOUT - 1)


def addresses(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of one depth lie in a tree of ``levels`` levels.

    The tree is cut at half its height: first comes the upper half, then one
    lower tree after the other, each of them cut again in the same way.
    """
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth, index)
    tree, inside = np.divmod(index, FANOUT ** (depth - upper))
    return node_count(upper) + tree * node_count(levels - upper) + addresses(levels - upper, depth - upper, inside)


def build_block(leaves: list[bytes], full: bool) -> np.ndarray:
    """All nodes over ``leaves`` in their order of storage; the root comes first.

    A block that is the whole tree ends where one node remains; one that is
    part of a larger tree always has the full height. Absent nodes are empty.
    """
    levels = 1 + (HEIGHT if full else next(h for h in range(HEIGHT + 1) if FANOUT**h >= len(leaves)))
    nodes = np.zeros(node_count(levels), "S64")
    for depth in reversed(range(levels)):
        nodes[addresses(levels, depth, np.arange(len(leaves)))] = leaves
        leaves = [sha256(b"".join(leaves[at : at + FANOUT])).hexdigest().encode() for at in range(0, len(leaves), FANOUT)]
    return nodes


def siblings(nodes: np.ndarray, leaves: np.ndarray) -> list[list[np.ndarray]]:
    """For each level from the leaves up, what stands left and right of each leaf's ancestor in its run."""
    levels = next(n for n in range(1, HEIGHT + 2) if node_count(n) == len(nodes))
    found = []
    for depth in range(levels - 1, 0, -1):
        place = leaves % FANOUT
        left = right = np.zeros(len(leaves), "S1")
        for k in range(FANOUT):
            node = nodes[addresses(levels, depth, leaves - place + k)]
            left, right = np.char.add(left, np.where(k < place, node, b"")), np.char.add(right, np.where(k > place, node, b""))
        found.append([left, right])
        leaves = leaves // FANOUT
    return found


# ------------------------------------------------------------------- trees

def numbered(leaves: DataFrame) -> DataFrame:
    """Add ``at``, the place of each row of ``(tree, key, leaf, ...)`` in its tree by ``key``, then ``leaf``.

    Rows are first dealt out in ranges, so a tree with most of the rows is
    spread over many tasks.
    """
    ranges = stored(leaves.repartitionByRange("tree", "key", "leaf").withColumn("range", F.spark_partition_id()), "manifest_ranges")
    order = [F.col("key").asc_nulls_first(), F.col("leaf")]
    return stored(running_total(ranges, "tree", F.col("range"), order, F.lit(1), "at").drop("range"), "manifest_leaves")


def in_blocks(rows: DataFrame) -> GroupedData:
    """Group by ``tree`` and ``block``, as one value: rows that a join has dealt out by tree are dealt out anew."""
    return rows.groupBy(F.struct("tree", "block").alias("part"))


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The layers of blocks over rows ``(tree, at, leaf)``, lowest first.

    Every layer more lets a tree have 729 times as many leaves.
    """

    def build(table: pa.Table) -> pa.Table:
        rows = table.sort_by("at")
        nodes = build_block([leaf.encode() for leaf in rows["leaf"].to_pylist()], rows["total"][0].as_py() > BLOCK_LEAVES)
        block = rows.slice(0, 1).select(["tree", "block"]).append_column("nodes", pa.array([nodes.tobytes()]))
        return block.append_column("root", pa.array([nodes[0].decode()]))

    layers, rows = [], leaves.select("tree", "at", "leaf")
    while True:
        totals = rows.groupBy("tree").agg(F.count(F.lit(1)).alias("total"))
        keyed = in_blocks(rows.join(totals, "tree").withColumn("block", F.floor(F.col("at") / BLOCK_LEAVES)))
        blocks = stored(keyed.applyInArrow(build, BLOCKS), "manifest_blocks")
        layers.append(blocks)
        if blocks.where("block > 0").isEmpty():
            return layers
        rows = blocks.select("tree", F.col("block").alias("at"), F.col("root").alias("leaf"))


def with_paths(rows: DataFrame, blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Add ``path`` to ``rows``, which hold ``tree`` and ``at``: the siblings from there up to the root of all.

    ``above`` has the ``path`` of each block's root, by ``tree`` and ``block``.
    Each block meets its own leaves only.
    """
    names = rows.columns

    def walk(leaves: pa.Table, block: pa.Table) -> pa.Table:
        sides = siblings(np.frombuffer(block["nodes"][0].as_py(), "S64"), leaves["at"].to_numpy() % BLOCK_LEAVES)
        sides += [[np.full(len(leaves), step[side].encode()) for side in ("left", "right")] for step in block["path"][0].as_py()]
        flat = np.array([*zip(*sides)] or [[], []]).reshape(2, -1, len(leaves)).swapaxes(1, 2).reshape(2, -1)
        steps = pa.StructArray.from_arrays([pa.array(side.tolist(), pa.binary()).cast(pa.string()) for side in flat], ["left", "right"])
        starts = pa.array(np.arange(len(leaves) + 1) * len(sides), pa.int32())
        return leaves.select(names).append_column("path", pa.ListArray.from_arrays(starts, steps))

    keyed = in_blocks(rows.withColumn("block", F.floor(F.col("at") / BLOCK_LEAVES)))
    ready = in_blocks(blocks.join(above, ["tree", "block"]).select("tree", "block", "nodes", "path"))
    return keyed.cogroup(ready).applyInArrow(walk, T.StructType([*rows.schema, above.schema["path"]]))


def climb(layers: list[DataFrame], top: DataFrame) -> DataFrame:
    """The ``path`` of every lowest block's root by ``tree`` and ``block``, given those of the trees' roots."""
    above = top
    for lower, blocks in zip(layers[-2::-1], layers[:0:-1]):
        roots = lower.select("tree", F.col("block").alias("at"))
        above = with_paths(roots, blocks, above).withColumnRenamed("at", "block")
    return above


def prove_documents(docs: DataFrame, source: Column, key: Column, leaf: Column) -> DataFrame:
    """Seal all rows under one root and add each row's proof.

    Adds ``leaf``, ``subroot`` (the root of its source), ``root`` (of all) and
    ``path``: per level from the leaf to the root, the digests left and right of
    its own. Columns of these names are replaced. The other columns travel
    along, so leave out long ones. Rows of a source are ordered by ``key``, null
    first, and rows with the same key by their leaves. A null source is one of
    its own and comes first. An empty table gives no rows.
    """
    # Null stays apart from the empty name, and both sort first.
    tree = F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    leaves = numbered(stored(pack(docs, tree=tree, key=key, leaf=leaf), "manifest_rows"))
    layers = grow(leaves)
    subroots = layers[-1].select("tree", F.col("root").alias("subroot"))
    sources = numbered(subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("key"), F.col("subroot").alias("leaf")))
    upper = grow(sources)
    root = next((r["root"] for r in upper[-1].select("root").collect()), None)
    top = upper[-1].select("tree", "block", F.array().cast(PATH).alias("path"))
    tops = with_paths(sources.select("tree", "at", "key"), upper[0], climb(upper, top))
    above = climb(layers, tops.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("block"), "path"))
    proved = with_paths(leaves.join(subroots, "tree").select("tree", "at", "leaf", "subroot", "row"), layers[0], above)
    return unpack(proved, leaf=F.col("leaf"), subroot=F.col("subroot"), root=F.lit(root), path=F.col("path"))


def proof_text(path: Column) -> Column:
    """All siblings of a path, from the leaf's level to the root's, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda own, step: digest(step["left"], own, step["right"]))
