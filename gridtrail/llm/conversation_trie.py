"""The prefix trie of conversations: which turns they share from the start, and what sharing saves.

A node is a distinct sequence of first turns, and its members are the conversations that begin with
it.  Conversations are first grouped by whole blocks of turns.  Where all that enter a block leave it
alike, the nodes inside have the same members, so one conversation stands for all of them; single
turns are compared only inside blocks where conversations part.

Each node belongs to its smallest member.  A conversation's own nodes are the last stretch of its
path, so what lies below a node is what its members own, less what the smallest of them owns above
it.  Totals over subtrees therefore need sums over members only, and no walk through the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .text import text_or_empty, words

BLOCK_TURNS = 4
#: Ids of one list that are joined in one go: 2**12.
ID_BITS = 12
NODES = (
    "node struct<depth: int, a: long, b: long>, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long"
)


def _node(depth: Column, a: Column, b: Column) -> Column:
    """A sequence of turns by its length and 128 bits of hash."""
    return F.struct(depth.cast("int").alias("depth"), a.alias("a"), b.alias("b"))


def _paths(turns: DataFrame, block: int) -> DataFrame:
    """Every turn with the node it leads to and the one before: ``conv_id, depth, block, node, parent, words``."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = turns.select("conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
    numbered = numbered.withColumn("depth", F.row_number().over(order))
    numbered = numbered.select(
        "conv_id",
        "depth",
        F.size(words("text")).cast("long").alias("words"),
        *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))],
    )
    # Hashes include the position, so combining them in any order tells sequences apart.
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a, b = F.bit_xor("a").over(so_far), F.bit_xor("b").over(so_far)
    paths = numbered.withColumns({"all_a": a, "all_b": b}).select(
        "conv_id",
        "depth",
        F.floor((F.col("depth") - 1) / block).cast("int").alias("block"),
        _node(F.col("depth"), F.col("all_a"), F.col("all_b")).alias("node"),
        _node(F.col("depth") - 1, F.col("all_a").bitwiseXOR(F.col("a")), F.col("all_b").bitwiseXOR(F.col("b"))).alias("parent"),
        "words",
    )
    return stored(paths, "trie-paths")


def _stretches(paths: DataFrame) -> DataFrame:
    """The members of stretches of nodes that share them: ``conv_id, block, first, stretch``.

    A stretch is named by its last node and begins at depth ``first``.
    """
    blocks = paths.groupBy("conv_id", "block").agg(
        F.min_by("parent", "depth").alias("entry"), F.min("depth").alias("first"), F.max("node").alias("exit")
    )
    entries = blocks.groupBy("entry").agg((F.min("exit") == F.max("exit")).alias("alike"))
    blocks = blocks.join(entries, "entry")
    whole = blocks.where("alike").select("conv_id", "block", "first", F.col("exit").alias("stretch"))
    parted = paths.join(blocks.where("NOT alike").select("conv_id", "block"), ["conv_id", "block"], "left_semi")
    return stored(whole.union(parted.select("conv_id", "block", "depth", "node")), "trie-members")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over ``turns`` (``conv_id, turn, role, text``), and where each conversation ends.

    Nodes have ``node`` (``depth`` and hash), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (the parent's smallest member; null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes at or below it) and ``saved_tokens``: over all nodes
    at or below it, the words of the last turn times the members that needn't repeat it.  Ends have
    ``conv_id, node``.

    Turns are ordered by ``turn`` (null first), ties by role and text; null roles and texts count as
    empty, and repeated rows as turns of their own.  ``conversations`` (``conv_id``) may name conversations
    without turns, which end at the root.  Without conversations there are no nodes.
    """
    paths = _paths(turns, block)
    members = _stretches(paths)
    groups = members.groupBy("block", "first", "stretch").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    inside = F.col("depth").between(F.col("first"), F.col("stretch.depth"))
    nodes = paths.join(groups, ["conv_id", "block"]).where(inside)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    saved = (F.col("n_convs") - 1) * F.col("words")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.select(
        "conv_id", "depth", "node", "parent", "stretch", "n_convs", "n_children", saved.alias("saved"),
        F.coalesce(F.sum(saved).over(above), F.lit(0)).alias("saved_above"),
    )
    nodes = stored(nodes, "trie-nodes")

    leaf = (F.col("n_children") == 0).cast("long")
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum(leaf).alias("leaves"))
    below = members.join(owned, "conv_id").groupBy("stretch").agg(F.sum("saved").alias("saved_all"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    every = paths.select("conv_id").union(conversations.select("conv_id")) if conversations is not None else paths.select("conv_id")
    root = _node(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))
    ends = every.distinct().join(paths.groupBy("conv_id").agg(F.max("node").alias("node")), "conv_id", "left")
    ends = stored(ends.select("conv_id", F.coalesce("node", root).alias("node")), "trie-ends")
    conv_id, n_convs = ends.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    n_children, n_leaves, saved_tokens = nodes.agg(
        F.count(F.when(F.col("depth") == 1, 1)), F.coalesce(F.sum(leaf), F.lit(0)), F.coalesce(F.sum("saved"), F.lit(0))
    ).first()
    top = [((0, 0, 0), conv_id, 0, None, n_convs, n_children, max(n_leaves, 1), saved_tokens)] if n_convs else []
    rest = nodes.join(below, "stretch").join(parents, "parent", "left").select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"),
        F.coalesce("parent_conv_id", F.lit(conv_id)).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", (F.col("saved_all") - F.col("saved_above")).alias("saved_tokens"),
    )
    return turns.sparkSession.createDataFrame(top, NODES).union(rest), ends


def id_digests(lists: DataFrame, key: str, number: str) -> DataFrame:
    """``key, sha256``: the SHA-256 of each key's numbers in ascending order, joined by commas.

    Ranges of numbers are joined in parallel, and the hash then runs over them as a stream, so that
    a key with most of the rows fits in memory.
    """
    part = F.shiftright(number, ID_BITS)
    joined = F.array_join(F.sort_array(F.collect_list(number)).cast("array<string>"), ",")
    parts = lists.groupBy(key, part.alias("part")).agg(joined.alias("ids"))
    schema = lists.select(key).schema.add("sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            keys, ended = batch.column(key).to_pylist(), []
            for k, ids in zip(keys, batch.column("ids").to_pylist()):
                if digest is not None and k == last:
                    digest.update(b"," + ids.encode())
                    continue
                if digest is not None:
                    ended.append((last, digest.hexdigest()))
                last, digest = k, hashlib.sha256(ids.encode())
            yield result(ended, batch.schema.field(key).type)
            kind = batch.schema.field(key).type
        if digest is not None:
            yield result([(last, digest.hexdigest())], kind)

    def result(rows: list, kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], [key, "sha256"])

    return parts.repartition(key).sortWithinPartitions(key, "part").select(key, "ids").mapInArrow(run, schema)
