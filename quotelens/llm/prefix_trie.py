"""The trie of all conversations: one node for each distinct beginning, with totals of what lies below it.

Totals pass from nodes to their parents. Nodes are taken level by level, the deepest
first, so a node's children have all been read when it comes up; until then their totals
wait in a queue that moves to a scratch file of the task when it grows. The trie is cut
into shards, the subtrees with at most ``shard_convs`` conversations, which are worked
on in parallel. Then the nodes above them, few at any level, take the totals of the
shards' top nodes.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.dialogue_repair import by_conversation
from quotelens.llm.tables import saved

SHARD_CONVS = 1000
ROOT = b""
PATHS = "conv_id long, depth long, node binary, parent binary, n_bytes long, ends boolean"
TOTALS = "node binary, parent binary, passed_up boolean, n_children long, n_leaves long, saved_bytes long"


class SpillingQueue:
    """A priority queue that holds at most ``most`` items in memory. The later ones wait in sorted files."""

    def __init__(self, most: int = 500_000) -> None:
        self.most, self.items, self.files = most, [], []

    def push(self, key: tuple, value: tuple) -> None:
        heapq.heappush(self.items, (key, value, -1))
        if len(self.items) > self.most + len(self.files):
            self._spill()

    def _spill(self) -> None:
        # The head of each file stays, as it brings on the next item.
        heads = [item for item in self.items if item[2] >= 0]
        items = sorted(item for item in self.items if item[2] < 0)
        file = tempfile.TemporaryFile()
        for key, value, _ in items[len(items) // 2 :]:
            pickle.dump((key, value, len(self.files)), file)
        file.seek(0)
        self.files.append(file)
        self.items = [*items[: len(items) // 2], *heads, pickle.load(file)]
        heapq.heapify(self.items)

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """The values pushed with ``key``, which must not be above the lowest key there is."""
        while self.items and self.items[0][0] == key:
            _, value, source = heapq.heappop(self.items)
            if source >= 0:
                try:
                    heapq.heappush(self.items, pickle.load(self.files[source]))
                except EOFError:
                    self.files[source].close()
            yield value


def conversation_paths(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """The nodes that each conversation passes, from the root down: the columns of ``PATHS``.

    A node is named by the hash of all roles and texts up to it. ``n_bytes`` is the size of its
    last text in UTF-8, and ``ends`` marks the conversation's last node.
    """
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if listed is not None:
        rows = rows.unionByName(listed.where("conv_id IS NOT NULL").select("conv_id").distinct(), allowMissingColumns=True)
    ordered = by_conversation(rows, F.col("turn").asc_nulls_first(), "role", "text").select("conv_id", "role", "text")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, done = None, []
        for batch in batches:
            for conv, role, text in zip(*(batch[c].tolist() for c in batch.columns)):
                if here is None or here[0] != conv:
                    if here:
                        done.append((*here, True))
                    here = (conv, 0, ROOT, None, 0)
                if text is not None:
                    done.append((*here, False))
                    said = text.encode()
                    node = hashlib.blake2b(b"%b%d:%b%b" % (here[2], len(role), role.encode(), said), digest_size=16).digest()
                    here = (conv, here[1] + 1, node, here[2], len(said))
            yield pd.DataFrame(done, columns=names)
            done = []
        if here:
            yield pd.DataFrame([(*here, True)], columns=names)

    names = [column.split()[0] for column in PATHS.split(", ")]
    return ordered.mapInPandas(walk, PATHS)


def pass_up(nodes: DataFrame) -> DataFrame:
    """Totals of every node's subtree, for partitions that hold whole subtrees.

    ``nodes`` has depth, node, parent, n_convs, n_bytes, ``is_top`` (its parent is elsewhere) and
    what children elsewhere have passed up: below_children, below_leaves, below_bytes.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = SpillingQueue()
        for batch in batches:
            done = []
            for depth, node, parent, convs, size, top, children, leaves, spared in zip(*(batch[c].tolist() for c in batch.columns)):
                for below_leaves, below_spared in waiting.pop_all((-depth, node)):
                    children, leaves, spared = children + 1, leaves + below_leaves, spared + below_spared
                leaves, spared = leaves or 1, spared + (convs - 1) * size
                if not top:
                    waiting.push((1 - depth, parent), (leaves, spared))
                done.append((node, parent, top, children, leaves, spared))
            yield pd.DataFrame(done, columns=[column.split()[0] for column in TOTALS.split(", ")])

    ordered = nodes.sortWithinPartitions(F.desc("depth"), "node")
    return ordered.select("depth", "node", "parent", "n_convs", "n_bytes", "is_top", "below_children", "below_leaves", "below_bytes").mapInPandas(add, TOTALS)


def shards(paths: DataFrame, nodes: DataFrame, large: DataFrame) -> DataFrame:
    """The nodes with few conversations, each with ``shard``, the topmost such node above it or itself."""
    above = paths.join(large.select("node"), "node", "left_semi").groupBy("conv_id").agg(F.count("*").alias("_above"))
    tops = paths.join(above, "conv_id", "left").where(F.col("depth") == F.coalesce("_above", F.lit(0))).select("conv_id", F.col("node").alias("shard"))
    return nodes.join(large.select("node"), "node", "left_anti").join(tops, "conv_id")


def prefix_trie(paths: DataFrame, shard_convs: int = SHARD_CONVS) -> DataFrame:
    """One row per node of the trie of ``conversation_paths``, which is read several times and should be a stored table.

    Returns node, parent (null for the root), depth, conv_id (the smallest that passes the node), n_convs,
    n_children, n_leaves (nodes without children in its subtree) and saved_bytes: how much text storing each
    node once saves in its subtree. Equal conversations share all nodes. No conversations give no nodes.
    """
    found = paths.groupBy("node", "parent", "depth", "n_bytes").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = saved(found, "trie-nodes")
    large = nodes.where(F.col("n_convs") > shard_convs)
    nothing = [F.lit(0).cast("long").alias(c) for c in ("below_children", "below_leaves", "below_bytes")]
    small = shards(paths, nodes, large).select("*", (F.col("node") == F.col("shard")).alias("is_top"), *nothing)
    lower = saved(pass_up(small.repartition("shard")), "trie-shards")
    passed = lower.where("passed_up AND parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("below_children"), F.sum("n_leaves").alias("below_leaves"), F.sum("saved_bytes").alias("below_bytes")
    )
    upper = pass_up(large.join(passed, "node", "left").na.fill(0).withColumn("is_top", F.col("parent").isNull()).repartition(1))
    totals = lower.unionByName(upper).select("node", "n_children", "n_leaves", "saved_bytes")
    return nodes.join(totals, "node").select("node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")


def ends_digests(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids, ascending and joined by commas: node, ends_sha256."""
    ordered = paths.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, text, done = None, None, []
        for batch in batches:
            for node, rows in groupby(zip(batch["node"].tolist(), batch["conv_id"].tolist()), key=lambda row: row[0]):
                ids = ",".join(str(conv) for _, conv in rows).encode()
                if node == current:
                    text.update(b"," + ids)
                    continue
                if text:
                    done.append((current, text.hexdigest()))
                current, text = node, hashlib.sha256(ids)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
            done = []
        if text:
            yield pd.DataFrame([(current, text.hexdigest())], columns=["node", "ends_sha256"])

    return ordered.mapInPandas(digest, "node binary, ends_sha256 string")


def described_trie(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """``prefix_trie`` with nodes named by depth and smallest conversation, and a digest of the conversations that end there.

    ``turns`` has conv_id, turn, role and text, taken by turn (nulls first), then role and text; null role and
    text are empty, and turns without conv_id are left out. Conversations of ``listed`` count even without
    turns: they end at the root.
    """
    paths = saved(conversation_paths(turns, listed), "conversation-paths")
    trie = saved(prefix_trie(paths), "trie")
    parents = trie.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = trie.join(parents, "parent", "left").join(ends_digests(paths), "node", "left")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return named.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), ends)
