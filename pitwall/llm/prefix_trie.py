"""The prefix trie of a conversation log: which conversations begin alike, and for how long.

A node is a distinct sequence of first turns; the conversations that begin with it are its
members. The trie shows what training on shared beginnings once would save.

Conversations are dealt into shards. In a shard each (position, turn) has a bitmap of the
conversations that hold it there, and a node has the bitmap of its members. Depth first, the
meet of a node's bitmap with those of the next position gives its children, their sizes and the
conversations that end. Spark then adds up equal nodes of different shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.groups import group_numbers, whole_groups
from pitwall.session import materialize_table

# Conversations of a shard, and so bits of a bitmap.
SHARD_CONVERSATIONS = 4096

SHARD_SCHEMA = """node binary, parent binary, depth long, above long, n_chars long, n_convs long, conv_id long,
    members array<long>, ends array<long>"""


class Node(NamedTuple):
    """``above`` counts the characters of the turns before the last one, ``n_chars`` those of
    the last one. ``members`` is a bitmap."""

    key: bytes
    parent: bytes | None
    depth: int
    above: int
    n_chars: int
    members: int


def places(bitmap: int) -> np.ndarray:
    """Places of the set bits, ascending."""
    if bitmap & (bitmap - 1) == 0:
        return np.array([bitmap.bit_length() - 1] if bitmap else [], np.int64)
    data = np.frombuffer(bitmap.to_bytes(bitmap.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


class ShardTrie:
    """Grows the trie of one shard from its turns, which arrive in the order of their positions.

    Only the nodes at the last position seen stay in memory, so that a conversation of any
    length costs no more than a short one.
    """

    def __init__(self, conversations: np.ndarray):
        self.conversations = np.sort(conversations)
        self.open = [Node(b"", None, 0, 0, 0, (1 << len(conversations)) - 1)]

    def _row(self, node: Node, ends: int) -> tuple:
        members = self.conversations[places(node.members)]
        return (*node[:5], len(members), members[0], members, self.conversations[places(ends)])

    def take(self, turns: pd.DataFrame) -> Iterator[tuple]:
        """Add the turns of the next positions; yields the nodes that these complete."""
        at: dict[tuple[int, int], tuple[bytes, int]] = {}
        postings: dict[tuple[int, bytes], int] = {}
        going: dict[int, int] = {}
        rows = np.searchsorted(self.conversations, turns["conv_id"].to_numpy()).tolist()
        positions = turns["position"].tolist()
        for position, row, turn, n_chars in zip(positions, rows, turns["turn"].tolist(), turns["n_chars"].tolist()):
            at[position, row] = turn, n_chars
            postings[position, turn] = postings.get((position, turn), 0) | 1 << row
            going[position] = going.get(position, 0) | 1 << row
        stack, self.open = self.open, []
        while stack:
            node = stack.pop()
            position = node.depth + 1
            if position > positions[-1]:
                self.open.append(node)
                continue
            rest = node.members & going.get(position, 0)
            yield self._row(node, node.members ^ rest)
            while rest:
                turn, n_chars = at[position, (rest & -rest).bit_length() - 1]
                members = rest & postings[position, turn]
                rest ^= members
                key = hashlib.blake2b(node.key + turn, digest_size=16).digest()
                stack.append(Node(key, node.key, position, node.above + node.n_chars, n_chars, members))

    def close(self) -> Iterator[tuple]:
        """The nodes that no further turn follows."""
        for node in self.open:
            yield self._row(node, node.members)


def shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of each shard in a partition that is sorted by shard and position. Position 0
    lists the shard's conversations."""
    columns = [field.split()[0] for field in SHARD_SCHEMA.split(",")]
    trie, shard = None, None
    for rows in whole_groups(batches, ["shard", "position"]):
        found: list[tuple] = []
        for _, part in rows.groupby(group_numbers(rows, ["shard"])):
            if part["shard"].iloc[0] != shard:
                found += trie.close() if trie else []
                start = part["position"] == 0
                trie, shard = ShardTrie(part.loc[start, "conv_id"].to_numpy()), part["shard"].iloc[0]
                part = part[~start]
            if len(part):
                found += trie.take(part)
        yield pd.DataFrame(found, columns=columns)
    if trie:
        yield pd.DataFrame(list(trie.close()), columns=columns)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, turn, n_chars): turns numbered from 1, each with a digest of its role
    and text. They are ordered by turn number, null first, then role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "_role", "_text")
    return turns.where("conv_id is not null").select("conv_id", "turn", role.alias("_role"), text.alias("_text")).select(
        "conv_id", F.row_number().over(in_order).cast("long").alias("position"),
        F.unhex(F.md5(F.concat_ws("|", F.length("_role"), "_role", "_text"))).alias("turn"),
        F.length("_text").cast("long").alias("n_chars"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Returns two tables. The first has one row per node: node (its key), conv_id (its smallest
    member), depth, parent_conv_id (null at the root), n_convs, n_children, n_leaves (nodes
    without children in its subtree, itself included) and saved_chars: the characters that its
    subtree would save if every node's last text were stored once. The second lists for each
    node the conversations that end there (node, conv_id).

    Missing roles and texts count as empty; repeated turns count as often as they are there;
    rows without conv_id are left out, and other columns are ignored. ``conversations`` may
    name (conv_id) further ones that have no turns; they end at the root. Without any
    conversation both tables are empty.
    """
    spark = turns.sparkSession
    numbered = numbered_turns(turns)
    ids = numbered.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    ids = materialize_table(ids.distinct(), "trie-conversations")
    n_shards = ids.count() // SHARD_CONVERSATIONS + 1
    starts = ids.select("conv_id", F.lit(0).cast("long").alias("position"), F.lit(b"").alias("turn"),
                        F.lit(0).cast("long").alias("n_chars"))
    dealt = numbered.unionByName(starts).withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(n_shards)))
    shards = materialize_table(
        dealt.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")
        .sortWithinPartitions("shard", "position").mapInPandas(shard_nodes, SHARD_SCHEMA), "trie-shards")

    nodes = materialize_table(shards.groupBy("node").agg(
        *[F.min(c).alias(c) for c in ("parent", "depth", "above", "conv_id")], F.sum("n_convs").alias("n_convs")), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    # A node is owned by its smallest member. From the first node that a conversation owns, it owns
    # all; the characters before are those that a smaller conversation has as well.
    owned = nodes.groupBy("conv_id").agg(
        F.min("above").alias("before"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    ends = shards.select("node", F.explode("ends").alias("conv_id"), (F.col("above") + F.col("n_chars")).alias("whole"))
    shares = ends.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("before", "whole").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = shards.select("node", "above", F.explode("members").alias("conv_id")).join(shares, "conv_id").groupBy("node").agg(
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared") - F.col("above"), F.lit(0))).alias("saved_chars"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(sums, "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    return trie, ends.select("node", "conv_id")


def list_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's conversations, ascending and comma-joined.

    A list of any length is read in pieces: the digest needs its order, not the whole list.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for rows in batches:
            if not len(rows):
                continue
            done: list[tuple[bytes, str]] = []
            keys, ids = rows["node"].tolist(), rows["conv_id"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(group_numbers(rows, ["node"]))) + 1).tolist(), len(rows)]
            for start, end in zip(cuts, cuts[1:]):
                text = ",".join(map(str, ids[start:end].tolist()))
                if digest is not None and keys[start] == node:
                    digest.update(f",{text}".encode())
                    continue
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = keys[start], hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if digest is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(digests, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the conversations that end there, to
    compare two logs node by node."""
    trie, ends = prefix_trie(turns, conversations)
    nothing = hashlib.sha256(b"").hexdigest()
    return trie.join(list_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
