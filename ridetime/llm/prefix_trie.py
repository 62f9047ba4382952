"""The trie of conversations that begin alike, with what sharing each beginning would save.

A node is a distinct sequence of first turns. Conversations are sorted by their
turns and dealt to range partitions, the shards, so that all conversations
below a node are neighbours. Only nodes on the path to a place where one shard
ends and the next begins can be in several shards. They form the skeleton, a
small trie whose depths per shard are broadcast. Each shard finishes all its
other nodes alone and sends one partial aggregate for each skeleton node it
touches; these are added up, and what a node needs from its subtree is then
passed up the skeleton.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.store import stored

#: Characters of a turn's digest in a path.
DIGEST = 32
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "node string, parent string, size long, shard long, ends string"
)
SHARED = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "node")
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` -> one row a conversation: ``conv_id`` and ``turns``, an array of (digest, size).

    Turns are in order of ``turn``, null first; turns with equal numbers follow by role and
    digest. A null role or text is empty. ``size`` counts the text's characters. Rows without a
    conv_id belong to no conversation. A conversation is one value: its turns, without the texts, must fit in a task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text))
    own = F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("size"))
    ordered = F.sort_array(F.collect_list(own))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t.digest.alias("digest"), t["size"].alias("size"))).alias("turns")
    )


class Node:
    """A node on the path to the present conversation."""

    __slots__ = ("start", "least", "convs", "children", "leaves", "saved", "ends")

    def __init__(self, start: int):
        self.start, self.least, self.convs, self.children, self.leaves, self.saved, self.ends = start, 2**63, 0, 0, 0, 0, []


def shard_nodes(shard: int, ids: list[int], paths: list[str], sizes: list[list[int]], left: int, right: int) -> Iterator[tuple]:
    """Rows of ``NODE`` for sorted conversations. The first ``left`` nodes below the root on the first path,
    and ``right`` on the last, are in other shards too, and so is the root."""

    stack = [Node(0)]
    before, lengths, first = "", [0], paths[0] if paths else ""
    waiting: list[list] = [[]]  # Finished nodes by depth whose parent's smallest conversation is not known yet.

    def name(path: str, depth: int) -> str:
        return hashlib.md5(path[: DIGEST * depth].encode()).hexdigest()

    def close(depth: int, last: bool) -> Iterator[tuple]:
        own, below = stack.pop(), waiting.pop()
        shared = depth == 0 or (own.start == 0 and depth <= left) or (last and depth <= right)
        ends = ",".join(map(str, own.ends))
        if not shared:
            for row in below:
                yield (*row[:2], own.least, *row[3:])
            leaves, saved = own.leaves or 1, own.saved + (own.convs - 1) * lengths[depth]
            up = stack[-1]
            up.children, up.leaves, up.saved = up.children + 1, up.leaves + leaves, up.saved + saved
            digest = hashlib.sha256(ends.encode()).hexdigest()
            waiting[-1].append((own.least, depth, None, own.convs, own.children, leaves, saved, digest, None, None, None, shard, None))
        else:
            me = name(before, depth)
            for row in below:
                yield (*row[:9], me, *row[10:])
            parent = name(before, depth - 1) if depth else None
            yield (own.least, depth, None, own.convs, own.children, own.leaves, own.saved, None, me, parent, lengths[depth], shard, ends)
        if stack:
            stack[-1].least = min(stack[-1].least, own.least)
            stack[-1].convs += own.convs

    for k, (conv, path, size) in enumerate(zip(ids, paths, sizes)):
        if path != before:
            common = shared_turns(before, path)
            while len(stack) - 1 > common:
                yield from close(len(stack) - 1, False)
            del lengths[common + 1 :]
            lengths += size[common:]
            for _ in range(common, len(size)):
                stack.append(Node(k))
                waiting.append([])
            before = path
        top = stack[-1]
        top.ends.append(conv)
        top.convs += 1
        top.least = min(top.least, conv)
    while stack:
        yield from close(len(stack) - 1, True)


def shared_turns(a: str, b: str) -> int:
    """How many first turns two paths share."""
    lo, hi = 0, min(len(a), len(b)) // DIGEST
    while lo < hi:
        mid = (lo + hi + 1) // 2
        lo, hi = (mid, hi) if a[: DIGEST * mid] == b[: DIGEST * mid] else (lo, mid - 1)
    return lo


def joined_ends(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ``ends``, read in order of shard: a node's ids never lie in memory together."""

    def result(node: str, digest) -> pa.RecordBatch:
        return pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    node, digest, some = None, None, False
    for batch in parts:
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends")):
            if name != node:
                if node is not None:
                    yield result(node, digest)
                node, digest, some = name, hashlib.sha256(), False
            if text := ends.as_py():
                digest.update(b"," * some + text.encode())
                some = True
    if node is not None:
        yield result(node, digest)


def prefix_trie(conversations: DataFrame, shard_bytes: int = 16_000_000) -> DataFrame:
    """One row for each distinct sequence of first turns of ``conversations(conv_id, turns)``, turns as in ``conversation_turns``.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, ``n_convs``
    counts the conversations, ``n_children`` and ``n_leaves`` the nodes one turn longer and the childless nodes below (or the
    node itself), ``saved_tokens`` sums ``(n_convs - 1) * size`` of the last turn over the node and all below, and
    ``ends_sha256`` is a digest of the ascending ids of the conversations that end there. Conversations without turns
    are members of the root. Conversations may repeat each other in any number: equal ones are dealt out by id.
    An empty table gives an empty result. The driver sees two paths a shard and the sums of skeleton nodes.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.slice(F.array(F.struct(F.lit("").alias("digest"), F.lit(0).cast("long").alias("size"))), 1, 0))
    paths = conversations.select("conv_id", turns.alias("turns")).select("conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns")["size"].alias("sizes"))
    rows = stored(paths, "conversation-paths")
    parts = ceil((rows.agg(F.sum(F.length("path") + 8 * F.size("sizes") + 32)).first()[0] or 0) / shard_bytes)
    if not parts:
        return spark.createDataFrame([], NODE).select(*RESULT)
    ranged = stored(rows.repartitionByRange(parts, "path", "conv_id").withColumn("shard", F.spark_partition_id().cast("long")), "conversation-shards")
    ends = F.struct("path", "conv_id")
    edges = sorted(ranged.groupBy("shard").agg(F.min(ends).path.alias("first"), F.max(ends).path.alias("last")).collect())
    meet = [shared_turns(a["last"], b["first"]) for a, b in zip(edges, edges[1:])]
    skeleton = spark.sparkContext.broadcast({e.shard: (x, y) for e, x, y in zip(edges, [0, *meet], [*meet, 0])})

    def finish(group: pa.Table) -> pa.Table:
        group = group.sort_by([("path", "ascending"), ("conv_id", "ascending")])
        shard = group["shard"][0].as_py()
        nodes = shard_nodes(shard, *(group[c].to_pylist() for c in ("conv_id", "path", "sizes")), *skeleton.value[shard])
        return pa.Table.from_pylist([dict(zip(names, x)) for x in nodes], schema)

    names = [c.split()[0] for c in NODE.split(", ")]
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in NODE.split(", ")])
    nodes = stored(ranged.groupBy("shard").applyInArrow(finish, NODE), "trie-nodes")
    partial = nodes.where("node IS NOT NULL")
    sums = partial.groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    )
    shared = spark.createDataFrame(passed_up([r.asDict() for r in sums.collect()]), ", ".join(c for c in NODE.split(", ") if c.split()[0] in SHARED))
    digests = partial.select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard").mapInArrow(joined_ends, "node string, ends_sha256 string")
    parents = F.broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("found")))
    alone = nodes.where("node IS NULL").join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found"))
    return alone.select(*RESULT).union(shared.join(digests, "node").select(*RESULT))


def passed_up(nodes: list[dict]) -> list[tuple]:
    """Skeleton nodes with what the skeleton nodes below add to them, as ``SHARED``."""
    by_name = {n["node"]: n for n in nodes}
    for own in sorted(nodes, key=lambda n: -n["depth"]):
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved_tokens"] += (own["n_convs"] - 1) * own["size"]
        if own["depth"]:
            up = by_name[own["parent"]]
            own["parent_conv_id"] = up["conv_id"]
            up["n_children"] += 1
            up["n_leaves"] += own["n_leaves"]
            up["saved_tokens"] += own["saved_tokens"]
    return [tuple(n.get(c) for c in SHARED) for n in nodes]
