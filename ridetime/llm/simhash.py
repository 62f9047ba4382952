"""SimHash near-duplicates: word-shingle fingerprints, linked within a few differing bits.

Pairs are found with vantage-point trees. A node splits its fingerprints by
Hamming distance to a vantage point at a radius ``mu``. By the triangle
inequality two fingerprints at most ``d`` bits apart differ by at most ``d`` in
that distance, so of all inner fingerprints only those beyond ``mu - d`` can have
a partner outside: these go to both sides, and every pair within ``d`` bits
meets in at least one leaf. The top of the tree deals fingerprints to shards,
each shard grows the rest, and leaves compare their members exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridetime.llm.components import connected_components
from ridetime.llm.store import stored, table
from ridetime.llm.words import blocks, texts

#: Rows compared pair by pair in one leaf.
LEAF = 256
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, shingle: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``shingle`` lower-cased words, repeats included."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle + 1)]
    ends = (ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]) - 1
    return list(map(xxh64_intdigest, map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist())), repeat(42)))


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For runs of ``sizes`` hashes, the word of those bits set in over half of each run (0 for an empty run).

    Eight one-byte counters are added at a time inside 64-bit integers, over at
    most 255 hashes so that none overflows, then summed over each run.
    """
    out, full = np.zeros(len(sizes), np.uint64), np.flatnonzero(sizes)
    if not len(full):
        return out
    n = sizes[full]
    parts = -(-n // 255)
    first = np.cumsum(parts) - parts
    inner = np.arange(parts.sum()) - np.repeat(first, parts)
    starts = np.repeat(np.cumsum(n) - n, parts) + inner * 255
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & LANES, starts).view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(lanes.astype(np.int64), first, axis=0)
        for j in range(8):
            out[full] |= (counts[:, j] * 2 > n).astype(np.uint64) << np.uint64(8 * j + k)
    return out


def fingerprint(column: str = "text", shingle: int = 3) -> F.Column:
    """64-bit SimHash of a text column as a long."""

    @F.arrow_udf("long")
    def hashed(values: pa.Array) -> pa.Array:
        done = []
        for block in blocks(texts(values)):
            each = [np.array(shingle_hashes(x, shingle), np.uint64) for x in block]
            done.append(majority_bits(np.concatenate(each), np.array([len(x) for x in each])))
        return pa.array(np.concatenate([np.empty(0, np.uint64), *done]).view(np.int64), pa.int64())

    return hashed(column)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def top_tree(sample: np.ndarray, leaves: int) -> np.ndarray:
    """Nodes ``(vantage point, mu, inner child, outer child)``; a child below 0 is shard ``-child - 1``."""
    nodes: list[list[int]] = []
    shards = 0

    def grow(points: np.ndarray, room: int) -> int:
        nonlocal shards
        if room > 1 and len(points) > 3:
            far = distance(points, points[0])
            mu = int(np.median(far))
            if 0 < (far <= mu).sum() < len(points):
                node = len(nodes)
                nodes.append([int(points[0]), mu, 0, 0])
                nodes[node][2] = grow(points[far <= mu], room // 2)
                nodes[node][3] = grow(points[far > mu], room - room // 2)
                return node
        shards += 1
        return -shards

    grow(sample, leaves)
    return np.array(nodes, dtype=object).reshape(-1, 4)


def deal(points: np.ndarray, tree: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Shards of each point, with copies where a partner may lie across a boundary: (index of the point, shard)."""
    if not len(tree):
        return np.arange(len(points)), np.zeros(len(points), np.int64)
    pivots, mu, inner, outer = tree[:, 0].astype(np.uint64), *(tree[:, k].astype(np.int64) for k in (1, 2, 3))
    who, node, ended = np.arange(len(points)), np.zeros(len(points), np.int64), []
    while len(who):
        far = distance(points[who], pivots[node]).astype(np.int64)
        near, edge = far <= mu[node], (far <= mu[node]) & (far > mu[node] - bits)
        who, node = np.concatenate((who, who[edge])), np.concatenate((np.where(near, inner[node], outer[node]), outer[node[edge]]))
        ended.append((who[node < 0], -node[node < 0] - 1))
        who, node = who[node >= 0], node[node >= 0]
    return np.concatenate([x for x, _ in ended]), np.concatenate([x for _, x in ended])


def joined(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index in each one's group after joining all pairs (a, b)."""
    root = np.arange(count)
    while len(a):
        x, y = root[a], root[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def close_pairs(points: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs that connect all distinct points at most ``bits`` apart, by a vantage-point tree.

    Where the points lie so close together that no radius separates them, they
    are linked through common neighbours instead: two points are within two
    bits exactly if some value is within one bit of both, so 65 keys a point
    find all links without comparing all pairs. Other distances compare blocks.
    """
    stack = [np.arange(len(points))]
    while stack:
        own = stack.pop()
        at = points[own]
        if len(own) > LEAF:
            far = distance(at, at[len(at) // 2])
            mu = int(np.median(far))
            near = far <= mu
            both = ~near | (far > mu - bits)
            if max(near.sum(), both.sum()) < 0.9 * len(own):
                stack += [own[near], own[both]]
                continue
            if bits == 2:
                keys = np.concatenate([at, *(at ^ np.uint64(1 << k) for k in range(64))])
                order = np.argsort(keys, kind="stable")
                same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
                yield own[order[same] % len(own)], own[order[same + 1] % len(own)]
                continue
        for lo in range(0, len(own), LEAF):
            a, b = np.nonzero(distance(at[lo : lo + LEAF, None], at[None, :]) <= bits)
            yield own[a[a + lo < b] + lo], own[b[a + lo < b]]


def linked_fingerprints(fingerprints: DataFrame, bits: int = 2, shard_rows: int = 2048) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``bits`` of each other.

    ``fingerprints`` has distinct longs in ``fingerprint``. A shard returns one
    edge for each member of a group, not all its pairs. The tree's top is grown
    from a sample of about eight fingerprints a shard, at most 524,288; the
    sample decides only where to cut, never which pairs are found.
    """
    spark = fingerprints.sparkSession
    count = fingerprints.count()
    shards = min(max(1, count // shard_rows), 65_536)
    every = max(1, count // (8 * shards))
    sample = fingerprints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).orderBy(F.xxhash64("fingerprint", F.lit(1))).limit(524_288)
    points = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    tree = spark.sparkContext.broadcast(top_tree(points, shards))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            who, shard = deal(own.view(np.uint64), tree.value, bits)
            yield pa.record_batch({"shard": shard, "fingerprint": own[who]})

    def linked(group: pa.Table) -> pa.Table:
        own = np.unique(group.column("fingerprint").to_numpy())
        root = np.arange(len(own))
        for a, b in close_pairs(own.view(np.uint64), bits):
            if len(a):
                root = joined(len(own), np.concatenate((np.arange(len(own)), a)), np.concatenate((root, b)))
        moved = root != np.arange(len(own))
        return pa.table({"a": own[moved], "b": own[root[moved]]})

    return fingerprints.select("fingerprint").mapInArrow(dealt, "shard long, fingerprint long").groupBy("shard").applyInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable through links of at most
    ``bits`` differing bits, the document itself included. Null, empty and
    blank texts have fingerprint zero and link like any other; a text shorter
    than a shingle is one shingle. Repeated rows come back repeated; other
    columns are ignored. An empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", shingle).alias("fingerprint")), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    groups = connected_components(linked_fingerprints(classes, bits))
    member = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
    )
    smallest = stored(member.groupBy("label").agg(F.min("first_id").alias("component_id")), "smallest")
    found = stored(member.join(smallest, "label").select("fingerprint", "component_id"), "members")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (3-word shingles, at most 2 differing bits)."""
    found = near_duplicates(table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
