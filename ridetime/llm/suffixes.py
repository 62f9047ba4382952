"""Removing text that an earlier document already has, byte for byte, by suffix arrays.

A byte goes if it lies in a run of ``LENGTH`` bytes that also starts in a
document with a smaller doc_id. Suffix arrays are built only where that can be:

1. Every run of ``LENGTH`` bytes contains a least hashed 16-byte gram, its anchor.
   Successive runs with one anchor form a fragment, and equal runs always have
   equal anchors. Anchors and hashes of fragments are dealt out by anchor.
2. A fragment equal to one in an earlier document goes whole. Where one anchor
   has several different fragments, the first document of each sends its bytes
   once, and what is found in them holds for all copies in that document.
3. These bytes, without the runs that occur only once, are sorted by suffix array;
   neighbours that agree on ``LENGTH`` bytes show which document has them first.
4. Each document's spans are united and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.store import release_shuffles, stored, table
from ridetime.llm.suffix_array import suffix_array
from ridetime.llm.words import blocks, texts

LENGTH = 50
GRAM = 16
ANCHOR = np.dtype([("anchor", "<u4"), ("size", "<u4"), ("text", "<u8"), ("doc", "<i8"), ("start", "<i8")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("size", "<u4"), ("anchor", "<u4")])
COPY = np.dtype([("doc", "<i8"), ("start", "<i8"), ("copy", "<i8")])
MIX, TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def gram_hashes(at: np.ndarray, power: int) -> np.ndarray:
    """A 64-bit hash of the 2**power bytes from each position, doubling the length each time."""
    value = at.astype(np.uint64) + np.uint64(1)
    value *= MIX
    for k in range(power):
        left, right = value[: -(1 << k)], value[1 << k :]
        value = (left ^ (left >> np.uint64(29))) * TURN + right
    value ^= value >> np.uint64(31)
    value *= MIX
    return value


def run_hashes(grams: np.ndarray) -> np.ndarray:
    """A hash of the ``LENGTH`` bytes from each position, from its 32-byte grams: two of them cover a run."""
    return grams[: len(grams) - (LENGTH - 32)] * TURN ^ grams[LENGTH - 32 :]


def anchors(block: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block's fragments: 64-bit anchors, and rows of ``ANCHOR`` without them."""
    sizes = np.array([len(x) for x in block], np.int64)
    at = np.frombuffer(b"".join(block), np.uint8)
    if len(at) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, ANCHOR)
    least = gram_hashes(at, 4)
    grams32 = gram_hashes(at, 5)
    width, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    row = np.repeat(np.arange(len(block)), sizes)
    whole = row[: len(least)] == row[LENGTH - 1 :]
    fresh = whole.copy()
    fresh[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    first = np.flatnonzero(fresh)
    stop = np.flatnonzero(np.concatenate((whole[:-1] & (fresh[1:] | ~whole[1:]), whole[-1:])))
    out = np.zeros(len(first), ANCHOR)
    out["size"] = stop - first + LENGTH
    # Every run counts with its place in the fragment: a gram that comes back soon makes fragments of any length.
    place = np.arange(len(whole)) - np.maximum.accumulate(np.where(fresh, np.arange(len(whole)), 0))
    runs = (run_hashes(grams32) ^ place.astype(np.uint64) * MIX) * TURN
    runs ^= runs >> np.uint64(32)
    out["text"] = np.add.reduceat(np.append(runs * MIX, np.uint64(0)), np.stack((first, stop + 1), axis=1).ravel())[::2] if len(first) else 0
    out["doc"] = ids[row[first]]
    out["start"] = first - (np.cumsum(sizes) - sizes)[row[first]]
    return least[first], out


def split_by(key: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """``(key, rows as bytes)`` for each distinct key."""
    order = np.argsort(key, kind="stable")
    key, rows = key[order], rows[order]
    cuts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else []
    for a, b in pairwise([*cuts, len(key)]):
        yield int(key[a]), rows[a:b].tobytes()


def packed(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def shared_fragments(own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From fragments of whole anchors: those that an earlier document has too, those whose bytes must be compared,
    and as rows of ``COPY`` where the same document has the latter again."""
    own = own[np.lexsort((own["start"], own["doc"], own["text"], own["anchor"]))]
    anchor = np.concatenate(([True], own["anchor"][1:] != own["anchor"][:-1]))
    kind = anchor | np.concatenate(([True], own["text"][1:] != own["text"][:-1]))
    first = own[np.maximum.accumulate(np.where(kind, np.arange(len(own)), 0))]
    kinds = np.add.reduceat(kind.astype(np.int64), np.flatnonzero(anchor))[np.cumsum(anchor) - 1]
    again = ~kind & (kinds > 1) & (own["doc"] == first["doc"])
    copies = np.zeros(again.sum(), COPY)
    copies["doc"], copies["start"], copies["copy"] = own["doc"][again], first["start"][again], own["start"][again]
    return own[own["doc"] > first["doc"]], own[kind & (kinds > 1)], copies


def earlier_runs(pieces: list[bytes], docs: np.ndarray) -> list[tuple[int, int, int]]:
    """``(piece, start, stop)``: runs of ``LENGTH`` bytes starting there are also in a piece of a smaller document."""
    joined = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(x) for x in pieces])
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    starts = np.flatnonzero(np.arange(len(joined)) + LENGTH <= ends[piece])
    runs = run_hashes(gram_hashes(joined, 5))[starts]
    _, same, count = np.unique(runs, return_inverse=True, return_counts=True)
    starts = starts[count[same] > 1]
    if not len(starts):
        return []
    # Keep only text under repeated runs, each stretch once; a zero byte ends it.
    breaks = np.flatnonzero(np.concatenate(([True], (np.diff(starts) > 1) | (np.diff(piece[starts]) > 0), [True])))
    stretches: dict[bytes, list[tuple[int, int]]] = {}
    for a, b in pairwise(breaks):
        lo, hi = int(starts[a]), int(starts[b - 1]) + LENGTH
        stretches.setdefault(joined[lo:hi].tobytes(), []).append((int(docs[piece[lo]]), lo))
    found = []
    for text, places in stretches.items():
        places.sort()
        found += [(lo, lo + len(text) - LENGTH + 1) for doc, lo in places if doc > places[0][0]]
    text = b"\0".join(stretches) + b"\0"
    own = np.array([len(x) + 1 for x in stretches])
    which = np.repeat(np.arange(len(own)), own)
    whole = np.arange(len(text)) + LENGTH < np.cumsum(own)[which]
    order = np.array(suffix_array(text))
    order = order[whole[order]]
    at = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), LENGTH)
    new = np.ones(len(order), bool)
    for lo in range(1, len(order), 100_000):
        new[lo : lo + 100_000] = (at[order[lo : lo + 100_000]] != at[order[lo - 1 : lo + 100_000 - 1][: len(order[lo : lo + 100_000])]]).any(axis=1)
    held = list(stretches.values())
    holder = np.array([places[0][0] for places in held])[which[order]]
    least = np.minimum.reduceat(holder, np.flatnonzero(new))[np.cumsum(new) - 1]
    late = np.sort(order[holder > least])
    fresh = np.diff(late, prepend=-2) > 1
    begin = np.cumsum(own) - own
    for x, y in zip(late[fresh].tolist(), late[np.append(fresh[1:], True)].tolist() if len(late) else []):
        places, skip = held[which[x]], x - int(begin[which[x]])
        found += [(lo + skip, lo + skip + y - x + 1) for doc, lo in places if doc == places[0][0]]
    return [(int(piece[a]), a - int(ends[piece[a]] - sizes[piece[a]]), b - int(ends[piece[a]] - sizes[piece[a]])) for a, b in found]


def united(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that spans ``(start, end)`` cover."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    fresh = np.concatenate(([True], spans[1:, 0] > reach[:-1]))
    return spans[fresh, 0], reach[np.concatenate((np.flatnonzero(fresh)[1:] - 1, [len(spans) - 1]))]


def prime_from(least: int) -> int:
    """The smallest prime number from ``least`` on. So many parts share evenly spaced ids evenly."""
    while least < 2 or any(least % k == 0 for k in range(2, isqrt(least) + 1)):
        least += 1
    return least


def without_repeats(docs: DataFrame, part_bytes: int = 3_000_000, whole_characters: bool = False) -> DataFrame:
    """Texts of ``docs(doc_id, text, ...)`` without what documents with smaller ids have.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining UTF-8
    bytes, which may begin or end inside a character unless ``whole_characters``
    removes what a cut leaves of one) and ``other``, a struct of the remaining columns. A null text is empty; texts under 50 bytes and empty
    ones stay as they are. Rows without a doc_id come after all others (ids are
    under 2**62), ordered by a hash of their text. Rows that repeat a doc_id must
    repeat its text and share its result, as do equal texts without one. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct("doc_id", *others).alias("other"))
    place = F.coalesce("doc_id", F.lit(2**62) + F.shiftrightunsigned(F.xxhash64("text"), 2))
    parts = prime_from(ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / part_bytes))
    keyed = rows.withColumns({"place": place, "part": F.pmod(place, F.lit(parts))})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done, at = batch.column("place").to_numpy(), [], 0
            for block in blocks(texts(batch.column("text"))):
                done.append(anchors(block, ids[at : at + len(block)]))
                at += len(block)
            if done:
                anchor, own = (np.concatenate(x) for x in zip(*done))
                own["anchor"] = anchor >> np.uint64(32)
                yield from batched(split_by(anchor % np.uint64(parts), own))

    def batched(pieces) -> Iterator[pa.RecordBatch]:
        pieces = list(pieces)
        yield pa.record_batch([pa.array([k for k, _ in pieces], pa.int64()), pa.array([x for _, x in pieces], pa.binary())], ["part", "data"])

    def share(group: pa.Table) -> pa.Table:
        gone, asked, copies = shared_fragments(packed(group["data"], ANCHOR))
        shard = group["part"][0].as_py()
        out = [(shard, "copies", shard, copies.tobytes())] if len(copies) else []
        for use, own in (("gone", gone), ("asked", asked)):
            spans = np.zeros(len(own), SPAN)
            for name in SPAN.names:
                spans[name] = own[name]
            out += [(part, use, shard, data) for part, data in split_by(own["doc"] % parts, spans)]
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.binary())
        return pa.table([pa.array(x, k) for x, k in zip(zip(*out) if out else [()] * 4, kinds)], ["part", "use", "shard", "data"])

    found = keyed.select("place", "text").mapInArrow(find, "part long, data binary").groupBy("part")
    spans = stored(found.applyInArrow(share, "part long, use string, shard long, data binary"), "fragments")
    release_shuffles(spark)

    def fetch(own: pa.Table, asked: pa.Table) -> pa.Table:
        text = {k: t.as_py().encode() for k, t in zip(own["place"].to_pylist(), own["text"])}
        out = [
            (shard, doc, start, text[doc][start : start + size])
            for shard, data in zip(asked["shard"].to_pylist(), asked["data"].to_pylist())
            for doc, start, size, _ in np.frombuffer(data, SPAN).tolist()
        ]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table([pa.array(x, k) for x, k in zip(zip(*out) if out else [()] * 4, kinds)], ["shard", "place", "start", "data"])

    def compare(group: pa.Table, copies: pa.Table) -> pa.Table:
        docs, starts = group["place"].to_numpy(), group["start"].to_numpy()
        again: dict[tuple[int, int], list[int]] = {}
        for doc, start, copy in packed(copies["data"], COPY).tolist():
            again.setdefault((doc, start), [start]).append(copy)
        out = np.array(
            [
                (docs[piece], start + a, b - a + LENGTH - 1)
                for piece, a, b in earlier_runs(group["data"].to_pylist(), docs)
                for start in again.get((int(docs[piece]), int(starts[piece])), [starts[piece]])
            ],
            np.int64,
        ).reshape(-1, 3)
        late = np.zeros(len(out), SPAN)
        late["doc"], late["start"], late["size"] = out.T
        done = list(split_by(late["doc"] % parts, late))
        return pa.table([pa.array([k for k, _ in done], pa.int64()), pa.array([x for _, x in done], pa.binary())], ["part", "data"])

    asked = spans.where("use = 'asked'").groupBy("part")
    sent = keyed.select("place", "text", "part").groupBy("part").cogroup(asked).applyInArrow(fetch, "shard long, place long, start long, data binary")
    copies = spans.where("use = 'copies'").select("shard", "data").groupBy("shard")
    late = stored(sent.groupBy("shard").cogroup(copies).applyInArrow(compare, "part long, data binary"), "late-runs")
    release_shuffles(spark)

    def cut(own: pa.Table, gone: pa.Table) -> pa.Table:
        every = packed(gone["data"], SPAN)
        every = every[np.argsort(every["doc"], kind="stable")]
        out = []
        for place, text in zip(own["place"].to_pylist(), own["text"]):
            data = text.as_py().encode()
            lo, hi = np.searchsorted(every["doc"], [place, place + 1]) if len(every) else (0, 0)
            if lo == hi:
                out.append((len(data), 0, 0, data))
                continue
            start = every["start"][lo:hi]
            a, b = united(np.stack((start, start + every["size"][lo:hi]), axis=1))
            pieces = [data[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(data)])]
            if whole_characters:  # Only a piece's ends can be incomplete, so only they are ignored.
                pieces = [x.decode(errors="ignore").encode() for x in pieces]
            kept = b"".join(pieces)
            out.append((len(data), len(data) - len(kept), len(a), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        made = [pa.array(x, k) for x, k in zip(zip(*out) if out else [()] * 4, kinds)]
        other = own["other"].cast(pa.struct([field.with_nullable(True) for field in own["other"].type]))
        return pa.table([own["doc_id"], *made, other], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "other"])

    gone = spans.where("use = 'gone'").select("part", "data").union(late).groupBy("part")
    kind = dict(rows.dtypes)
    schema = f"doc_id {kind['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary, other {kind['other']}"
    return keyed.groupBy("part").cogroup(gone).applyInArrow(cut, schema)


def repeated_text_removal(spark, sf_dir: str) -> DataFrame:
    """How much of every document earlier ones have in runs of 50 bytes or more, and the digest of what stays."""
    cut = without_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
