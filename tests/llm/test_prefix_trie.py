"""The trie against one built from all beginnings in plain Python. All chat turns are made up for the tests."""

import hashlib
import random

import pytest

from ridetime.llm.prefix_trie import conversation_turns, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def every_beginning(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    children, leaves, saved = {}, {}, {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(own), len(node), parent, len(own), len(children.get(node, [])), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_bytes", [300, 5000, 10**9])
def test_trie_equals_one_of_all_beginnings(spark, shard_bytes):
    rnd = random.Random(6)
    conversations = {k: tuple((rnd.choice("ua"), rnd.choice(["", "hi", "grüß dich"])) for _ in range(rnd.randint(1, 5))) for k in range(150)}
    same = tuple(("u", f"turn {k}") for k in range(6))
    conversations |= {k: same for k in range(1000, 1100)} | {2000: same * 20}
    rows = [(c, k, *t) for c, turns in conversations.items() for k, t in enumerate(turns)]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS path", "2 AS shard")
    found = prefix_trie(conversation_turns(turns), shard_bytes).collect()
    assert sorted(map(tuple, found), key=str) == every_beginning(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "u", "b"), (2, 0, "", ""), (2, 1, "u", "b"), (3, 0, "u", "b"), (3, 0, "u", "b"), (None, 0, "u", "lost")]
    expected = every_beginning({1: (("", ""), ("u", "b")), 2: (("", ""), ("u", "b")), 3: (("u", "b"), ("u", "b"))})
    assert sorted(map(tuple, prefix_trie(conversation_turns(spark.createDataFrame(rows, TURNS))).collect()), key=str) == expected


def test_conversations_without_turns(spark):
    rows = spark.createDataFrame([(5, []), (10, []), (7, None)], "conv_id long, turns array<struct<digest: string, size: bigint>>")
    assert [tuple(r) for r in prefix_trie(rows).collect()] == [(5, 0, None, 3, 0, 1, 0, hashlib.sha256(b"5,7,10").hexdigest())]
    assert prefix_trie(rows.limit(0)).collect() == []
