"""The prefix trie against a brute-force walk over all prefixes."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bidlab.llm.conversations import ordered_turns, prefix_trie, shared_openings

SCHEMA = "conv_id long, turn long, role string, text string"


def rebuilt(rows, group=5, most=9):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % most for c in own}
    return {c: own.get(c - c % group, [])[: taken[c]] + turns[taken[c] :] for c, turns in own.items()}


def trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        found.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            len(children[node]), leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return found


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: r[:2])


@pytest.fixture(scope="module")
def chats():
    """Made-up chat turns: few wordings, so that many openings are shared; one conversation is long."""
    rng = random.Random(11)
    rows = []
    for conv in [*rng.sample(range(90), 60), 4093, 4101]:
        for turn in range(rng.choice([1, 2, 3, 7, 8, 9, 17, 20])):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["é", "yes", "", "tell me more"])))
    rows += [(200 + i, turn, "user", "again") for i in range(3) for turn in range(70)]
    rows += [(7, None, None, "late"), (7, None, "user", None), (7, 1, "user", "same turn"), (7, 1, "user", "same turn")]
    return rows


def test_trie_equals_brute_force(spark, chats):
    df = spark.createDataFrame(chats, SCHEMA).repartition(5).withColumn("place", F.lit("another column"))
    got = prefix_trie(shared_openings(ordered_turns(df))).collect()
    assert in_order(got) == in_order(trie(rebuilt(chats)))


def test_openings_can_leave_a_conversation_without_turns(spark):
    short = next(c for c in range(1, 99) if c % 5 and zlib.crc32(str(c).encode()) % 9 > 1)
    rows = [(short, 0, "user", "made up"), (200, 0, "user", "made up")]
    got = prefix_trie(shared_openings(ordered_turns(spark.createDataFrame(rows, SCHEMA)))).collect()
    assert in_order(got) == in_order(trie(rebuilt(rows)))


def test_ids_of_a_common_conversation_are_digested_in_order(spark):
    rows = [(c, 0, "user", "made up") for c in range(0, 30_000, 3)]
    turns = ordered_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert in_order(prefix_trie(turns).collect()) == in_order(trie({c: [("user", "made up")] for c, *_ in rows}))


def test_no_conversations(spark):
    rows = spark.createDataFrame([(None, 1, "user", "no id")], SCHEMA)
    assert prefix_trie(shared_openings(ordered_turns(rows))).count() == 0
