"""The prefix trie against a plain count of all prefixes; all conversations are made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from farelane.llm.prefix_trie import prefix_trie


def slow_trie(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    sums, rows = {}, set()
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        saved = (len(ids) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        sums[node] = sum(sums[b][0] for b in below[node]) or 1, saved + sum(sums[b][1] for b in below[node])
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(below[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string, depth string"


@pytest.mark.parametrize("max_paths", [1, 4, 1000])
def test_nodes_equal_a_plain_count(spark, max_paths):
    """Copies, conversations that begin another one, common openings and very different ones."""
    pick = random.Random(max_paths)
    turns = [("user", "Hi  there"), ("user", "Hi there"), ("assistant", "a b c"), ("", ""), ("system", "Be\tkind")]
    conversations = {k: tuple(pick.choice(turns[: pick.choice([1, 2, 5])]) for _ in range(pick.randint(1, 6))) for k in range(-20, 100)}
    conversations |= {k: conversations[0] for k in range(100, 130)}
    rows = [(k, i, role or None, text or None, "x", "y") for k, c in conversations.items() for i, (role, text) in enumerate(c)]
    pick.shuffle(rows)
    conversations |= {500: (), 501: ()}
    more = spark.createDataFrame([(500,), (501,), (None,)], "conv_id bigint")
    got = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", "y")], SCHEMA), more, max_paths).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == slow_trie(conversations)


def test_long_conversation_and_empty_table(spark):
    """Two conversations share an opening and one goes on for long; turns without a number come first."""
    rows = [(1, i, "user", f"{i}", "x", "y") for i in range(3000)] + [(2, 0, "user", "0", "x", "y"), (2, 1, "user", "1", "x", "y"), (2, None, "user", "0", "x", "y")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = slow_trie({1: tuple(("user", f"{i}") for i in range(3000)), 2: (("user", "0"), ("user", "0"), ("user", "1"))})
    assert {tuple(r) for r in prefix_trie(table).collect()} == want
    assert prefix_trie(table.limit(0)).count() == 0
