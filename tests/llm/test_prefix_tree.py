"""The tree of conversation beginnings, against one built in plain dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from relstrength.llm.prefix_tree import prefix_tree


def plain_tree(conversations):
    """All columns of the tree of ``conversations`` ({id: [(role, text)]}), by its definition."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[: len(m)] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(m) == len(node) + 1 for m in below)
        out.add((min(ids), len(node), parent, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("partitions", ["1", "7", "40"])
def test_every_node_at_any_number_of_shards(spark, partitions):
    """Made-up chats with many copies, shared beginnings, turnless and very long ones."""
    pick = random.Random(6)
    said = [("user", "hé"), ("user", ""), ("bot", "yes, of course"), ("", "🎉🎉")]
    chats = {c: [pick.choice(said) for _ in range(pick.randrange(5))] for c in range(100)}
    chats |= {c: said[:3] for c in range(100, 160)} | {c: [] for c in range(160, 165)}
    chats |= {170: said * 10, 171: said * 10, 172: [*said * 9, said[0]]}
    rows = [(c, t, role or None, text or None, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, t if t else None, role, text, x) for c, t, role, text, x in rows] + [(None, 1, "user", "lost", "x")]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [tuple(r) for r in prefix_tree(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long")).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == len(set(found)) and set(found) == plain_tree(chats)


def test_an_empty_table_has_no_nodes(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
