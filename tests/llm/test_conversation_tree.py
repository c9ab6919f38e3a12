"""The prefix tree of conversations against one built from plain tuples."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from retailstar.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations):
    """conversations: {conv_id: [(role, text), ...]}"""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    ends = {node: ",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(node)))) for node, m in members.items()}
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, m in members.items())


def found_tree(turns, conversations=None):
    rows = conversation_tree.prefix_tree(turns, conversations).collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_tokens, r.ends_sha256) for r in rows)


@pytest.mark.parametrize("block", [1 << 18, 40, 1])
def test_tree_matches_plain_one_for_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_tree, "BLOCK_TURNS", block)
    draw = random.Random(5)
    # Made-up chats: most start alike, many are equal, some are empty.
    chats = {c: [(draw.choice(["user", ""]), draw.choice(["hi", "hi there", ""])) for _ in range(draw.choice([0, 1, 2, 3, 5]))]
             if c % 3 else [("user", "hello to you")] * (c % 4) for c in range(0, 180, 1)}
    rows = [(c, t, role or None, text or None, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation", "x")]
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert found_tree(spark.createDataFrame(rows, SCHEMA), ids) == plain_tree(chats)


def test_odd_turns(spark):
    assert found_tree(spark.createDataFrame([], SCHEMA)) == []
    long = "word " * 200_000
    rows = [(7, None, "user", long, ""), (7, 1, None, None, ""), (8, 5, "user", long, ""), (8, 5, "user", long, "")]
    turns = {7: [("user", long), ("", "")], 8: [("user", long), ("user", long)]}
    assert found_tree(spark.createDataFrame(rows, SCHEMA)) == plain_tree(turns)
