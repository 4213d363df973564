"""The prefix trie against a brute-force version.  All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from seekframe.llm import trie

TURNS = "conv_id bigint, turn bigint, role string, text string, place string, node int"


def brute_force(rows, ids=()):
    said = {i: [] for i in ids}
    for c, turn, role, text in rows:
        if c is not None:
            said.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(x[2:] for x in sorted(v)) for c, v in said.items()}
    members = {}
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    children, leaves, total = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        n = children.setdefault(node, 0)
        leaves[node] = leaves.get(node, 0) or 1
        total[node] = total.get(node, 0) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        if node:
            up = node[:-1]
            children[up] = children.get(up, 0) + 1
            leaves[up] = leaves.get(up, 0) + leaves[node]
            total[up] = total.get(up, 0) + total[node]
    ends = {node: ",".join(str(c) for c in sorted(m) if said[c] == node) for node, m in members.items()}
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -9, len(m), children[node], leaves[node], total[node], hashlib.sha256(ends[node].encode()).hexdigest())
        for node, m in members.items())


def found(tree):
    return sorted(tuple(-9 if x is None else x for x in r) for r in tree.collect())


def extended(spark, rows):
    return spark.createDataFrame([(*r, "p", 0) for r in rows], TURNS)


def test_tree_equals_brute_force(spark):
    draw, rows = random.Random(3), []
    for c in range(150):
        rows += [(c * 3, t, draw.choice(["user", "assistant", None]), "x" * draw.randrange(3)) for t in range(draw.randrange(1, 7))]
    rows += [(7, None, "user", None), (7, None, None, "b"), (7, 2, "user", "twice"), (7, 2, "user", "twice"), (None, 1, "user", "lost")]
    got = trie.prefix_tree(extended(spark, rows).repartition(5), spark.createDataFrame([(7,), (1000,), (1000,), (None,)], "conv_id bigint"))
    assert found(got) == brute_force(rows, (7, 1000))


@pytest.mark.parametrize("length", [1, 2, 300])
def test_long_chains_with_branches(spark, length):
    rows = [(c, t, "user", f"turn {t}" if t < length - 10 * c else f"{c} {t}") for c in range(4) for t in range(length)]
    assert found(trie.prefix_tree(extended(spark, rows))) == brute_force(rows)


def test_a_conversation_over_many_tasks(spark):
    rows = [(5, t, "user", str(t % 7)) for t in range(400)] + [(6, t, "user", str(t % 7)) for t in range(390)] + [(1, 0, "user", "a")]
    turns = trie.ordered_turns(extended(spark, rows)).collect()
    by_place = {(r.conv_id, r.place): r for r in turns}
    assert len(by_place) == len(rows) == len(turns)
    assert all(by_place[c, t + 1].text == text for c, t, _, text in rows)
    assert all(by_place[5, t].node == by_place[6, t].node and by_place[5, t + 1].parent == by_place[6, t].node for t in range(1, 391))
    assert len({r.node for r in turns}) == 401


def test_no_conversations(spark):
    assert trie.prefix_tree(extended(spark, [(1, 1, "a", "b")]).limit(0)).count() == 0
