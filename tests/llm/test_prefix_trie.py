"""The conversation trie against brute force on small made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from care_density.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [other for other in below if not any(x[:-1] == other for x in members if x)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                  sum(len(x) == len(node) + 1 for x in below), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up turns: shared beginnings, copies, a long conversation and its long copy."""
    rng = random.Random(seed)
    out = {i: [(rng.choice(["user", ""]), rng.choice(["é", "hello", ""])) for _ in range(rng.randint(0, 5))]
           for i in range(60)}
    out |= {i: [("user", "same"), ("assistant", "thing")] for i in range(100, 140)}
    long = [("user", str(i)) for i in range(50)]
    return out | {200: long, 201: long[:-1] + [("user", "other")], 202: long}


@pytest.mark.parametrize("block_turns", [1_000_000, 20, 1])
def test_trie_equals_brute_force(spark, monkeypatch, block_turns):
    """Also where branches go on in other blocks."""
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block_turns)
    conversations = made_up(block_turns)
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)] + [(None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, TURNS).repartition(7).withColumn("path", F.lit(0))
    names = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(turns, names).collect()
    assert {tuple(r) for r in found} == brute_force(conversations)
    assert len(found) == len(brute_force(conversations))


def test_null_turn_comes_first_and_repeated_rows_stay(spark):
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (1, 0, "user", "b"), (2, 5, "user", "a")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert {tuple(r) for r in found} == brute_force(
        {1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "a")]})


def test_empty_table_has_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
