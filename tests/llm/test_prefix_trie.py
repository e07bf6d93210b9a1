"""Prefix trie of conversations against sets of prefixes; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from riskloom.llm import prefix_trie


def expected_nodes(conversations):
    """Node rows from every prefix of every conversation (id -> list of (role, text))."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items()}


def _conversations():
    rng = random.Random(11)
    turns = [("user", "hi"), ("assistant", "Hello!"), ("user", ""), ("", ""), ("user", "über 漢字"), ("system", "hi"), ("use", "rhi")]
    made = {k * 7 % 1009: [rng.choice(turns[:3] if depth < 2 else turns) for depth in range(rng.choice([0, 1, 2, 3, 5, 9]))]
            for k in range(400)}
    made |= {2000: turns[:1] * 300, 2001: turns[:1] * 300 + turns[1:2], 2002: turns[:1] * 299}
    made |= {k: turns[:4] for k in range(3000, 3100)}
    return made


@pytest.mark.parametrize("trie_steps", [200_000, 1])  # all in one trie, or as many tries as there can be
def test_nodes_match_sets_of_prefixes(spark, monkeypatch, trie_steps):
    monkeypatch.setattr(prefix_trie, "TRIE_STEPS", trie_steps)
    conversations = _conversations()
    rows = [(c, at if at else None, role or None, text or None, 1) for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 1))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_nodes(table, ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected_nodes(conversations)


def test_turns_that_share_a_number_and_repeated_rows(spark):
    rows = [(5, 1, "user", "b"), (5, 1, "user", "a"), (5, 1, "user", "a"), (6, None, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    expected = expected_nodes({5: [("user", "a"), ("user", "a"), ("user", "b")], 6: [("user", "a")]})
    assert set(map(tuple, prefix_trie.prefix_nodes(table).collect())) == expected


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_nodes(table).count() == 0


def test_double_array_finds_its_sequences_alone():
    rng = random.Random(2)
    sequences = sorted({tuple(rng.randrange(50) for _ in range(rng.randint(0, 5))) for _ in range(500)})
    trie = prefix_trie.DoubleArrayTrie([list(s) for s in sequences])
    ways = [tuple(trie.walk(list(s))) for s in sequences]
    assert len({way[-1] for way in ways}) == len(sequences)
    assert len(trie.nodes) == len(set(trie.nodes)) == len({s[:k] for s in sequences for k in range(len(s) + 1)})
    with pytest.raises(KeyError):
        list(trie.walk([51]))
