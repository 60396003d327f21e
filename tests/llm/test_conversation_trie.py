"""The conversation trie against building every conversation in memory. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from shelfline.llm import conversation_trie as trie

TURNS = "conv_id long, turn int, role string, text string, depth int, print string, value string"


def plain_trie(turns, forks):
    stored = defaultdict(list)
    for conv, turn, role, text in sorted(((c, t, r or "", x or "") for c, t, r, x in turns if c is not None),
                                         key=lambda r: (r[0], r[1] is not None, r[1] or 0, *r[2:])):
        stored[conv].append((role, text))
    nodes, children = defaultdict(list), defaultdict(int)
    for conv in list(stored):
        base, head = forks.get(conv, (None, 0))
        whole = tuple(stored.get(base, [])[:head] + stored[conv][head:])
        for depth in range(len(whole) + 1):
            if not nodes[whole[:depth]] and depth:
                children[whole[:depth - 1]] += 1
            nodes[whole[:depth]].append((conv, depth == len(whole)))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(nodes[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = {n: ",".join(str(c) for c, end in sorted(m) if end) for n, m in nodes.items()}
    return sorted((min(m)[0], len(n), min(nodes[n[:-1]])[0] if n else None, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in nodes.items())


def built(spark, turns, forks):
    rows = spark.createDataFrame([(*t, 0, "x", "y") for t in turns], TURNS)
    links = spark.createDataFrame([(c, b, h) for c, (b, h) in forks.items()], "conv_id long, base_id long, head int")
    return sorted(tuple(r) for r in trie.conversation_trie(rows, links).collect())


def conversations():
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} of {c % 3 if t < 2 else c % 7}") for c in range(40) for t in range(c % 6)]
    turns += [(50, None, None, None), (50, 1, "user", "b"), (50, 1, "user", "a"), (50, 1, "user", "a"), (None, 0, "user", "nobody's"),
              (51, 0, "", ""), (52, 0, "user", "a b " * 20_000), (53, 0, "user", "a b " * 20_000), (-7, 0, "user", "turn 0 of 1")]
    return turns


def test_trie_matches_building_conversations(spark):
    # Heads that are whole, cut short, of absent conversations and of the conversation itself.
    forks = {c: (c - c % 10, c % 4) for c in range(40) if c % 5} | {50: (99, 2), 51: (5, 3), 30: (30, 2), 77: (1, 1)}
    assert built(spark, conversations(), forks) == plain_trie(conversations(), forks)


def test_conversation_longer_than_a_task(spark):
    long = [(1, t, "user", f"part {t % 10}") for t in range(3000)]
    turns = long + [(2, *t[1:]) for t in long[:2000]] + [(3, t, "user", f"other {t}") for t in range(5)]
    forks = {3: (1, 3), 2: (3, 2)}
    assert built(spark, turns, forks) == plain_trie(turns, forks)


def test_equal_fingerprints_of_different_sequences_are_noticed(spark, monkeypatch):
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    good = trie.FACTORS[0]
    monkeypatch.setattr(trie, "FACTORS", [1, good])  # with factor 1 the order of turns does not count
    assert built(spark, turns, {}) == plain_trie(turns, {})
    monkeypatch.setattr(trie, "FACTORS", [1])
    with pytest.raises(RuntimeError):
        built(spark, turns, {})


def test_no_turns_give_no_nodes(spark):
    assert built(spark, [], {}) == []
