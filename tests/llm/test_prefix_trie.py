"""The trie of conversation beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from macrolake.llm.prefix_trie import conversation_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    saved, leaves, out = {}, {}, {}
    for start in sorted(members, key=len, reverse=True):
        words = len(start[-1][1].split()) if start else 0
        saved[start] = (len(members[start]) - 1) * words + sum(saved[k] for k in children[start])
        leaves[start] = sum(leaves[k] for k in children[start]) or 1
        ends = ",".join(str(c) for c in sorted(members[start]) if len(conversations[c]) == len(start))
        out[min(members[start]), len(start)] = (
            min(members[start[:-1]]) if start else None, len(members[start]), len(children[start]),
            leaves[start], saved[start], hashlib.sha256(ends.encode()).hexdigest())
    return out


def _check(spark, conversations):
    rows = [(c, turns, "clash") for c, turns in conversations.items()]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == _plain(conversations)


@pytest.mark.parametrize("longest", [1, 6, 17])
def test_trie_equals_one_built_turn_by_turn(spark, longest):
    # Made-up turns from a small stock, so that many beginnings are shared.
    rng = random.Random(longest)
    stock = [("user", "hello there"), ("user", ""), ("", "one two three")]
    conversations = {}
    for c in range(120):
        turns = list(conversations[rng.randrange(c)][:rng.randint(0, longest)]) if c and rng.random() < 0.6 else []
        conversations[c * 7 % 121] = conversations.get(c * 7 % 121) or turns + [
            rng.choice(stock) for _ in range(rng.randint(0, longest - len(turns)))]
        conversations.setdefault(c, [])
    _check(spark, conversations)


def test_conversations_without_turns_and_empty_tables(spark):
    _check(spark, {5: [], 9: []})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_ordered_and_nulls_are_empty(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "x"), (1, 1, "user", None), (1, 2, "user", "a"), (1, 2, "user", "a")]
    turns = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert [tuple(t) for t in turns.first().turns] == [("", "x"), ("user", ""), ("user", "a"), ("user", "a"), ("user", "b")]
