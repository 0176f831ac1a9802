"""The prefix trie against a dictionary of all openings."""

import random

import pytest
from pyspark.sql import functions as F

from rollbook.llm import conversation_trie

ROWS = "conv_id long, turn long, role string, text string, end_key string"


def brute_nodes(conversations):
    """{opening: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved)}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)

    def below(p):
        return [q for q in members if q[:len(p)] == p]

    return {p: (min(m), len(p), min(members[p[:-1]]) if p else None, len(m),
                sum(len(q) == len(p) + 1 for q in below(p)),
                sum(not any(r[:len(q)] == q and len(r) > len(q) for r in below(q)) for q in below(p)),
                sum((len(members[q]) - 1) * len(q[-1][1]) for q in below(p) if q))
            for p, m in members.items()}


def made_up_chats(seed):
    """Made-up chats with shared openings, equal chats, and a long one."""
    rng = random.Random(seed)
    said = [("user", "hi"), ("user", "hello there"), ("assistant", "hi"), ("", "ünï"), ("user", "")]
    chats = {c: [rng.choice(said[:2 + c % 4]) for _ in range(rng.randrange(1, 7))] for c in range(80)}
    chats |= {c: chats[7] for c in range(100, 140)}
    return chats | {200: [said[0]] * 150, 201: [said[0]] * 149 + [said[1]]}


def rows_of(chats):
    return [(c, None if i == 0 else i, role or None, text or None, "own")
            for c, turns in chats.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("turns_per_shard", [7, 60, 100_000])
def test_nodes_match_brute_force(spark, turns_per_shard):
    chats = made_up_chats(turns_per_shard)
    rows = spark.createDataFrame(rows_of(chats), ROWS).repartition(5)
    sequences = conversation_trie.turn_sequences(rows)
    got = conversation_trie.prefix_nodes(sequences, turns_per_shard).collect()
    assert sorted(tuple(r)[:7] for r in got if r.depth) == sorted(
        n for p, n in brute_nodes(chats).items() if p)
    assert [tuple(r)[:7] for r in got if not r.depth] == [brute_nodes(chats)[()]]
    ends = {r.end_key for r in sequences.select(conversation_trie.end_key(F.col("turns")).alias("end_key")).collect()}
    assert {r.end_key for r in got if r.end_key} == ends and len(ends) == len(set(map(tuple, chats.values())))


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "b", "x", ""), (1, None, "z", "first", ""), (1, 2, "a", "y", ""), (1, 2, "a", "y", ""),
            (None, 1, "a", "lost", "")]
    got = conversation_trie.turn_sequences(spark.createDataFrame(rows, ROWS)).collect()
    keys = spark.createDataFrame([("z", "first"), ("a", "y"), ("b", "x"), ("", "bx"), (None, "bx")], "r string, t string") \
        .select(conversation_trie.turn_key(F.col("r"), F.col("t"))).collect()
    first, y, x, joined, same = (k[0] for k in keys)
    assert [t.key for t in got[0].turns] == [first, y, y, x] and len(got) == 1
    assert joined == same != x


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([], ROWS)
    assert conversation_trie.prefix_nodes(conversation_trie.turn_sequences(empty)).count() == 0
    silent = spark.createDataFrame([(4, []), (3, [])], "conv_id long, turns array<struct<key string, chars int>>")
    assert tuple(conversation_trie.prefix_nodes(silent).first())[:7] == (3, 0, None, 2, 0, 1, 0)
