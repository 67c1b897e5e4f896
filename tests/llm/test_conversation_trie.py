"""The conversation trie against a plain version; all turns are made up for the tests."""

import hashlib
import random
import zlib

import pytest

from netlens.llm import conversation_trie


def plain_trie(rows):
    turns = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    rebuilt = {}
    for c, mine in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(own.get(c - c % 100, [])[:h] + mine[h:])
    members = {}
    for c, path in rebuilt.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(path))
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children),
                    sum(1 for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)),
                    sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed, convs):
    pick = random.Random(seed)
    rows = []
    for c in pick.sample(range(900), convs):
        for turn in range(pick.randint(1, 9)):
            role, text = pick.choice([("user", "a"), ("user", "bc"), ("assistant", "déf"), ("user", "")])
            rows.append((c, pick.choice([turn, turn, turn, None]), role, text))
    same = [(c, t, "user", "again and again") for c in range(1000, 1300) for t in range(7)]
    return rows + same + [(5, 0, None, None), (5, 0, None, None), (None, 1, "user", "x"), (7, 3, "user", "long " * 300_000)]


@pytest.mark.parametrize("seed,tree_bytes,list_chars", [(1, 1 << 22, 1 << 20), (2, 2000, 100), (3, 1, 1)])
def test_trie_equals_the_plain_version(spark, seed, tree_bytes, list_chars):
    rows = made_up(seed, 120)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    lists = conversation_trie.forked(conversation_trie.turn_lists(turns))
    # Small tables would end up in one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = conversation_trie.prefix_trie(lists, tree_bytes, list_chars).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, got), key=str) == plain_trie(rows)


def test_wide_nodes_and_no_rows(spark):
    rows = [(c, 0, "user", str(c)) for c in range(2000)]
    schema = "conv_id bigint, turn bigint, role string, text string, depth string"
    turns = spark.createDataFrame([(*r, "x") for r in rows], schema)
    got = conversation_trie.prefix_trie(conversation_trie.turn_lists(turns))
    assert got.where("depth = 0").select("n_convs", "n_children", "n_leaves").first() == (2000, 2000, 2000)
    assert got.count() == 2001
    assert conversation_trie.prefix_trie(conversation_trie.turn_lists(turns.limit(0))).count() == 0
