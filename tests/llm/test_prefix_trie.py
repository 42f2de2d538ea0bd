"""The prefix trie against one that is built with plain dictionaries."""

import hashlib
import random

import pandas as pd

from pitwall.llm import prefix_trie as trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(o[:-1] == other for o in members if o)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                  saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def report(spark, rows, conversations=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, source string")
    ids = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return [tuple(r) for r in trie.trie_report(turns, ids).collect()]


def test_equals_a_plain_trie(spark, monkeypatch):
    # Made-up conversations over few texts, so that many begin alike; small shards.
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", 16)
    rng = random.Random(5)
    words = ["", "yes", "no", "größer", "𝒳 y"]
    made = {c: [(rng.choice(["user", ""]), rng.choice(words)) for _ in range(rng.choice([0, 1, 2, 3, 3, 4, 6]))]
            for c in rng.sample(range(-50, 5000), 150)}
    made[7000] = [("user", "yes")] * 300
    made[7001] = [("user", "yes")] * 299
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in made.items()
            for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = report(spark, rows + [(None, 1, "user", "lost", "x")], made)
    assert len(found) == len(set(found)) and set(found) == expected(made)


def test_turns_may_arrive_in_many_small_frames():
    conversations = {1: "abc", 2: "abd", 3: "ab", 4: ""}
    rows = sorted((0, p, c, t.encode(), 1 if p else 0) for c, text in conversations.items() for p, t in enumerate(" " + text))
    frames = [pd.DataFrame([r], columns=["shard", "position", "conv_id", "turn", "n_chars"]) for r in rows]
    found = pd.concat(trie.shard_nodes(iter(frames)))
    assert sorted((d, m.tolist(), e.tolist()) for d, m, e in zip(found.depth, found.members, found.ends)) == [
        (0, [1, 2, 3, 4], [4]), (1, [1, 2, 3], []), (2, [1, 2, 3], [3]), (3, [1], [1]), (3, [2], [2])]


def test_empty_table_has_no_nodes_and_a_long_list_is_digested_in_pieces(spark):
    assert report(spark, []) == []
    ends = spark.range(30000).selectExpr("cast('a' as binary) node", "id conv_id").repartition(7)
    whole = hashlib.sha256(",".join(map(str, range(30000))).encode()).hexdigest()
    assert [r.ends_sha256 for r in trie.list_digests(ends).collect()] == [whole]
