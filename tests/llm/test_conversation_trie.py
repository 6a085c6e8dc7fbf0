"""The prefix tree of conversations against one built turn by turn. All turns are made up for the tests."""

import hashlib
import random

import pytest

from tributary.llm.conversation_trie import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, shard string"


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Brute force: every prefix with its members, then sums over its extensions."""
    members: dict[tuple, list[int]] = {(): []}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in below}
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(prefix))
        found.append((
            min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children[prefix]),
            sum(not children[p] for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda r: (r[1], r[0]))


def found_tree(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("seed", range(3))
def test_tree_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    # Ids spread over several shards, some negative; many conversations are copies or begin alike.
    ids = rng.sample(range(-1500, 6000), 60)
    conversations = {
        c: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "bé", "c" * 9])) for _ in range(rng.choice([1, 2, 2, 3, 9]))]
        for c in ids[:40]}
    conversations |= {c: conversations[ids[rng.randrange(3)]] for c in ids[40:55]} | {c: [] for c in ids[55:]}
    rows = [(c, k, role, text, 1, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    named = spark.createDataFrame([(c,) for c in ids], "conv_id long")
    assert found_tree(prefix_tree(turns, named)) == tree_of(conversations)


def test_odd_rows(spark):
    rows = [(1, 5, None, "b", 0, ""), (1, None, "", "a", 0, ""), (2, 1, "", "a", 0, ""), (2, 1, "", "a", 0, ""),
            (None, 1, "user", "lost", 0, ""), (3, 1, "", None, 0, "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found_tree(prefix_tree(turns)) == tree_of({1: [("", "a"), ("", "b")], 2: [("", "a")] * 2, 3: [("", "")]})
    assert prefix_tree(turns.limit(0)).count() == 0


def test_long_conversation_and_its_copy(spark):
    turns = [(c, k, "user", f"turn {k}", 0, "") for c in (7, 9000) for k in range(3000)]
    nodes = found_tree(prefix_tree(spark.createDataFrame(turns, SCHEMA)))
    assert len(nodes) == 3001 and {n[3] for n in nodes} == {2} and {n[5] for n in nodes} == {1}
    assert nodes[0][6] == sum(len(t[3]) for t in turns) // 2
