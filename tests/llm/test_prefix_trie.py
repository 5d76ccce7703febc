import hashlib
from collections import defaultdict

import pytest

from deedframe.llm.prefix_trie import SpillingQueue, conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    """All beginnings by brute force, from ``{id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)

    def below(node):
        return [n for n in members if n[: len(node)] == node]

    rows = set()
    for node, convs in members.items():
        children = [n for n in below(node) if len(n) == len(node) + 1]
        leaves = [n for n in below(node) if not any(m[:-1] == n for m in below(n) if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below(node) if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return rows


# Made-up turns: shared beginnings, whole copies, empty texts and a conversation within another.
def made_up():
    hello, answer = ("user", "hello"), ("assistant", "answer é")
    found = {n: [hello, answer, ("user", f"question {n % 3}")] for n in range(30)}
    found |= {n: [hello] for n in range(30, 45)}
    found |= {n: [hello, answer] * 9 + [("user", "x" * n)] for n in range(45, 50)}
    found |= {60: [("user", "")], 61: [("", "")], 62: [("assistant", "hello")], 9000: [hello], 70: []}
    return found


@pytest.mark.parametrize("shard_size", [4096, 3, 1])
def test_matches_brute_force(spark, shard_size):
    conversations = made_up()
    rows = [(c, i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    trie = conversation_trie(turns, ids, shard_size)
    got = [tuple(r) for r in trie.collect()]
    assert trie.columns == COLUMNS
    assert len(got) == len(set(got)) and set(got) == expected(conversations)


def test_orders_turns_by_number_role_and_text(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 2, "b", "z"), (1, 2, "b", "a"), (1, None, "c", "n"), (1, 2, "a", "z"), (1, 2, "a", "z"), (None, 1, "a", "a")]
    got = {tuple(r) for r in conversation_trie(spark.createDataFrame(rows, schema)).collect()}
    assert got == expected({1: [("c", "n"), ("a", "z"), ("a", "z"), ("b", "a"), ("b", "z")]})


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


@pytest.mark.parametrize("limit", [1, 3, 100])
def test_queue_returns_spilled_items_in_order(limit):
    queue = SpillingQueue(limit)
    items = [(n * 7 % 10, n) for n in range(50)]
    for item in items:
        queue.push(item)
    for address in range(10):
        assert sorted(queue.take((address,))) == [i for i in sorted(items) if i[0] == address]
    assert not queue.held and not queue.runs
