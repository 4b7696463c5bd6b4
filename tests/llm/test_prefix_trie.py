"""The trie equals one built from all openings at once, however the rows are cut into shards.

All turns here are made up for the test.
"""

import random
from hashlib import sha256

import pytest

from packledger.llm.prefix_trie import conversation_paths, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, path string, bone int"


def built(turns):
    conversations = {}
    for conversation, turn, role, text, *_ in turns:
        if conversation is not None:
            conversations.setdefault(conversation, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {key: [(role, text) for *_, role, text in sorted(own)] for key, own in conversations.items()}
    nodes = {}
    for key, path in paths.items():
        for depth in range(len(path) + 1):
            nodes.setdefault(tuple(path[:depth]), []).append(key)
    rows = []
    for node, members in nodes.items():
        below = [other for other in nodes if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        childless = [other for other in below if not any(len(x) == len(other) + 1 and x[: len(other)] == other for x in below)]
        saved = sum((len(nodes[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(map(str, sorted(key for key in members if len(paths[key]) == len(node))))
        parent = min(nodes[node[:-1]]) if node else None
        rows.append((min(members), len(node), parent, len(members), len(children), len(childless), saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(params=["false", "true"])
def cut(spark, request):
    """Many small shards, or as few as adaptive execution finds enough."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    yield
    spark.conf.set(name, before)
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_trie_equals_all_openings_at_once(spark, cut):
    random.seed(8)
    turns = []
    for key in range(160):
        if key % 3 == 0:  # one common conversation, and many that go on from it
            own = ["hello", "how are you?", "fine"] + (["and then"] * (key % 4) if key % 2 else [])
        else:
            own = [random.choice(["a", "bb", "é😀", ""]) for _ in range(random.randint(1, 6))]
        turns += [(key, at, "user" if at % 2 == 0 else "assistant", text, "x", 1) for at, text in enumerate(own)]
    turns += [(500, None, "user", "first", "x", 1), (500, 0, None, None, "x", 1), (500, 0, None, None, "x", 1), (500, 0, "user", "tie", "x", 1), (None, 0, "user", "lost", "x", 1)]
    random.shuffle(turns)
    found = prefix_trie(spark, conversation_paths(spark.createDataFrame(turns, TURNS))).collect()
    # Turns that repeat a number follow each other by the hash of role and text.
    assert sorted(map(tuple, (row for row in found if row["conv_id"] != 500)), key=str) == [row for row in built(turns) if row[0] != 500]
    assert [row["n_convs"] for row in found if row["conv_id"] == 500] == [1] * 4


def test_turnless_and_missing_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(spark, conversation_paths(empty)).collect() == []
    paths = spark.createDataFrame([(4, None), (3, [])], "conv_id bigint, path array<struct<key string, size bigint>>")
    assert [tuple(row) for row in prefix_trie(spark, paths).collect()] == [(3, 0, None, 2, 0, 1, 0, sha256(b"3,4").hexdigest())]
