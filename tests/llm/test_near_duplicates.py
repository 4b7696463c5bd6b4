"""Near-duplicate classes equal the connected pairs of an exact comparison of all texts."""

import random
from collections import Counter

import numpy as np

from packledger.llm.near_duplicates import SHINGLE, SIMILARITY, connected_components, dart_signature, near_duplicate_classes, without_near_copies

from odd_rows import no_documents, odd_documents


def searched(documents):
    """The smallest id that each text reaches over pairs of enough similarity."""
    sets = {}
    for key, text in documents:
        own = (text or "").lower().split()
        sets[key] = Counter(tuple(own[at : at + SHINGLE]) for at in range(max(1, len(own) - SHINGLE + 1)) if own)
    top = {key: key for key in sets}

    def root(key):
        while top[key] != key:
            key = top[key]
        return key

    for a in sets:
        for b in sets:
            both = (sets[a] & sets[b]).total()
            if a < b and both and both >= SIMILARITY * (sets[a] | sets[b]).total():
                low, high = sorted((root(a), root(b)))
                top[high] = low
    return {key: root(key) for key in sets}


def test_classes_equal_an_exact_comparison(spark):
    """Similarities are kept clear of the limit, where chance decides whether two texts meet."""
    random.seed(4)
    word = lambda: f"w{random.randint(0, 5000)}"
    documents, key = [], 100
    for size in (1, 3, 8, 60, 200, 400):
        for copies in (1, 2, 6, 40):
            base = [word() for _ in range(size)]
            for _ in range(copies):
                own = list(base)
                for _ in range(size // 150):
                    own[random.randrange(size)] = word()
                documents.append((key, " ".join(own).upper() if random.random() < 0.2 else "  ".join(own)))
                key += 1
    documents += [(5, None), (6, ""), (7, "?"), (8, documents[40][1])]
    random.shuffle(documents)
    rows = near_duplicate_classes(spark, spark.createDataFrame(documents, "doc_id bigint, text string")).collect()
    assert {row["doc_id"]: row["class_id"] for row in rows} == searched(documents)


def test_signatures_agree_as_often_as_the_weighted_sets():
    random.seed(1)
    elements = np.arange(1, 401, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    left = np.random.default_rng(1).integers(1, 5, 400).astype(float)
    right = np.where(np.arange(400) % 5 == 0, left + 2.5, left)
    true = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    same = np.mean(dart_signature(elements, left, 4096) == dart_signature(elements, right, 4096))
    assert abs(same - true) < 0.03


def test_components_of_a_chain_and_a_hub(spark):
    links = [(at, at + 1) for at in range(100, 160)] + [(7, at) for at in range(1000, 1300)] + [(3, 3)]
    found = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert all(found.get(at, at) == 100 for at in range(100, 161))
    assert all(found[at] == 7 for at in range(1000, 1300))


def test_odd_rows_and_empty_table(spark):
    rows = near_duplicate_classes(spark, odd_documents(spark)).collect()
    assert len(rows) == odd_documents(spark).count()
    classes = {row["doc_id"]: row["class_id"] for row in rows}
    assert classes == {None: None, 0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 8}
    assert near_duplicate_classes(spark, no_documents(spark)).collect() == []


def test_pairs_near_the_limit_are_found_in_large_groups(spark):
    """At least nine of ten pairs from the limit up, in groups whose pairs lie on both sides of it."""
    random.seed(6)
    documents = []
    for group, edits in ((250, 3), (250, 6), (40, 6), (12, 5), (5, 5)):
        base = [f"w{random.randint(0, 9000)}" for _ in range(260)]
        for _ in range(group):
            own = list(base)
            for at in random.sample(range(260), random.randint(1, edits)):
                own[at] = f"w{random.randint(0, 9000)}"
            documents.append((len(documents), " ".join(own)))
    classes = {row["doc_id"]: row["class_id"] for row in near_duplicate_classes(spark, spark.createDataFrame(documents, "doc_id bigint, text string")).collect()}
    sets = [set(zip(*[text.split()[at:] for at in range(SHINGLE)])) for _, text in documents]
    near = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) >= SIMILARITY * len(sets[a] | sets[b])]
    assert len(near) > 10_000
    assert sum(classes[a] == classes[b] for a, b in near) >= 0.9 * len(near)


def test_no_near_copy_is_lost_in_a_large_group_of_looser_copies(spark):
    """Most pairs of a group lie just below the limit, so that few of its texts are close to the most central one."""
    random.seed(12)
    documents = []
    for group, edits in ((120, 3), (60, 4), (60, 4), (30, 3)):
        base = [f"w{random.randint(0, 9000)}" for _ in range(260)]
        for _ in range(group):
            own = list(base)
            for at in random.sample(range(260), edits):
                own[at] = f"w{random.randint(0, 9000)}"
            documents.append((len(documents), " ".join(own)))
    rows = near_duplicate_classes(spark, spark.createDataFrame(documents, "doc_id bigint, text string")).collect()
    assert {row["doc_id"]: row["class_id"] for row in rows} == searched(documents)


def test_rows_that_repeat_an_id_with_another_text_keep_both(spark):
    rows = [(3, "one two three four five six"), (5, "one two three four five six"), (5, "quite another text with seven words"), (9, "a third text of just six")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, near_duplicate_classes(spark, frame).collect())) == [(3, 3), (5, 3), (5, 5), (9, 9)]
    assert sorted(map(tuple, without_near_copies(spark, frame).collect())) == [rows[0], rows[2], rows[3]]
