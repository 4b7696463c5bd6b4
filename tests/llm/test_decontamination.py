"""Benchmark contamination equals a search for every window at every place."""

import random
import re

import pytest

from packledger.llm.decontamination import WINDOW, contamination

from odd_rows import no_documents, odd_documents

ITEMS = "item_id string, text string"


def words(text):
    lower = "".join(sign.lower() if "A" <= sign <= "Z" else sign for sign in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def searched(documents, items):
    windows = {}
    for item, text in items:
        own = words(text)
        for start in range(max(1, len(own) - WINDOW + 1)) if own else ():
            windows.setdefault(tuple(own[start : start + WINDOW]), set()).add(item)
    found = {}
    for key, text in documents:
        own, hit, named = words(text), set(), set()
        for window, its in windows.items():
            for start in range(len(own) - len(window) + 1):
                if tuple(own[start : start + len(window)]) == window:
                    hit |= set(range(start, start + len(window)))
                    named |= its
        found[key] = (len(own), len(hit), sorted(item for item in named if item is not None))
    return found


def result(documents, items):
    return {row["doc_id"]: (row["n_words"], row["n_hit"], row["items"]) for row in contamination(documents, items).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_search_on_few_words(spark, seed):
    """A vocabulary of three words makes overlaps, repeats and near misses common."""
    random.seed(seed)

    def text(most):
        return random.choice([" ", ", ", "\n"]).join(random.choices(["Ab", "b1", "é"], k=random.randint(0, most)))

    documents = [(at, text(120)) for at in range(60)] + [(60, None), (61, "")]
    items = [(f"i{at}", text(16)) for at in range(25)] + [("none", None), (None, "ab b1 ab b1"), ("one", "É"), ("two", "zz é")]
    items += [("planted", " ".join(f"w{n}" for n in range(30)))]
    documents += [(62, "start " + " ".join(f"W{n}" for n in range(5, 22)) + " end"), (63, " ".join(f"w{n}" for n in range(9)))]
    found = result(spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame(items, ITEMS))
    assert found == searched(documents, items)
    assert found[62][1] == 17 and found[63][1] == 0


def test_odd_rows_and_empty_tables(spark):
    items = spark.createDataFrame([("a", "same TEXT"), ("b", None)], ITEMS)
    rows = contamination(odd_documents(spark), items).collect()
    assert len(rows) == odd_documents(spark).count()
    assert {row["doc_id"] for row in rows if row["n_hit"]} == {8, 9}
    assert contamination(no_documents(spark), items).collect() == []
    assert all(row["n_hit"] == 0 for row in contamination(odd_documents(spark), items.where("false")).collect())
