"""Boilerplate lines equal an exact count of the sites that carry each line."""

import random
import re

from packledger.llm.boilerplate_lines import LEAST_SITES, line_places, remove_boilerplate

from odd_rows import no_documents, odd_documents

SCHEMA = "doc_id bigint, text string, source string, note string"


def searched(documents):
    sites, first, seen = {}, {}, set()
    for key, text, site, _ in sorted(documents):
        if text in seen:
            continue
        seen.add(text)
        for line in {line.strip(" \t\r") for line in text.split("\n")} - {""}:
            sites.setdefault(line, set()).add(site)
            first.setdefault(line, key)
    gone = {line for line, where in sites.items() if len(where) >= LEAST_SITES}
    return {
        key: "\n".join(line for line in text.split("\n") if line.strip(" \t\r") not in gone or first[line.strip(" \t\r")] == key)
        for key, text, _, _ in documents
    }


def test_equals_exact_counts_around_the_threshold(spark):
    random.seed(6)
    documents, key = [], 0
    for spread in [*range(LEAST_SITES - 3, LEAST_SITES + 4), 40]:
        for site in range(spread):
            for _ in range(2):  # two documents of one site count once
                lines = [f"own {key}", f"shared on {spread} sites ", "", f"\tshared on {spread} sites"][: random.randint(2, 4)]
                documents.append((key, "\n".join(lines), f"site{site}", "x"))
                key += 1
    copied = "a press release\nthat everybody prints"
    documents += [(1000 + at, copied, f"site{at}", "x") for at in range(30)]
    documents += [(at - 30, "a copied page\nshared on 40 sites", f"site{at}", "x") for at in range(30)]  # only the first keeps the line
    random.shuffle(documents)
    rows = remove_boilerplate(spark.createDataFrame(documents, SCHEMA))
    assert rows.columns == ["doc_id", "text", "source", "note"]
    assert {row["doc_id"]: row["text"] for row in rows.collect()} == searched(documents)


def test_odd_rows_and_empty_table(spark):
    order = lambda frame: sorted(map(repr, frame.collect()))
    odd = odd_documents(spark)
    assert order(remove_boilerplate(odd)) == order(odd)
    assert remove_boilerplate(no_documents(spark)).collect() == []


def test_only_hashes_are_moved_to_count_lines(spark, capsys):
    rows = [(at, f"line {at}\nshared", f"site{at}", "x") for at in range(20)]
    places = line_places(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", "source")
    places.explain("formatted")
    moved = re.findall(r"\) Exchange\s*\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not any("text#" in columns for columns in moved)
    assert places.count() == 40
