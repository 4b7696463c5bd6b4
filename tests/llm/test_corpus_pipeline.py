"""The stages take effect one after the other, on rows made up for the test."""

import random

import pytest

import corpus_pipeline
from packledger.llm.near_duplicates import near_duplicate_classes

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture
def folder(spark, tmp_path):
    random.seed(12)
    common = "the of and to in a is that for it was on as with be by".split()
    prose = lambda n=150: " ".join(random.choice(common) if random.random() < 0.5 else "".join(random.choices("etaoinshrdlu", k=7)) for _ in range(n))
    item = prose(30)
    texts = {at: prose() for at in range(60)}
    texts |= {at: f"{texts[at]}\nsubscribe to our letter" for at in range(20)}
    texts |= {100: texts[30], 101: texts[31] + " end", 102: f"{prose()} {item} {prose()}", 103: None, 104: "12 34 !!", 105: ""}
    rows = [(at, text, "en", f"site{at}", len(text or "")) for at, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_all_stages(spark, folder):
    rows = {row["doc_id"]: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(rows) == list(range(60))
    assert all(row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows.values())
    assert rows[0]["n_tokens"] > rows[1]["n_tokens"] / 2


def test_one_of_the_rows_that_repeat_an_id_and_text_stays(spark):
    rows = [(1, "a text", "en", "web", 6)] * 3 + [(2, "something else", "en", "web", 14), (2, None, "en", "web", 0)] + [(None, "no id", "en", "web", 5)] * 2
    found = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(repr, found.collect())) == sorted(map(repr, spark.createDataFrame(rows[2:], SCHEMA).collect()))


def test_every_stage_takes_an_empty_table_and_keeps_the_columns(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, none, folder)
        assert found.count() == 0
        assert name == "tokens" or found.columns == none.columns
    assert near_duplicate_classes(spark, none).count() == 0
