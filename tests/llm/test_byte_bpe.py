"""Token ids equal those of the tiktoken library, and decoding gives every byte back."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from packledger.llm.byte_bpe import SPLIT_PATTERN, BytePairVocabulary, add_token_ids, decode_ids
from packledger.llm.queries import VOCABULARY_FILE

from odd_rows import no_documents, odd_documents


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_ids_equal_the_library_on_random_texts(vocabulary, library):
    random.seed(5)
    alphabets = ["ab", "aaaaab ", "the and ing ", "0123 \n", "äöüß é", "日本語😀 ", "<|endoftext|> "]
    texts = ["".join(random.choices(random.choice(alphabets), k=random.randint(1, 200))) for _ in range(800)]
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == [library.encode_ordinary(text) for text in texts]


def test_odd_rows_keep_their_columns_and_round_trip(spark, vocabulary, library):
    coded = add_token_ids(odd_documents(spark), vocabulary, name="ids")
    assert coded.columns[:-1] == odd_documents(spark).columns
    rows = coded.select("text", "ids", decode_ids(spark, F.col("ids"), vocabulary).alias("bytes")).collect()
    assert len(rows) == odd_documents(spark).count()
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]) == (row["text"] or "").encode()


def test_a_text_is_encoded_once(spark, vocabulary):
    coded = add_token_ids(odd_documents(spark), vocabulary, name="ids")
    plan = coded.select(F.size("ids"), decode_ids(spark, F.col("ids"), vocabulary))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("encode(text") == 1


def test_empty_table(spark, vocabulary):
    assert add_token_ids(no_documents(spark), vocabulary).collect() == []


def test_a_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError):
        BytePairVocabulary({b"a": 0})
