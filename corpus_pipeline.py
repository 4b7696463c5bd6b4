"""Clean a corpus of documents and turn it into tokens.

The stages follow each other: every stage reads what the one before wrote as Parquet.

1. ``language``: documents whose language cannot be told go.
2. ``boilerplate_lines``: lines that many sources share go.
3. ``near_duplicates``: one document of each class of near copies stays.
4. ``benchmark``: documents that hold a passage of a benchmark item go.
5. ``tokens``: texts become token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger.llm import boilerplate_lines, byte_bpe, decontamination, language_id, near_duplicates
from packledger.llm.queries import VOCABULARY_FILE
from packledger.llm.words import free_name
from packledger.session import run_dir

#: A text of which a language knows a smaller share of letter groups is in no known language.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus labels; null and letterless texts go."""
    languages = language_id.fit_languages(docs)
    found = free_name(docs, "language_found")
    scored = docs.withColumn(found, language_id.identify_language(spark, F.col("text"), languages))
    return scored.where(F.col(found)["score"] >= LEAST_LANGUAGE_SCORE).select(*docs.columns)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more sources share."""
    return boilerplate_lines.remove_boilerplate(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies; rows without an id stay.

    Of rows that repeat an id and its text, one stays.
    """
    return near_duplicates.without_near_copies(spark, docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of ten words from a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.contamination(docs.select("doc_id", "text"), items).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    vocabulary = byte_bpe.BytePairVocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    coded = byte_bpe.add_token_ids(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    same = byte_bpe.decode_ids(spark, F.col("token_ids"), vocabulary) == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate_lines", remove_boilerplate_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("benchmark", remove_benchmark_documents),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
