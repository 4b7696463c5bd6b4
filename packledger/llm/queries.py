"""Corpus jobs: each takes the session and a folder of tables and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger.llm import (
    boilerplate_lines,
    byte_bpe,
    collocations,
    decontamination,
    language_id,
    near_duplicates,
    page_text,
    quality,
    repeated_passages,
    secret_scan,
    toxicity,
)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}.parquet")


def remainder(key: str, parts: int):
    """A fixed split of rows by the CRC-32 of their id as text."""
    return F.crc32(F.col(key).cast("string")) % parts


def tokenize_documents(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    vocabulary = byte_bpe.BytePairVocabulary.read(os.path.join(folder, VOCABULARY_FILE))
    coded = byte_bpe.add_token_ids(read(spark, path, "documents").select("doc_id", "text"), vocabulary, name="ids")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(spark, F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the fit."""
    documents = read(spark, path, "documents")
    held_out = remainder("doc_id", 4) == 2
    languages = language_id.fit_languages(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"),
        language_id.identify_language(spark, F.col("text"), languages).alias("found"),
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Damage counts and the quality verdict of every document."""
    documents = read(spark, path, "documents")
    shapes = quality.fit_shapes(spark, documents)
    return documents.select("doc_id", quality.judge_quality(spark, F.col("text"), shapes).alias("found")).select(
        "doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines",
        "found.n_repeat_words", "found.base_failed", "found.kept", "found.class_distance", "found.word_distance",
    )


def documents_without_repeats(spark: SparkSession, path: str) -> DataFrame:
    """Words that each document keeps when passages of 50 words stay only where they come first."""
    kept = repeated_passages.remove_repeated_passages(spark, read(spark, path, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_classes(spark: SparkSession, path: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(spark, read(spark, path, "documents"))


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """Words of every document that stand in a benchmark item's window of 10 words, and the items."""
    found = decontamination.contamination(read(spark, path, "documents"), read(spark, path, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_boilerplate(spark: SparkSession, path: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return boilerplate_lines.remove_boilerplate(read(spark, path, "documents"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every web page and its length."""
    return page_text.extract_text(spark, read(spark, path, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of the training."""
    documents = read(spark, path, "documents")
    held_out = remainder("doc_id", 5) == 0
    known = documents.where(~held_out)
    languages = language_id.fit_languages(known)
    model = toxicity.fit_toxicity(known, read(spark, path, "labels").where(~held_out), languages)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.score_toxicity(spark, F.col("text"), model, languages).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and the spans of all kinds."""
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    found = read(spark, path, "documents").select("doc_id", F.inline(F.array(F.struct(secret_scan.find_secrets(spark, F.col("text")).alias("found")))))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def of(*kinds):
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, F.sha2(joined(of(*base)), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
    )


def document_collocations(spark: SparkSession, path: str) -> DataFrame:
    """The 2,000 closest phrases of two and three words in each language."""
    return collocations.collocations(collocations.frequent_phrases(spark, read(spark, path, "documents")).checkpoint())
