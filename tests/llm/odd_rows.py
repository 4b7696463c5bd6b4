"""Odd document rows, made up for the tests: nulls, repeats, ties, very long texts, clashing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG = "lorem ipsum dolor sit amet " * 4000
TEXTS = [None, "", " \n\t ", "one", LONG, LONG, "Straße 12 — naïve café 😀\nline two", "...!!!", "same text", "same text"]
#: Names that the operators use inside.
CLASHING = ("id", "node", "line", "lines", "window", "row", "gone", "keys", "hashes", "found", "language_found", "token")


def odd_documents(spark: SparkSession) -> DataFrame:
    """Each text under its own id, then a row without an id and a row that repeats the last."""
    rows = [(at, text, None if at == 3 else "en", None if at == 4 else "web") for at, text in enumerate(TEXTS)]
    rows += [(None, "no id at all", "en", "web"), rows[-1]]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    return frame.select("*", *[F.lit("x").alias(name) for name in CLASHING])


def no_documents(spark: SparkSession) -> DataFrame:
    return odd_documents(spark).where("false")
