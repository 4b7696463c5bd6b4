"""Conversations rebuilt from messages that quote what they answer.

Each message is split into its own text and its quoted levels (leading ``>`` marks). A quoted
passage, normalised and hashed, names the message it was copied from: together with the passage
that it quotes in turn, alone, or by its longest line if the rest was trimmed. Replies then
follow their parents up to the first message, and all texts are returned without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packledger.session import shared_dir

_MARKS = r"^(?:[ \t]*>)*"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[^>]", ""))


def _normal(text: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _key(kind: int, *parts: str | Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.xxhash64(*parts).alias("hash"))


def parse_quotes(messages: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``own`` text, and keys of the ``passages`` that a message offers and of the ``quotations`` in it."""
    lines = F.transform(
        F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n"),
        lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, _MARKS + " ?", "").alias("text")),
    )

    def at(level: int) -> Column:
        return F.transform(F.filter("lines", lambda line: line["level"] == level), lambda line: line["text"])

    parts = messages.select(F.col(key).alias("id"), lines.alias("lines")).where("id IS NOT NULL").select(
        "id", F.btrim(F.array_join(at(0), "\n"), F.lit(" \t\n")).alias("own"),
        *[_normal(F.array_join(at(level), " ")).alias(f"level_{level}") for level in range(3)],
        F.transform(at(0), _normal).alias("own_lines"), F.transform(at(1), _normal).alias("quoted_lines"),
    )
    by_line = F.transform(F.array_distinct(F.filter("own_lines", lambda line: line != "")), lambda line: _key(2, line))
    longest = F.array_max(F.transform("quoted_lines", lambda line: F.struct(F.length(line).alias("size"), line.alias("line"))))["line"]
    return parts.select(
        "id", "own",
        F.when(F.col("level_0") != "", F.concat(F.array(_key(0, "level_0", "level_1"), _key(1, "level_0")), by_line)).alias("passages"),
        F.when(F.col("level_1") != "", F.array(_key(0, "level_1", "level_2"), _key(1, "level_1"), _key(2, longest))).alias("quotations"),
    )


def find_parents(parsed: DataFrame) -> DataFrame:
    """``id`` and ``parent`` of every message whose quotation is found in an earlier message.

    A parent has a smaller id, so replies form no circle, however much each of them trims. If
    several messages hold a passage, the first stands for all: a sentence that everybody quotes
    costs one link for each reply.
    """
    sources = parsed.select("id", F.explode("passages").alias("key")).groupBy("key").agg(F.min("id").alias("source"))
    quotes = parsed.select("id", F.explode("quotations").alias("key"))
    return (
        quotes.join(sources, "key").where("source < id")
        .groupBy("id").agg(F.min(F.struct("key.kind", "source")).alias("best")).select("id", F.col("best.source").alias("parent"))
    )


def rebuild_conversations(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """Each message's key, ``conversation_id`` (its first message), ``turn``, ``parent_id`` and ``text`` without quotes.

    ``turn`` counts the replies before it, so sorting by conversation and turn gives reply order.
    Messages without a recognised quotation open a conversation. A null text is an empty one;
    rows with a null key are left out; rows that repeat a key stay one message.
    """
    shared_dir(messages.sparkSession)
    parsed = parse_quotes(messages, key, text).dropDuplicates(["id"]).checkpoint()
    parents = find_parents(parsed)
    climbing = parsed.select("id").join(parents, "id", "left").select(
        "id", "parent", F.coalesce("parent", "id").alias("top"), F.col("parent").isNotNull().cast("int").alias("turn"), F.col("parent").isNotNull().alias("open")
    ).checkpoint()
    while not climbing.where("open").isEmpty():  # every step doubles the distance climbed; who has arrived rests
        above = climbing.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("turn").alias("more"), F.col("open").alias("on"))
        climbed = climbing.where("open").join(above, "top").select(
            "id", "parent", F.col("next").alias("top"), (F.col("turn") + F.col("more")).alias("turn"), F.col("on").alias("open")
        )
        climbing = climbing.where("NOT open").unionByName(climbed).checkpoint()
    return climbing.join(parsed.select("id", "own"), "id").select(
        F.col("id").alias(key), F.col("top").alias("conversation_id"), "turn", F.col("parent").alias("parent_id"), F.col("own").alias("text")
    )
