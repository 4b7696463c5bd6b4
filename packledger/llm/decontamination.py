"""Benchmark decontamination as a prefix-filtered set join, in DataFrame operations only.

A benchmark item is a set of windows of ``WINDOW`` words. A window occurs in a document only
if all its shingles (runs of three words) do, so one shingle, the rarest in the corpus, is a
sufficient prefix: candidates come from joining that one alone. Bounds on position and length
drop candidates that cannot fit, and the rest are verified shingle by shingle at their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packledger.session import shared_dir

WINDOW = 10
SHINGLE = 3
#: Up to this many benchmark shingles (16 bytes each) are broadcast; more are joined by shuffle.
MOST_BROADCAST = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    words = F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _shingles(hashes: Column, width: int | Column) -> Column:
    """The hash of each run of ``width`` (1 to 3) words, by position."""
    last = F.size(hashes) - width
    joined = {
        1: lambda i: F.xxhash64(hashes[i]),
        2: lambda i: F.xxhash64(hashes[i], hashes[i + 1]),
        3: lambda i: F.xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]),
    }[width]
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), joined))


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """``item`` and ``words``: 10 consecutive words, or all words of a shorter item."""
    worded = items.select(F.col(key).cast("string").alias("item"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - WINDOW, F.lit(0))
    starts = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, WINDOW))
    return worded.select("item", F.explode(starts).alias("words")).distinct()


def find_windows(documents: DataFrame, windows: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``start``, ``length`` and ``words`` of every occurrence of a window in a document."""
    distinct = windows.select("words").distinct().withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    widths = [row[0] for row in distinct.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]
    if not widths:
        distinct, widths = distinct.where("false"), [SHINGLE]
    chosen = F.coalesce(*[F.when(F.least(F.size("words"), F.lit(SHINGLE)) == n, _shingles(F.col("hashes"), n)) for n in sorted(widths)])
    parts = distinct.select("words", F.size("words").alias("length"), F.posexplode(chosen).alias("offset", "shingle"))

    wanted = parts.select("shingle").distinct()
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    hashed = documents.select(F.col(key).alias("id"), F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w)).alias("hashes"))
    found = [
        hashed.select("id", F.size("hashes").alias("n_words"), F.posexplode(_shingles(F.col("hashes"), n)).alias("place", "shingle"))
        for n in sorted(widths)
    ]
    places = found[0]
    for more in found[1:]:
        places = places.unionByName(more)
    hits = places.join(wanted, "shingle").checkpoint()

    rarity = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"))
    prefix = (
        parts.join(rarity, "shingle", "left").groupBy("words", "length")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "offset", "shingle")).alias("rarest"), F.count(F.lit(1)).alias("parts"))
        .where("rarest.uses > 0").select("words", "length", "parts", "rarest.offset", "rarest.shingle")
    )
    candidates = (
        hits.join(prefix, "shingle").withColumn("start", F.col("place") - F.col("offset"))
        .where("start >= 0 AND start + length <= n_words").select("id", "start", "length", "parts", "words")
    )
    return (
        candidates.join(parts.select("words", "offset", "shingle"), "words")
        .withColumn("place", F.col("start") + F.col("offset"))
        .join(hits.select(F.col("id").alias("at"), "place", "shingle").distinct(), ["place", "shingle"]).where(F.col("id").eqNullSafe(F.col("at")))
        .groupBy("id", "start", "length", "parts", "words").agg(F.countDistinct("place").alias("held"))
        .where("held = parts").select("id", "start", "length", "words")
    )


def contamination(
    documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """For each document row: key, ``n_words``, ``n_hit`` (words inside an occurring window) and ``items``.

    ``items`` lists the ids of the items found, as sorted strings. Null texts have no words; an
    item with a null id counts its words but is not listed. Rows that repeat a key are read as
    parts of one document.
    """
    shared_dir(documents.sparkSession)
    windows = item_windows(items, item_key, item_text).checkpoint()
    found = find_windows(documents, windows, key, text).checkpoint()
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    hit = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    hits = found.groupBy("id").agg(spans.alias("spans")).select(F.col("id").alias("hit_id"), hit.alias("n_hit"))
    listed = (
        found.select("id", "words").distinct().join(windows, "words").groupBy("id")
        .agg(F.sort_array(F.collect_set("item")).alias("items")).withColumnRenamed("id", "item_of")
    )
    counted = documents.select(F.col(key).alias("id"), F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (
        counted.join(hits, F.col("id").eqNullSafe(F.col("hit_id")), "left")
        .join(listed, F.col("id").eqNullSafe(F.col("item_of")), "left")
        .select(
            F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
