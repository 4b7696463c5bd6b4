"""Phrases whose words belong together, mined from whole corpora by partitions.

Every shard, a bounded run of texts of one language, is mined completely: all its phrases that reach
the wanted support, lowered in proportion to the shard's size, are locally frequent. A phrase
that is frequent in the corpus is so in at least one shard, thus the union of the locally frequent
ones holds all candidates. Of these go the phrases whose local counts, with the most that the other
shards can have kept back, stay below the support. A second pass counts the rest in every text exactly.

The first pass names phrases by hash and the union is held as a Bloom filter, so a chance hit
only costs a count: the second pass counts the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packledger.llm.repeated_passages import AnchorFilter
from packledger.llm.sharing import Shared
from packledger.llm.words import bounded_batches, mix
from packledger.session import shared_dir

#: Words of one shard, at most; each of them has a number of 21 bits there.
SHARD_WORDS, WORD_BITS = 1_000_000, 21
#: Phrase hashes that one task of the union holds, about, in bytes.
BUCKET_BYTES = 32_000_000

_BREAK = b"\xff"  # no byte of UTF-8
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 10)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def phrase_tokens(text: str) -> list[bytes]:
    """Words between blanks and tabs, A to Z as small letters, with a break at each punctuation mark or line end."""
    return text.encode().translate(_FOLD).replace(_BREAK, b" \xff ").split()


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Shard:
    """Words of one language in the order of their texts; number 0 is a break."""

    def __init__(self, language: str):
        self.language, self.numbers = language, _Numbers({_BREAK: 0})
        self.parts: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []
        self.size = self.bytes = 0

    def add(self, tokens: list[bytes], starts: int, n_bytes: int) -> None:
        """Add a text or a part of one. Phrases begin at its first ``starts`` tokens; the others only complete them."""
        self.parts += [np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens)), np.zeros(1, np.int64)]
        begins = np.zeros(len(tokens) + 1, bool)
        begins[:starts] = True
        self.starts.append(begins)
        self.size += len(tokens) + 1
        self.bytes += n_bytes

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1 up: the distinct phrases as rows of word numbers, and their counts."""
        words, starts = np.concatenate(self.parts), np.concatenate(self.starts)
        live = np.flatnonzero(starts & (words > 0))
        keys = words[live]
        for length in range(1, longest + 1):
            found, counts = np.unique(keys, return_counts=True)
            if length <= 63 // WORD_BITS:
                shifts = np.arange(length - 1, -1, -1) * WORD_BITS
                yield found[:, None] >> shifts & ((1 << WORD_BITS) - 1), counts
            else:
                yield self._unpacked(found, length), counts
            on = live + length < len(words)
            live, keys = live[on], keys[on]
            after = words[live + length]
            live, keys, after = live[after > 0], keys[after > 0], after[after > 0]
            if length + 1 <= 63 // WORD_BITS:
                keys = keys << WORD_BITS | after
            elif len(keys):
                # Longer phrases no longer fit one number: give each beginning a number of its own.
                if length == 63 // WORD_BITS:
                    self.beginnings = {}
                heads, which = np.unique(keys, return_inverse=True)
                self.beginnings[length] = heads
                keys = which.astype(np.int64) << WORD_BITS | after

    def _unpacked(self, found: np.ndarray, length: int) -> np.ndarray:
        columns = []
        while length > 63 // WORD_BITS:
            columns.append(found & ((1 << WORD_BITS) - 1))
            length -= 1
            found = self.beginnings[length][found >> WORD_BITS] if len(found) else found
        shifts = np.arange(length - 1, -1, -1) * WORD_BITS
        return np.column_stack([found[:, None] >> shifts & ((1 << WORD_BITS) - 1), *reversed(columns)])

    def hashes(self, rows: np.ndarray) -> np.ndarray:
        """64-bit hashes of phrases, equal in every shard of the language."""
        if not hasattr(self, "word_hashes"):
            seed = xxhash.xxh3_64_intdigest(self.language.encode())
            self.word_hashes = np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in self.numbers), np.uint64, len(self.numbers))
        value = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            value = mix(value * _STEP + self.word_hashes[column])
        return value


def _shards(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[Shard]:
    """Cut a task's texts into shards, at most ``SHARD_WORDS`` words in memory at once."""
    open_shards: dict[str, Shard] = {}
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text = text.as_py()
            tokens = phrase_tokens(text)
            for start in range(0, len(tokens), SHARD_WORDS // 2):
                part = tokens[start : start + SHARD_WORDS // 2 + longest - 1]
                if sum(shard.size for shard in open_shards.values()) + len(part) > SHARD_WORDS:
                    yield open_shards.pop(max(open_shards, key=lambda name: open_shards[name].size))
                if language not in open_shards:
                    open_shards[language] = Shard(language)
                open_shards[language].add(part, SHARD_WORDS // 2, 0 if start else len(text.encode()))
    yield from open_shards.values()


def _candidates(texts: DataFrame, sizes: dict[str, int], support: int, longest: int) -> DataFrame:
    """Hashes (``anchor``) of all phrases that may reach ``support``: the union over the shards."""
    buckets = 1 << max(6, (4 * sum(sizes.values()) // BUCKET_BYTES).bit_length())
    shift = np.uint64(64 - buckets.bit_length() + 1)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, longest):
            least = max(1, -(-support * shard.bytes // sizes[shard.language]))
            kept = [(shard.hashes(rows[counts >= least]), counts[counts >= least]) for rows, counts in shard.phrases(longest)]
            hashes, counts = (np.concatenate(parts) for parts in zip(*kept))
            order = np.argsort(hashes)
            hashes, counts = hashes[order], counts[order].astype(np.uint32)
            edges = np.searchsorted(hashes >> shift, np.arange(buckets + 1).astype(np.uint64))
            used = np.flatnonzero(np.diff(edges)) if least == 1 else np.arange(buckets)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(shard.language, pa.string()), len(used)), pa.array(used, pa.int32()), pa.array(np.full(len(used), least - 1), pa.int64()),
                 pa.array([hashes[edges[at] : edges[at + 1]].tobytes() for at in used], pa.binary()),
                 pa.array([counts[edges[at] : edges[at + 1]].tobytes() for at in used], pa.binary())],
                ["lang", "bucket", "kept_back", "hashes", "counts"],
            )

    def unite(mined: pa.Table) -> pa.Table:
        """A shard holds a phrase that it does not report at most ``kept_back`` times."""
        kept_back = mined["kept_back"].to_numpy()
        hashes = np.frombuffer(b"".join(mined["hashes"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(mined["counts"].to_pylist()), np.uint32).astype(np.int64)
        if not len(hashes):
            return pa.table({"anchor": pa.array([], pa.int64())})
        counts -= np.repeat(kept_back, pc.binary_length(mined["hashes"]).to_numpy() // 8)
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        frequent = np.add.reduceat(counts, first) + kept_back.sum() >= support
        return pa.table({"anchor": hashes[first][frequent].view(np.int64)})

    mined = texts.mapInArrow(mine, "lang string, bucket int, kept_back bigint, hashes binary, counts binary")
    return mined.groupBy("lang", "bucket").applyInArrow(unite, "anchor bigint")


def frequent_phrases(
    spark: SparkSession, documents: DataFrame, support: int = 10, longest: int = 3, text: str = "text", language: str = "lang"
) -> DataFrame:
    """``lang``, ``phrase``, ``length`` (words) and ``count`` of every phrase with ``support`` occurrences in its language.

    Phrases have 1 to ``longest`` words, joined by blanks, and do not reach over punctuation marks
    or line ends; overlapping occurrences all count. A null language is ``und``; a null text is
    empty. One more row for each language, of length 0 and with an empty phrase, counts all its words.
    """
    shared_dir(spark)
    bounded_batches(spark)
    texts = documents.select(F.coalesce(F.col(language), F.lit("und")).alias("lang"), F.col(text).alias("text")).where(F.length("text") > 0)
    sizes = {row["lang"]: row["size"] for row in texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    held = Shared(spark, AnchorFilter(_candidates(texts, sizes, support, longest).checkpoint()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, longest):
            spelled = pa.array(list(shard.numbers), pa.binary())
            for length, (rows, counts) in enumerate(shard.phrases(longest), 1):
                if length == 1:
                    yield counted(shard.language, pa.array([b""]), 0, counts.sum(keepdims=True))
                kept = held.value.holds(shard.hashes(rows))
                words = [spelled.take(pa.array(column)) for column in rows[kept].T]
                yield counted(shard.language, pc.binary_join_element_wise(*words, b" ") if length > 1 else words[0], length, counts[kept])

    def counted(name: str, phrases: pa.Array, length: int, counts: np.ndarray) -> pa.RecordBatch:
        n = len(phrases)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(name, pa.string()), n), phrases.cast(pa.string()), pa.repeat(pa.scalar(length, pa.int32()), n), pa.array(counts, pa.int64())],
            ["lang", "phrase", "length", "count"],
        )

    counts = texts.mapInArrow(count, "lang string, phrase string, length int, count bigint").groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count"))
    return counts.where((F.col("count") >= support) | (F.col("length") == 0))


def _first_words(phrase: str, n: Column) -> Column:
    """The first ``n`` words, or the last ones if ``n`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n)


def collocations(phrases: DataFrame, most: int = 2000, contained_share: int = 50) -> DataFrame:
    """The ``most`` closest phrases of each language from the result of :func:`frequent_phrases`.

    A phrase with a occurrences, cut in two parts with l and r occurrences, scores
    floor(1000000 * a * a / (l * r)); its weakest cut counts, the first one of equals. A phrase
    goes if a longer one that contains it has at least ``contained_share`` percent of its occurrences.
    Returned are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``.
    """
    frequent = phrases.where("length > 0").select("lang", "phrase", "length", "count")
    candidates = frequent.where("length > 1").withColumnRenamed("count", "a")

    words = F.split("phrase", " ")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: F.array_join(F.slice(words, start, size), " "))))
    inner = candidates.where("length > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
    swallowed = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = candidates.join(swallowed, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < contained_share * F.col("a")))

    cuts = kept.select("lang", "phrase", "a", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _first_words("phrase", F.col("k")).alias("left"), _first_words("phrase", F.col("k") - F.col("length")).alias("right")
    )
    lefts = frequent.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    rights = frequent.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    wide = {name: F.col(name).cast("decimal(18,0)") for name in "alr"}
    squared = (wide["a"] * wide["a"]).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).withColumn("above", squared).withColumn("below", wide["l"] * wide["r"])
    weakest = (
        scored.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    top = weakest.withColumn("rank", place).where(F.col("rank") <= most)
    totals = phrases.where("length = 0").select("lang", F.col("count").alias("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
