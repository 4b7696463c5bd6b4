"""Removal of passages that an earlier document already holds, word for word.

Every window of ``WINDOW`` words is to be compared with every other document. Hashing only the
positions that a difference cover keeps is enough to find where to look: for any two positions
some shift below the period puts both on the cover, so two equal windows always share an
anchor, a shorter run of words that starts on the cover in both. Anchors seen in two
documents are then extended to the full windows around them, and those decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger.llm.sharing import Shared
from packledger.llm.words import Windows, WordHashes, bounded_batches, covered, split_words
from packledger.session import shared_dir

WINDOW = 50
#: A perfect difference set: every remainder modulo the period is a difference of two members.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1

#: The filter of shared anchors has at most 2^28 bits (32 MB), read at three places for each anchor.
MOST_FILTER_BITS, SHIFTS = 28, (0, 18, 36)

MULTIPLIER = 0x9E3779B97F4A7C15
_KEPT = np.isin(np.arange(PERIOD), COVER)


def anchors(hashes: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the cover and the hashes of the anchors that start there."""
    if len(hashes) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    found = windows.of(hashes, ANCHOR)
    places = np.flatnonzero(np.resize(_KEPT, len(found)))
    return places, found[places]


def _anchor_rows(documents: DataFrame) -> DataFrame:
    id_type = documents.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, windows = WordHashes(), Windows(MULTIPLIER)
        for batch in batches:
            parts = [np.unique(anchors(words.of(split_words(text.as_py())), windows)[1]) for text in batch["text"]]
            owners = np.repeat(np.arange(len(parts)), list(map(len, parts)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(owners)), pa.array(np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64))],
                ["id", "anchor"],
            )

    return documents.mapInArrow(find, f"id {id_type}, anchor bigint")


class AnchorFilter:
    """A Bloom filter of the anchors that several documents share.

    Its size follows their number up to a bound. Beyond that more anchors pass by chance, which
    adds work but changes no result.
    """

    def __init__(self, shared: DataFrame):
        self.bits = min(MOST_FILTER_BITS, max(10, (16 * shared.count()).bit_length()))
        places = F.array(*[F.shiftrightunsigned(F.shiftleft("anchor", shift), 64 - self.bits) for shift in SHIFTS])
        rows = (
            shared.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("slot"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("mask")).toArrow()
        )
        self.slots = np.zeros(1 << (self.bits - 6), np.uint64)
        self.slots[rows["slot"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)

    def holds(self, values: np.ndarray) -> np.ndarray:
        held = np.ones(len(values), bool)
        for shift in SHIFTS:
            place = values << np.uint64(shift) >> np.uint64(64 - self.bits)
            held &= self.slots[(place >> np.uint64(6)).astype(np.intp)] >> (place & np.uint64(63)) & np.uint64(1) > 0
        return held

    def windows(self, hashes: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the full windows around the shared anchors of a text."""
        places, values = anchors(hashes, windows)
        places = places[self.holds(values)]
        if not len(places):
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        near = covered(np.maximum(places - PERIOD + 1, 0), PERIOD, len(hashes) - WINDOW + 1)
        starts = np.flatnonzero(near)
        return starts, windows.of(hashes, WINDOW)[starts]


def _window_rows(documents: DataFrame, held) -> DataFrame:
    id_type = documents.schema["id"].dataType.simpleString()

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, windows = WordHashes(), Windows(MULTIPLIER)
        for batch in batches:
            parts = [np.unique(held.value.windows(words.of(split_words(text.as_py())), windows)[1]) for text in batch["text"]]
            owners = np.repeat(np.arange(len(parts)), list(map(len, parts)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(owners)), pa.array(np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64))],
                ["id", "window"],
            )

    return documents.mapInArrow(extend, f"id {id_type}, window bigint")


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``n_words``, ``n_removed`` and ``kept_text``, its other words joined by blanks.

    Words are runs without ASCII white space and stay unchanged. A null text has none. Repeats
    are judged on the input, so a passage stays in the document with the smallest key. A row with
    a null key neither removes nor loses words; rows that repeat a key do not remove each other's.
    Windows are compared by 64-bit hash: among N different windows one is mistaken for another
    with a chance of N / 2^64.
    """
    shared_dir(spark)
    bounded_batches(spark)
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    named = texts.where("id IS NOT NULL")
    shared = (
        _anchor_rows(named).groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last").select("anchor").checkpoint()
    )
    held = Shared(spark, AnchorFilter(shared))
    own = (
        _window_rows(named, held).groupBy("window").agg(F.min("id").alias("id"))
        .groupBy("id").agg(F.collect_list("window").alias("own"))
    )

    @F.arrow_udf("n_words bigint, n_removed bigint, kept_text string")
    def remove(bodies: pa.Array, owns: pa.Array, unnamed: pa.Array) -> pa.Array:
        hashed, windows, rows = WordHashes(), Windows(MULTIPLIER), []
        for body, first, skip in zip(bodies, owns, unnamed.to_pylist()):
            words, gone = split_words(body.as_py()), 0
            total = len(words)
            if not skip:
                starts, found = held.value.windows(hashed.of(words), windows)
                if first.is_valid:
                    starts = starts[~np.isin(found, first.values.to_numpy().view(np.uint64))]
                if len(starts):
                    cut = covered(starts, WINDOW, total)
                    gone, words = int(cut.sum()), [words[i] for i in np.flatnonzero(~cut)]
            rows.append((total, gone, b" ".join(words).decode()))
        columns = zip(*rows) if rows else [()] * 3
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["n_words", "n_removed", "kept_text"])

    return (
        texts.join(own, "id", "left")
        .select(F.col("id").alias(key), remove(F.col("text"), F.col("own"), F.col("id").isNull()).alias("found")).select(key, "found.*")
    )
