"""Language identification with one bit-sliced Bloom filter for all languages.

Each slot of the filter is a bitmask with one bit for each language. Looking up a character
n-gram ANDs the masks of its slots, which returns every language that contains the n-gram at
once. The bits are counted over the text, each language's count is corrected for the false
positives that its own fill makes, and the largest share wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger.llm.sharing import Shared
from packledger.llm.words import bounded_batches, mix

UNDETERMINED = "und"

#: Labelled documents used for each language, about: it bounds what the fit gathers.
SAMPLE_PER_LANGUAGE = 500

_BITS = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)])


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def letter_grams(text: str, width: int, piece: int = 500_000):
    """Hashes of the lower-case n-grams whose middle is a letter, other characters as blanks."""
    text = text.lower()
    for start in range(0, len(text), piece):
        points = np.frombuffer(text[max(0, start - width + 1) : start + piece].encode("utf-32-le"), np.uint32)
        is_letter = _letters()[points]
        if start == 0:
            points, is_letter = np.append(0, points), np.append(False, is_letter)
        if start + piece >= len(text):
            points, is_letter = np.append(points, 0), np.append(is_letter, False)
        points = np.where(is_letter, points, 0).astype(np.uint64)
        count = max(0, len(points) - width + 1)
        grams = np.zeros(count, np.uint64)
        for offset in range(width):
            grams = grams << np.uint64(21) | points[offset : offset + count]
        yield mix(grams[is_letter[width // 2 : width // 2 + count]])


@dataclass
class LanguageFilter:
    """``slots`` has a row of mask bytes for each slot; ``false_rate`` is by language."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray
    width: int

    @classmethod
    def fit(cls, texts: dict[str, list[str]], width: int = 3, slot_bits: int = 18, least: float = 0.25):
        """Fill the filter with the n-grams of each language.

        A language holds an n-gram that it uses at least ``least`` times as often as the
        language that uses it most; rarer ones are foreign words and quotations.
        """
        languages = sorted(texts)
        seen = [
            np.unique(np.concatenate([np.empty(0, np.uint64), *(g for t in texts[x] for g in letter_grams(t, width))]), return_counts=True)
            for x in languages
        ]
        grams = np.unique(np.concatenate([np.empty(0, np.uint64), *(found for found, _ in seen)]))
        share = np.zeros((len(grams), len(languages)))
        for column, (found, counts) in enumerate(seen):
            share[np.searchsorted(grams, found), column] = counts / max(1, counts.sum())
        held = (share > 0) & (share >= least * share.max(axis=1, initial=0, keepdims=True))
        slots = np.zeros((1 << slot_bits, max(1, -(-len(languages) // 8))), np.uint8)
        first, second = cls._places(grams, slot_bits)
        for column in range(len(languages)):
            for places in (first, second):
                slots[places[held[:, column]], column // 8] |= 1 << column % 8
        fill = np.array([np.mean(slots[:, x // 8] >> x % 8 & 1) for x in range(len(languages))])
        return cls(languages, slots, fill**2, width)

    @staticmethod
    def _places(grams: np.ndarray, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
        low = np.uint64((1 << slot_bits) - 1)
        return (grams & low).astype(np.intp), (grams >> np.uint64(32) & low).astype(np.intp)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it knows."""
        counts, total = np.zeros(8 * self.slots.shape[1]), 0
        for grams in letter_grams(text or "", self.width):
            first, second = self._places(grams, len(self.slots).bit_length() - 1)
            masks = self.slots[first] & self.slots[second]
            counts += np.concatenate([np.bincount(column, minlength=256) @ _BITS for column in masks.T])
            total += len(grams)
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        shares = (counts[: len(self.languages)] / total - self.false_rate) / (1 - self.false_rate)
        best = int(np.argmax(shares))
        return self.languages[best], float(np.clip(shares[best], 0, 1))


def fit_languages(
    labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageFilter:
    """Fit on about ``sample_per_language`` documents of each language, chosen by a hash of ``key``.

    Rows with a null text or language teach nothing. Without usable rows the filter has no
    language and finds every text undetermined.
    """
    usable = labelled.select(
        F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(F.col(key)).alias("chance")
    ).where("text IS NOT NULL AND language IS NOT NULL")
    parts = 1 << 30
    sizes = usable.groupBy("language").count().collect()
    if not sizes:
        return LanguageFilter.fit({})
    bound = F.coalesce(*[
        F.when(F.col("language") == row["language"], int(parts * min(1.0, sample_per_language / row["count"])))
        for row in sizes
    ])
    texts: dict[str, list[str]] = {row["language"]: [] for row in sizes}
    for row in usable.where(F.pmod("chance", F.lit(parts)) < bound).select("language", "text").toLocalIterator():
        texts[row["language"]].append(row["text"])
    return LanguageFilter.fit(texts)


def identify_language(spark: SparkSession, text: Column, languages: LanguageFilter) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for every whole text.

    A null text and one without a letter are ``und`` with score 0. Equal shares go to the
    language that sorts first. The filter has a fixed size, so it is broadcast.
    """
    bounded_batches(spark)
    shared = Shared(spark, languages)

    @F.arrow_udf("language string, score double")
    def identify(batch: pa.Array) -> pa.Array:
        found = [shared.value.predict(one.as_py()) for one in batch]
        return pa.StructArray.from_arrays(
            [pa.array([name for name, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
            ["language", "score"],
        )

    return identify(text)
