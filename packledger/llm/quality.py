"""Document quality: counts of damage, and the distance from each language's usual shape.

A document's histograms of character classes and of common words are compared with those of
whole languages by Jensen-Shannon distance. Text whose nearest language is still far away is
junk: shouting, symbol noise, tables of words. Short texts give noisy histograms, so each
comparison needs a least length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packledger.llm.sharing import Shared
from packledger.llm.words import Windows, WordHashes, bounded_batches, covered, split_words
from packledger.session import shared_dir

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

#: Classes of UTF-8 bytes; the bytes that continue a character count for nothing.
CLASSES = ("lower", "upper", "digit", "blank", "stop", "symbol", "other")


def _class_table() -> np.ndarray:
    table = np.zeros((256, len(CLASSES)))
    for value in range(256):
        sign = chr(value)
        if value >= 0x80:
            name = "other" if value >= 0xC0 else None
        elif sign.islower():
            name = "lower"
        elif sign.isupper():
            name = "upper"
        elif sign.isdigit():
            name = "digit"
        elif sign.isspace():
            name = "blank"
        else:
            name = "stop" if sign in ".,;:?'\"()-" else "symbol"
        if name:
            table[value, CLASSES.index(name)] = 1
    return table


_CLASS_OF = _class_table()


def class_counts(text: str) -> np.ndarray:
    """How many characters of each class the text has."""
    return np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256) @ _CLASS_OF


def distance(left: np.ndarray, right: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, 0 (same shape) to 1 (nothing shared)."""
    left, right = left / left.sum(), right / right.sum()
    middle = (left + right) / 2
    total = 0.0
    for part in (left, right):
        held = part > 0
        total += float(np.sum(part[held] * np.log2(part[held] / middle[held]))) / 2
    return float(np.sqrt(min(1.0, max(0.0, total))))


@dataclass
class LanguageShapes:
    """For each language its class counts, and its common words with counts and the rest's count."""

    classes: dict[str, np.ndarray] = field(default_factory=dict)
    words: dict[str, dict[bytes, int]] = field(default_factory=dict)
    rest: dict[str, int] = field(default_factory=dict)

    def nearest(self, text: str, words: list[bytes]) -> tuple[float, float]:
        """Distances of classes and of common words from the language nearest to the text."""
        own, found = class_counts(text), Counter(map(bytes.lower, words))
        best = (0.0, 0.0)
        for turn, (language, shape) in enumerate(self.classes.items()):
            common = self.words[language]
            seen = [found[word] for word in common]
            both = (
                distance(own, shape),
                distance(np.array([*seen, len(words) - sum(seen)], float), np.array([*common.values(), self.rest[language]], float)),
            )
            if turn == 0 or sum(both) < sum(best):
                best = both
        return best


def fit_shapes(
    spark: SparkSession, documents: DataFrame, text: str = "text", language: str = "lang", common: int = 50
) -> LanguageShapes:
    """Count characters and words of every document by language; keep the ``common`` words.

    Rows with a null text or language are left out. Counts are summed inside each task first,
    so what is exchanged follows the number of different words, and what reaches the driver is
    bounded by the number of languages.
    """
    shared_dir(spark)
    bounded_batches(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()

        def rows() -> pa.RecordBatch:
            names = zip(*sums) if sums else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [*(pa.array(list(part), kind) for part, kind in zip(names, (pa.string(), pa.int32(), pa.binary()))), pa.array(list(sums.values()), pa.int64())],
                ["language", "class", "word", "n"],
            )

        for batch in batches:
            for name, body in zip(*(column.to_pylist() for column in batch.columns)):
                words = Counter(map(bytes.lower, split_words(body)))
                for word, n in words.items():
                    sums[name, -1, word] += n
                for kind, n in enumerate(class_counts(body)):
                    sums[name, kind, b""] += int(n)
            if len(sums) > 300_000:
                yield rows()
                sums.clear()
        yield rows()

    counts = (
        documents.select(F.col(language), F.col(text)).where(F.col(language).isNotNull() & F.col(text).isNotNull())
        .mapInArrow(count, "language string, class int, word binary, n bigint")
        .groupBy("language", "class", "word").agg(F.sum("n").alias("n"))
    ).checkpoint()
    largest = Window.partitionBy("language", "class").orderBy(F.desc("n"), "word")
    shapes = LanguageShapes()
    for row in counts.groupBy("language").agg(F.sum(F.when(F.col("class") < 0, F.col("n"))).alias("n")).orderBy("language").collect():
        if row["n"]:
            shapes.classes[row["language"]] = np.zeros(len(CLASSES))
            shapes.words[row["language"]], shapes.rest[row["language"]] = {}, row["n"]
    for row in counts.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= common).orderBy("language", "place").collect():
        if row["language"] in shapes.classes:
            if row["class"] >= 0:
                shapes.classes[row["language"]][row["class"]] = row["n"]
            else:
                shapes.words[row["language"]][bytes(row["word"])] = row["n"]
                shapes.rest[row["language"]] -= row["n"]
    return shapes


def repeated_words(hashes: np.ndarray, windows: Windows) -> int:
    """Words inside a window of consecutive words that the text holds twice or more."""
    found = windows.of(hashes, REPEAT_WINDOW)
    if not len(found):
        return 0
    _, which, counts = np.unique(found, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    return int(covered(starts, REPEAT_WINDOW, len(hashes)).sum()) if len(starts) else 0


RESULT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "class_distance double, word_distance double, base_failed boolean, kept boolean"
)


def judge_quality(
    spark: SparkSession, text: Column, shapes: LanguageShapes,
    class_limit: float = 0.25, word_limit: float = 0.36, class_words: int = 50, word_words: int = 100,
) -> Column:
    """A struct of counts and the verdict ``kept`` for every whole text.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated windows. Otherwise a
    text goes if its classes are further than ``class_limit`` or its common words further than
    ``word_limit`` from the nearest language; each test needs its least number of words. A null
    text has no words. Without any language shape only the base rules apply.
    """
    bounded_batches(spark)
    shared = Shared(spark, shapes)

    @F.arrow_udf(RESULT)
    def judge(batch: pa.Array) -> pa.Array:
        hashes, windows, rows = WordHashes(), Windows(0x9E3779B97F4A7C15), []
        for one in batch:
            body = one.as_py() or ""
            words, lines = split_words(body), set()
            copies = 0
            for line in body.split("\n"):
                if line in lines:
                    copies += bool(line.strip(" \t\n\v\f\r"))
                lines.add(line)
            repeats = repeated_words(hashes.of(words), windows)
            far = shared.value.nearest(body, words) if words else (0.0, 0.0)
            failed = len(words) < 20 or 100 * repeats > 30 * len(words)
            kept = not failed and not (len(words) >= class_words and far[0] > class_limit) and not (len(words) >= word_words and far[1] > word_limit)
            rows.append((
                len(words), len(body) - sum(map(body.count, " \t\n\v\f\r")), sum(map(body.count, SYMBOLS)),
                copies, repeats, *far, failed, kept,
            ))
        names = [part.split()[0] for part in RESULT.split(", ")]
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    return judge(text)
