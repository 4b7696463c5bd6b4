"""Word splitting, word hashes and rolling window hashes shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

#: Distinct words remembered per task, which bounds the memory of the lookup.
REMEMBERED_WORDS = 300_000

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def bounded_batches(spark: SparkSession, rows: int = 500) -> None:
    """Send at most ``rows`` texts at once to Python, so long texts stay within memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def free_name(frame: DataFrame, wanted: str) -> str:
    """A column name that ``frame`` does not use yet."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def split_words(text: str | None) -> list[bytes]:
    """Maximal runs without ASCII white space (space and the characters 9 to 13), as UTF-8."""
    return text.encode().split() if text else []


class WordHashes(dict):
    """The 64-bit hash of a word, equal on every machine."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


class Windows:
    """Hashes of all windows of consecutive words, in time linear in the text.

    A window's hash is a polynomial of its word hashes modulo 2^64, read off a running sum.
    """

    def __init__(self, multiplier: int):
        self.multiplier = multiplier | 1
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        size = 1 << size.bit_length()
        steps = np.full(size, self.multiplier, np.uint64)
        steps[0] = 1
        back = np.full(size, pow(self.multiplier, -1, 1 << 64), np.uint64)
        back[0] = 1
        self.powers, self.inverses = np.cumprod(steps), np.cumprod(back)

    def of(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """One hash for each start; empty if there are fewer than ``width`` words."""
        n = len(hashes)
        if n < width:
            return np.empty(0, np.uint64)
        if n > len(self.powers):
            self._grow(n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:n])])
        return mix((sums[width:] - sums[:-width]) * self.inverses[: n - width + 1])


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``width`` from one of ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + width, size), -1)
    return np.cumsum(edges[:-1]) > 0


def text_groups(texts: list[str | None], characters: int = 1_000_000) -> Iterator[list[str | None]]:
    """Cut a batch into runs of about ``characters`` at most; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > characters:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group
