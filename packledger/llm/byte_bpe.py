"""Byte-level BPE encoding and decoding of whole corpora with a given rank file.

Texts are cut by the tokenizer's split pattern. The distinct pieces of a batch of texts are
then encoded together by merge replay: an index from each merge to the places where its
pair stands, worked off in rank order. A merge touches only the neighbours of its place, so
the work follows the number of merges, not pieces times vocabulary. Ordinary words are short, so
they replay side by side in arrays instead: in each round every word makes its next merge, and only
the ranks beside it are looked up again. Pieces already seen by a task are looked up.
"""

from __future__ import annotations

import base64
import sys
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger.llm.sharing import Shared
from packledger.llm.words import bounded_batches, text_groups

#: The split pattern of the public rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces remembered per task.
REMEMBERED_PIECES = 500_000
#: Longer pieces, in bytes, are replayed from the index of places.
SHORT_PIECE = 64
_NEVER = np.int32(2**31 - 1)

_SHIFT = 32


class _Merges(dict):
    """Rank of the token that a pair of neighbouring tokens makes, or None."""

    def __init__(self, ranks: dict[bytes, int], texts: dict[int, bytes]):
        self.ranks, self.texts = ranks, texts

    def __missing__(self, pair: int) -> int | None:
        if len(self) >= 1_000_000:
            self.clear()
        rank = self[pair] = self.ranks.get(self.texts[pair >> _SHIFT] + self.texts[pair & 0xFFFFFFFF])
        return rank


class BytePairVocabulary:
    """A vocabulary of byte strings, each with its merge rank, which is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        missing = [value for value in range(256) if bytes([value]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        self.ranks, self.pattern = ranks, pattern

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairVocabulary":
        """Read a rank file: on each line a token in base64 and its rank."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern, "_pairs": self._pairs}

    @cached_property
    def texts(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def _merges(self) -> _Merges:
        return _Merges(self.ranks, self.texts)

    @cached_property
    def _split(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def _known(self) -> dict[str, bytes]:
        """Token ids of the pieces seen before, as the bytes of their 32-bit numbers."""
        return {}

    @cached_property
    def _spelled(self) -> pa.Array:
        """The bytes of each token, at the place of its id."""
        return pa.array([self.texts.get(rank) for rank in range(max(self.texts) + 1)], pa.binary())

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that make another one, in order, and its rank."""
        ranks, found = self.ranks, {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None:
                    found[left << _SHIFT | right] = rank
        keys = np.fromiter(found, np.int64, len(found))
        order = np.argsort(keys)
        return np.append(keys[order], np.int64(2**63 - 1)), np.append(np.fromiter(found.values(), np.int32, len(found))[order], _NEVER)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self._pairs
        wanted = left << _SHIFT | right
        at = np.searchsorted(keys, wanted)
        return np.where(keys[at] == wanted, ranks[at], _NEVER)

    def replay_short(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many short pieces, as bytes; in each round every piece merges its lowest pair, leftmost first."""
        found = [b""] * len(pieces)
        single = np.array([self.ranks[bytes([value])] for value in range(256)], np.int64)
        token = single[np.frombuffer(b"".join(pieces), np.uint8)]
        sizes, names = np.fromiter(map(len, pieces), np.int64, len(pieces)), np.arange(len(pieces))
        rank = np.append(self._ranks_of(token[:-1], token[1:]), _NEVER)
        rank[np.cumsum(sizes) - 1] = _NEVER
        while len(names):
            starts = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == _NEVER
            if done.any():
                gone = np.repeat(done, sizes)
                ids, ends = token[gone].astype(np.int32).tobytes(), 4 * np.cumsum(sizes[done])
                for name, start, end in zip(names[done].tolist(), [0, *ends.tolist()], ends.tolist()):
                    found[name] = ids[start:end]
                token, rank, sizes, names, lowest = token[~gone], rank[~gone], sizes[~done], names[~done], lowest[~done]
                if not len(names):
                    break
            owner = np.repeat(np.arange(len(names)), sizes)
            places = np.flatnonzero(rank == lowest[owner])
            of = owner[places]
            places = places[np.append(True, of[1:] != of[:-1])]
            token[places] = lowest
            closes = places + 1 == np.cumsum(sizes) - 1
            kept = np.ones(len(token), bool)
            kept[places + 1] = False
            places -= np.arange(len(places))
            token, rank, sizes = token[kept], rank[kept], sizes - 1
            starts = np.cumsum(sizes) - sizes
            after = np.minimum(places + 1, len(token) - 1)
            rank[places] = np.where(closes, _NEVER, self._ranks_of(token[places], token[after]))
            inner = places[places > starts]
            rank[inner - 1] = self._ranks_of(token[inner - 1], token[inner])
        return found

    def replay(self, pieces: list[bytes]) -> list[list[int]]:
        """Apply all merges to all pieces at once, always the lowest rank, leftmost first."""
        merges = self._merges
        single = [self.ranks[bytes([value])] for value in range(256)]
        token = [single[value] for value in b"".join(pieces)]
        right, left = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        starts, end = [], 0
        for piece in pieces:
            starts.append(end)
            left[end] = -1
            end += len(piece)
            right[end - 1] = -1
        places: dict[int, list[int]] = {}
        for at, after in enumerate(right):
            if after >= 0 and (rank := merges[token[at] << _SHIFT | token[after]]) is not None:
                places.setdefault(rank, []).append(at)
        waiting = list(places)
        heapify(waiting)

        while waiting:
            rank = heappop(waiting)
            due = places.pop(rank)
            if len(due) > 1:
                due.sort()
            for turn, at in enumerate(due):
                other = right[at]
                if other < 0 or token[at] < 0 or merges[token[at] << _SHIFT | token[other]] != rank:
                    continue  # an earlier merge took one of the two
                token[at], token[other] = rank, -1
                before, after = left[at], right[other]
                right[at] = after
                urgent = False
                if after >= 0:
                    left[after] = at
                    new = merges[rank << _SHIFT | token[after]]
                    if new is not None:
                        urgent = new < rank
                        if new in places:
                            places[new].append(at)
                        else:
                            places[new] = [at]
                            heappush(waiting, new)
                if before >= 0:
                    new = merges[token[before] << _SHIFT | rank]
                    if new is not None:
                        urgent |= new < rank
                        if new in places:
                            places[new].append(before)
                        else:
                            places[new] = [before]
                            heappush(waiting, new)
                if urgent and turn + 1 < len(due):  # a lower rank arose and goes first
                    if rank in places:
                        places[rank] += due[turn + 1 :]
                    else:
                        places[rank] = due[turn + 1 :]
                        heappush(waiting, rank)
                    break

        found = []
        for at in starts:
            ids = []
            while at >= 0:
                ids.append(token[at])
                at = right[at]
            found.append(ids)
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text has none."""
        found = []
        for group in text_groups(texts):
            cut = [self._split(text) if text else [] for text in group]
            if len(self._known) > REMEMBERED_PIECES:
                self._known.clear()
            new = list({piece for pieces in cut for piece in pieces} - self._known.keys())
            coded = [piece.encode() for piece in new]
            whole = [self.ranks.get(code) for code in coded]
            self._known.update((new[at], rank.to_bytes(4, sys.byteorder)) for at, rank in enumerate(whole) if rank is not None)
            short = [at for at, code in enumerate(coded) if whole[at] is None and len(code) <= SHORT_PIECE]
            self._known.update(zip([new[at] for at in short], self.replay_short([coded[at] for at in short])))
            long = [at for at, code in enumerate(coded) if whole[at] is None and len(code) > SHORT_PIECE]
            if long:
                ids = self.replay([coded[at] for at in long])
                self._known.update((new[at], np.array(own, np.int32).tobytes()) for at, own in zip(long, ids))
            known = self._known.__getitem__
            found += [np.frombuffer(b"".join(map(known, pieces)), np.int32) for pieces in cut]
        return found

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; null for a null list."""
        spelled = self._spelled.take(ids.flatten())
        if spelled.null_count:
            raise ValueError("an id is outside the vocabulary")
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
        _, offsets, data = spelled.buffers()
        cuts = np.frombuffer(offsets, np.int32, len(spelled) + 1)[ends] if len(spelled) else np.zeros(len(ends), np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts), data])
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.binary()))


def encode_text(spark: SparkSession, text: Column, vocabulary: BytePairVocabulary) -> Column:
    """Token ids (``array<int>``) of every whole text; null and empty texts give an empty array.

    Special tokens are ordinary text. The vocabulary's size is fixed, so it is broadcast.
    """
    bounded_batches(spark)
    shared = Shared(spark, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        ids = shared.value.encode(batch.to_pylist())
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return encode(text)


def add_token_ids(documents: DataFrame, vocabulary: BytePairVocabulary, text: str = "text", name: str = "token_ids") -> DataFrame:
    """``documents`` with one more column, the token ids of every whole text.

    The ids leave through a one-row generator. Spark would otherwise encode a text again for
    every expression that uses them.
    """
    ids = encode_text(documents.sparkSession, F.col(text), vocabulary).alias(name)
    return documents.select("*", F.inline(F.array(F.struct(ids))))


def decode_ids(spark: SparkSession, ids: Column, vocabulary: BytePairVocabulary) -> Column:
    """The bytes that the token ids stand for; null for a null array.

    An id outside the vocabulary is an error. The bytes of a whole text are its UTF-8 form;
    those of a part may begin or end inside a character.
    """
    bounded_batches(spark)
    shared = Shared(spark, vocabulary)

    @F.arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        return shared.value.decode(batch)

    return decode(ids)
