"""Search for secrets in whole corpora through an inverted index of trigrams.

A rule is a regular expression. From its syntax follows which trigrams every match must hold, as
an all/any query. Each block of texts gets an index from the wanted trigrams to the texts that
hold them; the postings, combined as the query says, leave few candidates, and only those are
searched with the expression. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from re import _constants as op
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from packledger.llm.sharing import Shared
from packledger.llm.words import bounded_batches, text_groups


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds matches, leftmost and non-overlapping; those count whose ``group`` has ``least`` characters.

    Letters match ASCII only; write ``(?i:...)`` where their case does not matter.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]+", 16),
)
#: Forms of credentials that public services document for their keys.
SERVICE_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule("url_login", r"://[^\s:/@]{1,200}:[^\s/@]{1,200}@"),
)

#: Alternative strings followed at once while a query is derived; classes with more members end a string.
MOST_STRINGS, MOST_MEMBERS = 200, 12


def all_of(parts: Iterable) -> tuple | int | None:
    """A query that holds if all parts do; None asks for nothing and a number for one trigram."""
    parts = [part for part in dict.fromkeys(parts) if part is not None]
    return parts[0] if len(parts) == 1 else ("all", *parts) if parts else None


def any_of(parts: Iterable) -> tuple | int | None:
    parts = list(dict.fromkeys(parts))
    return None if None in parts or not parts else parts[0] if len(parts) == 1 else ("any", *parts)


def trigrams_of(string: str) -> list[int]:
    """Trigrams of the string's UTF-8 bytes, A to Z as small letters, as the index holds them."""
    data = string.encode().lower()
    return [data[at] << 16 | data[at + 1] << 8 | data[at + 2] for at in range(len(data) - 2)]


def _members(items: list) -> set[str] | None:
    """The characters of a small class."""
    found: set[str] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(chr(value))
        elif kind is op.RANGE and value[1] - value[0] < MOST_MEMBERS:
            found |= set(map(chr, range(value[0], value[1] + 1)))
        else:
            return None
    return found if len(found) <= MOST_MEMBERS else None


def _node(kind, value) -> tuple[set[str] | None, tuple | int | None]:
    """All strings that a part of an expression matches, if they are few, and else what it asks for."""
    if kind is op.LITERAL:
        return {chr(value)}, None
    if kind is op.IN:
        return _members(value), None
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        strings, queries = zip(*map(_sequence, value[1]))
        if all(own is not None for own in strings) and sum(map(len, strings)) <= MOST_STRINGS:
            return set().union(*strings), None
        return None, any_of(query if own is None else _holds(own) for own, query in zip(strings, queries))
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, part = value
        strings, query = _sequence(part)
        if strings is not None and most == 1:
            return strings | ({""} if least == 0 else set()), None
        if least == 0:
            return None, None
        return None, query if strings is None else _holds(strings)
    if kind is op.AT:
        return {""}, None
    return None, None


def _holds(strings: set[str]) -> tuple | int | None:
    return any_of(all_of(trigrams_of(string)) for string in sorted(strings))


def _sequence(parts) -> tuple[set[str] | None, tuple | int | None]:
    """Parts that follow each other: strings grow until a part is open, then start anew behind it."""
    ends, asked, whole = {""}, [], True
    for kind, value in parts:
        strings, query = _node(kind, value)
        if strings is not None and len(ends) * len(strings) <= MOST_STRINGS:
            ends = {end + string for end in ends for string in strings}
            continue
        asked += [_holds(ends), query]
        whole, ends = False, strings or {""}
    return (ends, None) if whole else (None, all_of([*asked, _holds(ends)]))


def mandatory_trigrams(pattern: str) -> tuple | int | None:
    """The query that every text with a match of ``pattern`` meets; None if there is no mandatory trigram."""
    strings, query = _sequence(syntax.parse(pattern, re.ASCII))
    return query if strings is None else _holds(strings)


def _leaves(query) -> set[int]:
    if query is None:
        return set()
    return {query} if isinstance(query, int) else set().union(*map(_leaves, query[1:]))


@dataclass
class TrigramIndex:
    """Postings of the ``wanted`` trigrams in one block of texts."""

    wanted: np.ndarray
    size: int
    postings: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def build(cls, texts: list[str], wanted: np.ndarray) -> "TrigramIndex":
        """``wanted`` must be sorted. A trigram's postings are one flag for each text."""
        index = cls(wanted, len(texts))
        coded = [text.encode() for text in texts]
        data = np.frombuffer(b"\n".join(coded).lower(), np.uint8).astype(np.uint32)
        if len(data) < 3 or not len(wanted):
            return index
        grams = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
        known = np.zeros(1 << 24, bool)
        known[wanted] = True
        places = np.flatnonzero(known[grams])
        ends = np.cumsum([len(text) + 1 for text in coded])
        owners, slots = np.searchsorted(ends, places, "right"), np.searchsorted(wanted, grams[places])
        held = np.zeros((len(wanted), len(texts)), bool)
        held[slots, owners] = True
        index.postings = dict(zip(wanted.tolist(), held))
        return index

    def candidates(self, query) -> np.ndarray:
        """A flag for each text that may hold a match."""
        if query is None:
            return np.ones(self.size, bool)
        if isinstance(query, int):
            return self.postings.get(query, np.zeros(self.size, bool))
        combine = np.logical_and if query[0] == "all" else np.logical_or
        return combine.reduce([self.candidates(part) for part in query[1:]])


class SecretScanner:
    """A fixed list of rules with their trigram queries."""

    def __init__(self, rules: Iterable[SecretRule]):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), mandatory_trigrams(rule.pattern)) for rule in rules]
        self.wanted = np.array(sorted(set().union(*(_leaves(query) for _, _, query in self.rules))), np.int64)

    def scan(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Kind, start and end (exclusive) of every secret in each text, by start, then in the order of the rules."""
        index, found = TrigramIndex.build(texts, self.wanted), [[] for _ in texts]
        for turn, (rule, expression, query) in enumerate(self.rules):
            for at in np.flatnonzero(index.candidates(query)):
                for match in expression.finditer(texts[at]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[at].append((match.start(), turn, match.end(), rule.kind))
        return [[(kind, start, end) for start, _, end, kind in sorted(spans)] for spans in found]


def find_secrets(spark: SparkSession, text: Column, rules: Iterable[SecretRule] = BASE_RULES + SERVICE_RULES) -> Column:
    """Every secret of the whole text as an array of ``kind``, ``start`` and ``end`` in code points.

    Null and empty texts have none. Spans of different rules may overlap.
    """
    bounded_batches(spark)
    scanner = Shared(spark, list(rules))
    ready = []

    @F.arrow_udf("array<struct<kind string, start bigint, end bigint>>")
    def scan(batch: pa.Array) -> pa.Array:
        if not ready:
            ready.append(SecretScanner(scanner.value))
        spans = [own for group in text_groups([text or "" for text in batch.to_pylist()]) for own in ready[0].scan(group)]
        flat = [span for own in spans for span in own]
        kinds, starts, ends = zip(*flat) if flat else ((), (), ())
        values = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["kind", "start", "end"]
        )
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, spans)]), pa.int32()), values)

    return scan(text)
