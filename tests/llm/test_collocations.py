"""Phrase counts and their ranking equal a plain count of all phrases in memory."""

import random
import re
from collections import Counter

import pytest

from packledger.llm import collocations as module
from packledger.llm.collocations import collocations, frequent_phrases

from odd_rows import no_documents, odd_documents


def counted(documents, longest):
    found, totals = Counter(), Counter()
    for lang, text in documents:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in range(1, longest + 1):
                found.update((lang, tuple(words[at : at + length])) for at in range(len(words) - length + 1))
    return found, totals


def ranked(documents, support, most, longest):
    found, totals = counted(documents, longest)
    candidates = {key: a for key, a in found.items() if len(key[1]) > 1 and a >= support}
    rows = {}
    for (lang, words), a in candidates.items():
        inside = lambda longer: any(longer[at : at + len(words)] == words for at in range(len(longer) - len(words) + 1))
        if any(other == lang and len(longer) > len(words) and inside(longer) and 100 * b >= 50 * a for (other, longer), b in candidates.items()):
            continue
        cuts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, own in rows.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:most], 1)
    )


@pytest.fixture
def documents():
    random.seed(9)
    words = ["the", "The", "old", "dress", "New", "york", "é", "😀", "É", "a\x1cb", "x" * 40]
    marks = [" ", "  ", "\t", ", ", ".\n", " ! "]
    texts = ["".join(random.choice(words) + random.choice(marks[: random.choice([1, 3, 6])]) for _ in range(random.randint(0, 60))) for _ in range(250)]
    return [(random.choice(["en", "en", "de", None]), text) for text in texts] + [("en", "new york city " * 300), ("fr", None), (None, "")]


@pytest.mark.parametrize("shard_words", [module.SHARD_WORDS, 64, 1500])
@pytest.mark.parametrize("longest", [3, 5])
def test_ranking_equals_a_plain_count(spark, monkeypatch, documents, shard_words, longest):
    """With few shards, and with so many that every phrase is locally frequent."""
    monkeypatch.setattr(module, "SHARD_WORDS", shard_words)
    frame = spark.createDataFrame(documents, "lang string, text string").repartition(5)
    phrases = frequent_phrases(spark, frame, 10, longest).checkpoint()
    found, _ = counted(documents, longest)
    assert {(row["lang"], row["phrase"]): row["count"] for row in phrases.where("length > 0").collect()} == {
        (lang, " ".join(words)): count for (lang, words), count in found.items() if count >= 10
    }
    assert sorted(map(tuple, collocations(phrases, 40).collect())) == ranked(documents, 10, 40, longest)


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [("en", "", 0, 10**13), ("en", "a", 1, 3 * 10**12), ("en", "b", 1, 2 * 10**12 + 1), ("en", "a b", 2, 2 * 10**12)]
    found = collocations(spark.createDataFrame(rows, "lang string, phrase string, length int, count bigint")).collect()
    assert [row["score"] for row in found] == [10**6 * 4 * 10**24 // (3 * 10**12 * (2 * 10**12 + 1))]


def test_odd_rows(spark):
    rows = collocations(frequent_phrases(spark, odd_documents(spark))).collect()
    assert {(row["lang"], row["phrase"]) for row in rows} == {("en", "dolor sit amet"), ("en", "lorem ipsum dolor"), ("en", "ipsum dolor sit"), ("en", "sit amet lorem"), ("en", "amet lorem ipsum")}
    assert collocations(frequent_phrases(spark, no_documents(spark))).collect() == []
