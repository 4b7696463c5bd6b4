"""The trigram index leaves out no text with a match, and spans equal a plain search with the expressions.

All credentials here are made up for the test.
"""

import random
import re

from pyspark.sql import functions as F

from packledger.llm.secret_scan import BASE_RULES, SERVICE_RULES, SecretScanner, find_secrets, mandatory_trigrams, trigrams_of

from odd_rows import no_documents, odd_documents

RULES = BASE_RULES + SERVICE_RULES
PARTS = [
    "password", "PassWord: ", "api_key", "apiKEY", "= ", "='", ":", '"', "token=", "secret", "a1b2c3d4e5f6", "deadbeefdeadbeef", "AKIA", "akia",
    "ABCDEFGH12345678", "é", "ſecret=", "toKen=", "ghp_", "x" * 36, "xoxb-", "1234567890-ab", "-----BEGIN RSA PRIVATE KEY-----", "-----BEGIN PRIVATE KEY-----",
    "sk_live_", "eyJhbGciOi", ".eyJzdWIi", ".c2ln", "https://user:pass@host", " ", "\n", "the ",
]


def searched(text):
    spans = []
    for turn, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(match[rule.group]) >= rule.least:
                spans.append((match.start(), turn, rule.kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_spans_equal_a_plain_search():
    random.seed(5)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 12))) for _ in range(3000)]
    assert SecretScanner(RULES).scan(texts) == [searched(text) for text in texts]
    assert {kind for text in texts for kind, _, _ in searched(text)} >= {"assign", "access", "hex", "github", "slack", "jwt", "stripe", "private_key", "url_login"}


def test_queries_follow_the_expression():
    abc, bcd, xyz = trigrams_of("abc") + trigrams_of("bcd") + trigrams_of("xyz")
    assert mandatory_trigrams("abcd") == ("all", abc, bcd)
    assert mandatory_trigrams("abc|XYZ") == ("any", xyz, abc)
    assert mandatory_trigrams("abc|z") is None
    assert mandatory_trigrams("(abc)?[0-9]+") is None
    assert mandatory_trigrams("(?:abc)+.*xyz") == ("all", abc, xyz)
    assert mandatory_trigrams("a(b|B)c") == abc
    assert mandatory_trigrams("[0-9a-f]+") is None
    assert mandatory_trigrams("ab?c") is None


def test_matches_too_short_hide_what_follows_them():
    """A match takes its characters even if it is then dropped."""
    assert SecretScanner(BASE_RULES).scan(["token=short:x password=long-enough-1", "token=password:abcdefghijklmnop"]) == [[("assign", 14, 36)], []]


def test_odd_rows(spark):
    frame = odd_documents(spark).withColumn("text", F.when(F.col("doc_id") == 6, "😀 token=abcdefghijkl").otherwise(F.col("text")))
    rows = frame.select("doc_id", find_secrets(spark, F.col("text")).alias("spans")).collect()
    assert len(rows) == frame.count()
    assert {row["doc_id"]: [tuple(span) for span in row["spans"]] for row in rows if row["spans"]} == {6: [("assign", 2, 20)]}
    assert no_documents(spark).select(find_secrets(spark, F.col("text"))).collect() == []
