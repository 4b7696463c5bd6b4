"""Damage counts equal a plain count, and the shape verdict tells prose from noise."""

import random
import re

from packledger.llm.quality import distance, fit_shapes, judge_quality
from pyspark.sql import functions as F
import numpy as np

from odd_rows import no_documents, odd_documents


def counted(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows, seen, copies = {}, set(), 0
    for at in range(len(own) - 7):
        windows.setdefault(tuple(own[at : at + 8]), []).append(at)
    repeated = {at + k for places in windows.values() if len(places) > 1 for at in places for k in range(8)}
    for line in (text or "").split("\n"):
        copies += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
        seen.add(line)
    failed = len(own) < 20 or 100 * len(repeated) > 30 * len(own)
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated), failed


def test_counts_on_random_and_odd_texts(spark):
    random.seed(8)
    texts = [None, "", " \x0b\f", "a b  c", "😀 " * 30]
    texts += ["".join(random.choices(["a ", "b ", "\n", "# ", "é|", "a b c d e f g h\n"], k=random.randint(0, 60))) for _ in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    shapes = fit_shapes(spark, frame.withColumn("lang", F.lit("xx")))
    rows = frame.select("doc_id", judge_quality(spark, F.col("text"), shapes).alias("q")).select("doc_id", "q.*").collect()
    for row in rows:
        found = tuple(row[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
        assert found == counted(texts[row["doc_id"]])
        assert not (row["base_failed"] and row["kept"])


def test_prose_is_kept_and_noise_goes(spark):
    random.seed(9)
    common = "the of and to in a is that for it was on as with be by".split()
    prose = lambda: " ".join(random.choice(common) if random.random() < 0.5 else "".join(random.choices("etaoinshrdlu", k=6)) for _ in range(300)) + "."
    noise = lambda: " ".join("".join(random.choices("#$%&*<>|@=0123456789", k=6)) for _ in range(300))
    rows = [(at, prose(), "en") for at in range(60)] + [(100 + at, noise(), None) for at in range(5)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = frame.select("doc_id", judge_quality(spark, F.col("text"), fit_shapes(spark, frame))["kept"].alias("kept")).collect()
    assert all(row["kept"] == (row["doc_id"] < 100) for row in kept)


def test_distance_bounds():
    assert distance(np.array([1.0, 2.0]), np.array([2.0, 4.0])) == 0
    assert abs(distance(np.array([1.0, 0.0]), np.array([0.0, 3.0])) - 1) < 1e-9


def test_odd_rows_and_empty_table(spark):
    odd, none = odd_documents(spark), no_documents(spark)
    assert len(odd.select(judge_quality(spark, F.col("text"), fit_shapes(spark, odd))).collect()) == odd.count()
    assert none.select(judge_quality(spark, F.col("text"), fit_shapes(spark, none))).collect() == []
    assert len(odd.select(judge_quality(spark, F.col("text"), fit_shapes(spark, none))).collect()) == odd.count()
