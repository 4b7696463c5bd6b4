"""Predicted languages are right on documents that the filter has not seen."""

from pyspark.sql import functions as F

from packledger.llm.language_id import LanguageFilter, fit_languages, identify_language
from packledger.llm.queries import document_languages

from odd_rows import no_documents, odd_documents


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", F.length("text").alias("size"))
    judged = document_languages(spark, sf001).where("held_out").join(labels, "doc_id").where("lang IS NOT NULL AND size > 100")
    right, total = judged.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert total > 100 and right / total > 0.97


def test_more_than_eight_languages_share_the_filter():
    texts = {f"l{at}": [" ".join(f"{chr(97 + at)}{chr(97 + k)}{chr(98 + at)}" for k in range(20))] for at in range(11)}
    known = LanguageFilter.fit(texts)
    assert all(known.predict(own[0])[0] == name for name, own in texts.items())


def test_odd_rows_and_empty_table(spark):
    odd = odd_documents(spark)
    languages = fit_languages(odd)
    rows = odd.select("doc_id", "text", identify_language(spark, F.col("text"), languages).alias("f")).collect()
    for row in rows:
        lettered = any(sign.isalpha() for sign in row["text"] or "")
        assert row["f"]["language"] == ("en" if lettered else "und") and 0 <= row["f"]["score"] <= 1
    nothing = fit_languages(no_documents(spark))
    assert {row[0] for row in odd.select(identify_language(spark, F.col("text"), nothing)["language"]).collect()} == {"und"}
