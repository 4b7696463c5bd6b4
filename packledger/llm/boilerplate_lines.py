"""Removal of boilerplate lines by the number of different sites that carry them.

Each line hash gathers a HyperLogLog sketch of the sites it stands on; sketches merge while
rows are aggregated, so a line on a third of all pages costs no more than any other. Only lines
whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packledger.session import shared_dir

#: A line on this many sites is boilerplate.
LEAST_SITES = 10
#: The sketches' standard error is 1.6 %; estimates within this share of the threshold are checked.
MARGIN = 0.08


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_places(documents: DataFrame, key: str, text: str, site: str) -> DataFrame:
    """``id``, ``site``, ``body`` (text hash) and ``line`` (its hash) of every filled line of each text's first document.

    Texts become line hashes where they are read, so only hashes are moved.
    """
    filled = F.filter(_lines(F.col(text)), lambda line: F.btrim(line, F.lit(" \t\r")) != "")
    rows = documents.where(F.col(key).isNotNull() & F.col(site).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("id"), F.col(site).alias("site"), F.xxhash64(F.col(text)).alias("body"), F.array_distinct(F.transform(filled, _line_hash)).alias("lines")
    )
    firsts = rows.groupBy("body").agg(F.min("id").alias("id"))
    # A semi join would be moved below the hashing, onto the texts.
    return rows.join(firsts, ["id", "body"]).select("id", "site", "body", F.explode("lines").alias("line"))


def boilerplate_lines(documents: DataFrame, key: str, text: str, site: str, least_sites: int = LEAST_SITES) -> DataFrame:
    """``line`` (its hash) and ``keeper`` (``id`` and text hash ``body`` of the first document with it) of lines on many sites.

    Exact copies of a text count once, at their smallest key, so a much copied document does
    not turn into boilerplate. Blank lines and rows without key, text or site count for nothing.
    """
    shared_dir(documents.sparkSession)
    places = line_places(documents, key, text, site)
    low, high = int(least_sites * (1 - MARGIN)), least_sites * (1 + MARGIN)
    spread = (
        places.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 12)).alias("sites"), F.min(F.struct("id", "body")).alias("first"))
        .where(F.col("sites") >= low).select("line", "sites", F.col("first").alias("keeper")).checkpoint()
    )
    near = spread.where(F.col("sites") <= high)
    exact = (
        places.select("line", "site").join(near.select("line"), "line").distinct()
        .groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_sites)
    )
    return spread.where(F.col("sites") > high).unionByName(near.join(exact, "line", "left_semi")).select("line", "keeper").checkpoint()


def remove_boilerplate(
    documents: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source", least_sites: int = LEAST_SITES
) -> DataFrame:
    """The rows of ``documents`` without boilerplate lines; all columns and rows stay.

    A boilerplate line stays in the document that had it first, so no line vanishes from the corpus;
    copies of that document lose it. Rows with a null key keep their text; rows that repeat a key
    and its text lose the same lines.
    """
    found = boilerplate_lines(documents, key, text, site, least_sites)
    own = documents.select(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("body"), F.explode(F.array_distinct(F.transform(_lines(F.col(text)), _line_hash))).alias("line"))
    gone = own.where("id IS NOT NULL").join(found, "line").where(F.struct("id", "body") != F.col("keeper")).groupBy("id", "body").agg(F.collect_set("line").alias("gone"))
    whole = documents.select(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("body"), F.struct(*[F.col(name) for name in documents.columns]).alias("row")).join(gone, ["id", "body"], "left")
    cleaned = F.array_join(F.filter(_lines(F.col("row")[text]), lambda line: ~F.array_contains("gone", _line_hash(line))), "\n")
    return whole.select(*[
        (F.when(F.col("gone").isNull(), F.col("row")[name]).otherwise(cleaned) if name == text else F.col("row")[name]).alias(name)
        for name in documents.columns
    ])
