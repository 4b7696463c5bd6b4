"""Groups of linked values, found over whole tables without gathering a group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(pairs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``pairs`` (of, near) with the smallest value ``low`` among each ``of`` and what is near it.

    The minima are materialised, so that Spark can split the join at a value with very many links.
    """
    low = keep(pairs.groupBy("of").agg(F.min("near").alias("low")))
    return pairs.join(low, "of").withColumn("low", F.least("low", "of"))


def linked_groups(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``root``, the smallest value that links lead to, for all linked nodes but the roots.

    ``links`` has columns ``a`` and ``b``. Each round points every node's larger neighbours, then the
    node and its smaller ones, at the smallest value around; the rounds grow with the logarithm of
    the longest chain, and no round has more rows than there are links. Nulls link nothing.
    """
    now = keep(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    while True:
        roots = now.select(F.col("root").alias("node")).distinct()
        tangled = now.groupBy("node").count().where("count > 1").select("node").unionByName(now.join(roots, "node", "left_semi").select("node"))
        if tangled.isEmpty():
            return now
        either = F.array(
            F.struct(F.col("node").alias("of"), F.col("root").alias("near")), F.struct(F.col("root").alias("of"), F.col("node").alias("near"))
        )
        larger = _lowest(now.select(F.inline(either)), keep).where("near > of").select(F.col("near").alias("of"), F.col("low").alias("near"))
        smaller = _lowest(keep(larger.distinct()), keep)
        pointed = F.array(F.struct(F.col("of").alias("node"), F.col("low").alias("root")), F.struct(F.col("near").alias("node"), F.col("low").alias("root")))
        now = keep(smaller.select(F.inline(pointed)).where("node != root").distinct())
