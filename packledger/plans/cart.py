"""Cart jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packledger.operators import cart
from packledger.sources.tables import open_tables


def merge_cart_lines(spark: SparkSession, path: str) -> DataFrame:
    """The adds of each cart merged by pack and clamped to the pack's stock."""
    t = open_tables(spark, path)
    return cart.merge_cart_lines(t.cart_adds, t.packs)


def cart_totals(spark: SparkSession, path: str, pct: str = "0") -> DataFrame:
    """Per cart: packs, pieces, subtotal, discount and total of its merged lines."""
    t = open_tables(spark, path)
    lines = cart.merge_cart_lines(t.cart_adds, t.packs)
    return cart.cart_totals(lines, t.catalogue_models, t.model_colours, t.packs, pct)
