"""Jobs for buying and selling over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packledger.operators import merchandise
from packledger.sources.tables import open_tables


def shop_accounts(spark: SparkSession, path: str) -> DataFrame:
    """What every shop was billed, has paid and still owes, and since when."""
    return merchandise.shop_accounts(open_tables(spark, path).receipts)


def model_sales(spark: SparkSession, path: str) -> DataFrame:
    """Monthly sales of each model in pieces and money."""
    t = open_tables(spark, path)
    return merchandise.model_sales(t.receipts, t.receipt_lines, t.legacy_variants)


def restock_plan(spark: SparkSession, path: str, as_of="2026-12-01T00:00:00Z", days: int = 30) -> DataFrame:
    """Stock of every sellable pack against its recent sales."""
    t = open_tables(spark, path)
    return merchandise.restock_plan(t.catalogue_models, t.model_colours, t.packs, t.receipts, t.receipt_lines, as_of, days)


def bought_together(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    """For each model, the models most often bought on the same receipt."""
    t = open_tables(spark, path)
    return merchandise.bought_together(t.receipts, t.receipt_lines, n)
