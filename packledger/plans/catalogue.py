"""Catalogue jobs over a table folder: trees, stock bands, searches and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger.functions.requests import model_targets
from packledger.operators import catalogue, receipts
from packledger.sources.tables import open_tables


def catalogue_tree(spark: SparkSession, path: str) -> DataFrame:
    """Each model with its active colours by name and their active packs by size."""
    t = open_tables(spark, path)
    return catalogue.catalogue_tree(t.catalogue_models, t.model_colours, t.packs)


def stock_levels(spark: SparkSession, path: str) -> DataFrame:
    """Every active pack of the active catalogue with its pack price and stock band."""
    t = open_tables(spark, path)
    return catalogue.stock_levels(t.catalogue_models, t.model_colours, t.packs)


def search_catalogue(spark: SparkSession, path: str, q: str = "black") -> DataFrame:
    """Server search over active models, ranked newest update first."""
    t = open_tables(spark, path)
    return catalogue.search_catalogue(t.catalogue_models, t.model_colours, q)


def search_inventory(spark: SparkSession, path: str, q: str = "black") -> DataFrame:
    """Inventory page search, also over price text and active pack sizes and stock."""
    t = open_tables(spark, path)
    return catalogue.search_inventory(t.catalogue_models, t.model_colours, t.packs, q)


def search_sellable(spark: SparkSession, path: str, q: str = "black") -> DataFrame:
    """Sell page search by model number or active colour name."""
    t = open_tables(spark, path)
    return catalogue.search_sellable(t.catalogue_models, t.model_colours, q)


def lookup_models(spark: SparkSession, path: str, ids: list[str] | None = None) -> DataFrame:
    """Model trees by id; by default every model named by an edit or delete request."""
    t = open_tables(spark, path)
    wanted = (
        model_targets(t.api_requests)
        if ids is None
        else spark.createDataFrame([(i,) for i in ids], "model_id string")
    )
    return catalogue.lookup_models(t.catalogue_models, t.model_colours, t.packs, wanted)


def models_in_scope(spark: SparkSession, path: str, n: int = 500) -> DataFrame:
    """Models a snapshot carries: active ones and those named by lines of the newest n sales."""
    t = open_tables(spark, path)
    top = receipts.newest_receipts(t.receipts.select("id", "created_at"), n)
    named = t.receipt_lines.select("sale_id", F.col("model_id_at_sale").alias("model_id")).join(
        top.select(F.col("id").alias("sale_id")), "sale_id", "left_semi"
    )
    return catalogue.models_in_scope(t.catalogue_models, named)
