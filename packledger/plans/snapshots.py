"""Snapshot, version and refresh jobs over a table folder."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger import schemas
from packledger.operators import audits, catalogue, receipts, revenue
from packledger.session import run_dir
from packledger.sources import snapshot
from packledger.sources.tables import Tables, open_tables

SNAPSHOT_SALES = 500  # sales a client snapshot carries


def snapshot_docs(t: Tables, n: int = SNAPSHOT_SALES) -> DataFrame:
    top = receipts.newest_receipts(t.receipts, n)
    named = t.receipt_lines.select("sale_id", F.col("model_id_at_sale").alias("model_id")).join(
        top.select(F.col("id").alias("sale_id")), "sale_id", "left_semi"
    )
    scope = catalogue.models_in_scope(t.catalogue_models, named)
    version = audits.state_version([t.get(name) for name in schemas.CURRENT_TABLES])
    return snapshot.export_snapshot(
        t.catalogue_models, t.model_colours, t.packs, top, t.receipt_lines, scope, version
    )


def export_snapshot(spark: SparkSession, path: str, n: int = SNAPSHOT_SALES) -> DataFrame:
    """Publish the client snapshot as JSON documents (one per model and sale, plus the version)."""
    out = os.path.join(run_dir(spark, "snapshot"), "documents")
    snapshot_docs(open_tables(spark, path), n).write.json(out)
    return spark.read.schema("kind string, id string, document string").json(out)


def ingest_snapshot(spark: SparkSession, path: str, n: int = SNAPSHOT_SALES) -> DataFrame:
    """Export a snapshot, flatten it back into the five tables, write them and count their rows."""
    out = run_dir(spark, "ingest")
    docs_path = os.path.join(out, "documents")
    snapshot_docs(open_tables(spark, path), n).write.json(docs_path)
    docs = spark.read.schema("kind string, id string, document string").json(docs_path)
    counts = []
    for name, frame in snapshot.ingest_snapshot(docs).items():
        location = os.path.join(out, "tables", name)
        frame.write.parquet(location)
        counts.append(spark.read.parquet(location).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def refresh_reports(spark: SparkSession, path: str, previous: tuple | None = None) -> DataFrame:
    """When the version token changed, publish a snapshot and rewrite the client reports.

    Returns one row per report written with its row count and the version; with an
    unchanged token nothing is written and no rows are returned.
    """
    t = open_tables(spark, path)
    version = audits.state_version([t.get(name) for name in schemas.CURRENT_TABLES], previous).first()
    if version["unchanged"]:
        return spark.createDataFrame([], "report string, rows bigint, updated_at timestamp, version_rows bigint")
    out = run_dir(spark, "refresh")
    reports = {
        "snapshot": snapshot_docs(t),
        "daily_revenue": revenue.daily_revenue(t.receipts),
        "revenue_by_day": revenue.revenue_by_day(t.receipts),
        "ledger_totals": revenue.ledger_totals(t.receipts),
        "dashboard_kpis": revenue.dashboard_kpis(
            t.catalogue_models, t.model_colours, t.packs, t.receipts, t.receipt_lines
        ),
        "outstanding_receipts": receipts.outstanding_receipts(t.receipts),
    }
    rows = []
    for name, frame in reports.items():
        location = os.path.join(out, name)
        frame.write.parquet(location)
        rows.append(spark.read.parquet(location).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, rows).select(
        "report", "rows",
        F.lit(version["updated_at"]).cast("timestamp").alias("updated_at"),
        F.lit(version["rows"]).cast("long").alias("version_rows"),
    )
