"""The admin request log applied as a stream, publishing fresh tables after each micro-batch.

Every micro-batch starts from the newest published version of the seven domain
tables (the initial folder before the first batch). Request ids seen before are
skipped. Within a batch the routes apply one kind after another: model creates,
edits and deletes, then checkouts, payments, refunds and purges, each kind in
request order. Small triggers keep a batch close to the arrival order; a refund
frees stock for checkouts of later batches. The batch's tables and outcomes are
published together as one version, so a replayed batch reuses its version.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger import schemas
from packledger.functions.requests import route
from packledger.operators import changes
from packledger.plans import requests as jobs
from packledger.sources.tables import Tables, open_tables
from packledger.streaming import versions
from packledger.sources.backup import complete_attempt
from packledger.streaming.live_revenue import _file_stream

TABLES = tuple(schemas.DOMAIN_TABLES)
OUTCOMES = "request_id string, kind string, target_id string, outcome string"


def _outcome(df: DataFrame, kind: str, target: str = "target_id") -> DataFrame:
    return df.select(
        "request_id", F.lit(kind).alias("kind"), F.col(target).cast("string").alias("target_id"), "outcome"
    )


def apply_requests(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply the bundle's ``api_requests`` to its tables, one route after another.

    Tables that several later steps read are materialised. Those that only the caller still
    reads are not, nor are stored rows to which a route merely appends.
    """
    keep = jobs.checkpointer(t.spark)
    results = []

    outcomes, m, c, p = jobs.apply_creates(t)
    results.append(_outcome(outcomes, "create_model", "model_id"))
    t = t.replace(catalogue_models=keep(m), model_colours=keep(c), packs=keep(p))

    outcomes, m, c, p = jobs.apply_edits(t)
    results.append(_outcome(outcomes, "update_model", "model_id"))
    t = t.replace(catalogue_models=keep(m), model_colours=keep(c), packs=keep(p))

    outcomes, m, c, p = changes.deactivate_models(
        route(t.api_requests, "deactivate_model"), t.catalogue_models, t.model_colours, t.packs
    )
    results.append(_outcome(outcomes, "deactivate_model"))
    t = t.replace(catalogue_models=keep(m), model_colours=keep(c), packs=keep(p))

    applied = jobs.apply_checkouts(t)
    results.append(_outcome(applied["outcomes"], "checkout", "sale_id"))
    t = t.replace(receipts=applied["receipts"], receipt_lines=applied["receipt_lines"], packs=keep(applied["packs"]))

    outcomes, receipts = changes.settle_payments(route(t.api_requests, "pay"), t.receipts)
    results.append(_outcome(outcomes, "pay"))
    t = t.replace(receipts=keep(receipts))

    outcomes, receipts, packs, variants = changes.refund_receipts(
        route(t.api_requests, "refund"), t.receipts, t.receipt_lines, t.packs, t.legacy_variants
    )
    results.append(_outcome(outcomes, "refund"))
    t = t.replace(receipts=keep(receipts), packs=packs, legacy_variants=variants)

    outcomes, receipts, lines = changes.purge_receipts(route(t.api_requests, "purge"), t.receipts, t.receipt_lines)
    results.append(_outcome(outcomes, "purge"))
    t = t.replace(receipts=receipts, receipt_lines=lines)
    return {name: t.get(name) for name in TABLES}, reduce(DataFrame.unionByName, results)


def run_stream_requests(
    spark: SparkSession, path: str, requests_at: str, out: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the request stream over what is available; return every batch's outcomes.

    ``path`` holds the initial tables; ``out`` the checkpoint and the versions.
    """
    root = os.path.join(out, "versions")
    initial = open_tables(spark, path)

    def each(batch: DataFrame, batch_id: int) -> None:
        if versions.is_done(spark, root, batch_id):
            return
        previous = versions.latest_before(spark, root, batch_id)
        if previous is None:
            tables = {name: initial.get(name) for name in TABLES}
            seen = batch.select("request_id").where(F.lit(False))
        else:
            got = versions.read(spark, root, previous, (*TABLES, "seen"))
            tables, seen = {n: got[n] for n in TABLES}, got["seen"]
        fresh = jobs.checkpointer(initial.spark)(batch.join(seen, "request_id", "left_anti"))
        bundle = initial.replace(**tables, api_requests=fresh)
        new_tables, outcomes = apply_requests(bundle)
        seen_now = seen.unionByName(fresh.select("request_id").distinct())
        versions.publish(spark, root, batch_id, {
            **new_tables, "seen": seen_now, "outcomes": outcomes.withColumn("batch_id", F.lit(batch_id)),
        })

    query = (
        _file_stream(spark, requests_at, schemas.API_REQUESTS, files_per_trigger)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    labels = [name for name in versions._children(spark, root) if name.startswith("batch-")]
    parts = [versions.read(spark, root, name, ["outcomes"])["outcomes"] for name in labels
             if complete_attempt(spark, os.path.join(root, name))]
    if not parts:
        return spark.createDataFrame([], OUTCOMES + ", batch_id int")
    return reduce(DataFrame.unionByName, parts)
