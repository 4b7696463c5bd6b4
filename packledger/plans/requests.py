"""Jobs that apply the logged admin requests to the catalogue and ledger.

Each job reads the request log, keeps one copy per request id, applies its
route in request order and writes the changed tables under a fresh folder of
the shared work directory. It returns one outcome row per request.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger.functions import bodies
from packledger.functions.money import normalize_money as clean_amount
from packledger.functions.requests import route
from packledger.functions.text import uid_from
from packledger.operators import changes, checkout, models, validation
from packledger.session import run_dir, shared_dir
from packledger.sources.tables import Tables, open_tables


def checkpointer(spark: SparkSession):
    """Cut lineage into the shared checkpoint folder (never an executor-local one)."""
    shared_dir(spark)
    return lambda df: df.checkpoint(eager=True)


def checkouts(t: Tables) -> DataFrame:
    return route(t.api_requests, "checkout")


def normalize_money(spark: SparkSession, path: str) -> DataFrame:
    """Browser-style cleaning of the deposit and discount text of every checkout body."""
    c = checkouts(open_tables(spark, path))
    v = bodies.parse(F.col("body"))
    fields = F.array(*[
        F.struct(
            F.lit(key).alias("field"),
            F.when(bodies.is_object(v), bodies.get_string(v, f"$.{key}")).alias("raw"),
        )
        for key in ("depositAmount", "discountPercentage")
    ])
    exploded = c.select("request_id", F.inline(fields))
    return exploded.select("request_id", "field", "raw", clean_amount(F.col("raw")).alias("value"))


def validate_sale_requests(spark: SparkSession, path: str) -> DataFrame:
    """Each checkout body checked against the strict request rules."""
    return validation.validate_sale_requests(checkouts(open_tables(spark, path)))


def _lazy(df: DataFrame) -> DataFrame:
    return df


def _spread(requests: DataFrame) -> DataFrame:
    """Requests dealt over all tasks: bodies are small, but checking them takes long.

    By their size alone, adaptive execution would give them all to a few tasks.
    """
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(tasks, "request_id")


def _valid_only(requests: DataFrame, checked: DataFrame) -> DataFrame:
    return requests.join(checked.where("valid").select("request_id"), "request_id", "left_semi")


def _resolved(t: Tables, keep=_lazy):
    """Checked and valid checkouts, their lines, and whether each resolves; ``keep`` materialises each."""
    c = checkouts(t)
    checked = keep(validation.validate_sale_requests(_spread(c)))
    valid = keep(_valid_only(c, checked))
    lines = keep(validation.sale_lines(valid))
    resolved = keep(checkout.resolve_sale_lines(lines, t.catalogue_models, t.model_colours, t.packs))
    return checked, valid, lines, resolved


def resolve_sale_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each valid checkout resolved line by line; the first failing line rejects it."""
    return _resolved(open_tables(spark, path))[3]


def priced_lines(t: Tables, keep=_lazy):
    checked, valid, lines, resolved = _resolved(t, keep)
    ok = resolved.where("ok").select("request_id")
    priced = checkout.price_lines(
        lines.join(ok, "request_id", "left_semi"), t.catalogue_models, t.model_colours, t.packs
    )
    return checked, valid, resolved, keep(priced)


def price_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line of a resolvable checkout priced from the catalogue with frozen values."""
    return priced_lines(open_tables(spark, path))[3]


def reservation(t: Tables, storable_only: bool = True):
    """Decisions and remaining stock for every order that passed all checks before stock.

    With ``storable_only``, orders whose total is too large for the money type take no stock.

    The checked, resolved and priced requests feed each other and several outputs, so each is
    materialised in the shared checkpoint folder before the next one reads it.
    """
    keep = checkpointer(t.spark)
    checked, valid, resolved, priced = priced_lines(t, keep)
    fields = keep(validation.sale_fields(valid))
    amounts = keep(checkout.order_amounts(priced, fields))
    fits = F.col("amount_problem").isNull() if storable_only else F.col("paid") <= F.col("total")
    orders = fields.join(amounts.where(fits).select("request_id"), "request_id")
    decisions, remaining = checkout.reserve_stock(
        orders.select("request_id", "requested_at"),
        priced.join(orders.select("request_id"), "request_id", "left_semi"),
        t.packs,
        keep,
    )
    return checked, resolved, priced, fields, amounts, keep(decisions), remaining


def reserve_stock(spark: SparkSession, path: str) -> DataFrame:
    """Serve valid orders in request order against pack stock; write the remaining stock."""
    t = open_tables(spark, path)
    *_, decisions, remaining = reservation(t, storable_only=False)
    out = run_dir(spark, "reserve-stock")
    remaining.write.parquet(os.path.join(out, "packs"))
    decisions.write.parquet(os.path.join(out, "decisions"))
    return spark.read.parquet(os.path.join(out, "decisions"))


def audit_photos(spark: SparkSession, path: str) -> DataFrame:
    """Model photos that are neither a safe https URL nor a well-formed image data URL."""
    return validation.audit_photos(open_tables(spark, path).catalogue_models)


def _write(spark: SparkSession, out: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    written = {}
    for name, frame in frames.items():
        location = os.path.join(out, name)
        frame.write.parquet(location)
        written[name] = spark.read.parquet(location)
    return written


def _write_and_log(spark: SparkSession, out: str, event: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Write the tables and outcomes of a job, then the events that these outcomes log."""
    outcomes = _write(spark, out, frames)["outcomes"]
    _write(spark, out, {"events": changes.request_events(event, outcomes)})
    return outcomes


def apply_checkouts(t: Tables) -> dict[str, DataFrame]:
    """Checkout outcomes with the appended receipts and lines and the reserved pack stock.

    Only the appended rows are materialised; the stored ones are read where they are needed.
    """
    keep = checkpointer(t.spark)
    validated, resolved, priced, fields, amounts, decisions, remaining = reservation(t)
    c = checkouts(t)
    accepted = decisions.where("accepted").select("request_id")
    receipts_new = keep(changes.new_receipts(fields, amounts, accepted))
    lines_new = keep(changes.new_lines(priced, accepted, c))
    line_counts = priced.join(accepted, "request_id", "left_semi").groupBy("request_id").agg(F.count(F.lit(1)).alias("lines"))
    created = receipts_new.select(F.col("id").alias("target_id"), F.col("created_at").alias("requested_at")).join(
        line_counts.withColumn("target_id", uid_from(F.lit("sale"), F.col("request_id"))), "target_id"
    )
    return {
        "events": changes.request_events("sale_created", created.withColumn("outcome", F.lit("created"))),
        "outcomes": changes.checkout_outcomes(c, validated, resolved, amounts, decisions),
        "receipts": t.receipts.unionByName(receipts_new),
        "receipt_lines": t.receipt_lines.unionByName(lines_new),
        "packs": changes.bump_packs(remaining, lines_new),
    }


def checkout_requests(spark: SparkSession, path: str) -> DataFrame:
    """Apply every logged checkout; write receipts, lines and packs; one outcome per request."""
    t = open_tables(spark, path)
    return _write(spark, run_dir(spark, "checkout"), apply_checkouts(t))["outcomes"]


def settle_payments(spark: SparkSession, path: str) -> DataFrame:
    """Apply logged pay requests; write the receipts with the settled values."""
    t = open_tables(spark, path)
    outcomes, receipts = changes.settle_payments(route(t.api_requests, "pay"), t.receipts)
    outcomes = _write_and_log(spark, run_dir(spark, "settle"), "sale_paid", {"outcomes": outcomes, "receipts": receipts})
    return outcomes.drop("requested_at")


def refund_receipts(spark: SparkSession, path: str) -> DataFrame:
    """Apply logged refunds; write receipts, packs and legacy variants with restored stock."""
    t = open_tables(spark, path)
    outcomes, receipts, packs, variants = changes.refund_receipts(
        route(t.api_requests, "refund"), t.receipts, t.receipt_lines, t.packs, t.legacy_variants
    )
    outcomes = _write_and_log(spark, run_dir(spark, "refund"), "sale_refunded", {
        "outcomes": outcomes, "receipts": receipts, "packs": packs, "legacy_variants": variants,
    })
    return outcomes.drop("requested_at")


def purge_receipts(spark: SparkSession, path: str, refund_first: bool = False) -> DataFrame:
    """Apply logged permanent deletes; write receipts and lines without the purged ones.

    With ``refund_first`` each target is refunded (stock returned) before it is
    removed, as the browser does; otherwise only refunded receipts can be purged.
    """
    t = open_tables(spark, path)
    if refund_first:
        outcomes, receipts, lines, packs, variants = purge_after_refund(t)
        frames = {"outcomes": outcomes, "receipts": receipts, "receipt_lines": lines,
                  "packs": packs, "legacy_variants": variants}
    else:
        outcomes, receipts, lines = changes.purge_receipts(
            route(t.api_requests, "purge"), t.receipts, t.receipt_lines
        )
        frames = {"outcomes": outcomes, "receipts": receipts, "receipt_lines": lines}
    outcomes = _write_and_log(spark, run_dir(spark, "purge"), "sale_deleted_permanently", frames)
    return outcomes.drop("requested_at")


def purge_after_refund(t: Tables):
    """The browser's permanent delete: refund the receipt first, then remove it."""
    purges = route(t.api_requests, "purge")
    _, receipts, packs, variants = changes.refund_receipts(
        purges, t.receipts, t.receipt_lines, t.packs, t.legacy_variants
    )
    keep = checkpointer(t.spark)
    outcomes, kept, lines = changes.purge_receipts(purges, keep(receipts), t.receipt_lines)
    return outcomes, kept, lines, packs, variants


def deactivate_models(spark: SparkSession, path: str) -> DataFrame:
    """Apply logged model deletes; write the catalogue with the deleted trees inactive."""
    t = open_tables(spark, path)
    outcomes, models, colours, packs = changes.deactivate_models(
        route(t.api_requests, "deactivate_model"), t.catalogue_models, t.model_colours, t.packs
    )
    outcomes = _write_and_log(spark, run_dir(spark, "deactivate"), "model_deactivated", {
        "outcomes": outcomes, "catalogue_models": models, "model_colours": colours, "packs": packs,
    })
    return outcomes.drop("requested_at")


def model_requests(t: Tables) -> DataFrame:
    requests = t.api_requests
    creates = route(requests, "create_model")
    edits = route(requests, "update_model")
    return creates.unionByName(edits, allowMissingColumns=True)


def validate_model_requests(spark: SparkSession, path: str) -> DataFrame:
    """Each model create or edit body checked against the nested model rules."""
    return models.validate_model_requests(model_requests(open_tables(spark, path)))


def apply_creates(t: Tables):
    creates = route(t.api_requests, "create_model")
    keep = checkpointer(t.spark)
    checked = keep(models.validate_model_requests(_spread(creates)))
    outcomes, m, c, p = models.create_models(
        _valid_only(creates, checked), t.catalogue_models, t.model_colours, t.packs, keep
    )
    invalid = checked.where(~F.col("valid")).join(creates.select("request_id", "requested_at"), "request_id").select(
        "request_id", F.lit("invalid").alias("outcome"), F.lit(None).cast("string").alias("model_id"), "requested_at"
    )
    return outcomes.unionByName(invalid), m, c, p


def create_models(spark: SparkSession, path: str) -> DataFrame:
    """Apply logged model creations; write the catalogue with the new trees."""
    t = open_tables(spark, path)
    outcomes, m, c, p = apply_creates(t)
    outcomes = _write_and_log(spark, run_dir(spark, "create-models"), "model_created", {
        "outcomes": outcomes, "catalogue_models": m, "model_colours": c, "packs": p,
    })
    return outcomes


def apply_edits(t: Tables):
    edits = route(t.api_requests, "update_model")
    keep = checkpointer(t.spark)
    checked = keep(models.validate_model_requests(_spread(edits)))
    outcomes, m, c, p = models.update_models(
        _valid_only(edits, checked), t.catalogue_models, t.model_colours, t.packs, keep
    )
    invalid = checked.where(~F.col("valid")).join(edits.select("request_id", "requested_at", "target_id"), "request_id")
    invalid = invalid.select(
        "request_id", F.col("target_id").alias("model_id"), F.lit("invalid").alias("outcome"), "requested_at"
    )
    return outcomes.unionByName(invalid), m, c, p


def update_models(spark: SparkSession, path: str) -> DataFrame:
    """Apply logged nested model edits with version checks; write the catalogue."""
    t = open_tables(spark, path)
    outcomes, m, c, p = apply_edits(t)
    outcomes = _write_and_log(spark, run_dir(spark, "update-models"), "model_updated", {
        "outcomes": outcomes, "catalogue_models": m, "model_colours": c, "packs": p,
    })
    return outcomes


def audit_log(t: Tables) -> DataFrame:
    """One event per successful change made by the request jobs over the same tables."""
    pays, _ = changes.settle_payments(route(t.api_requests, "pay"), t.receipts)
    refunds, *_ = changes.refund_receipts(
        route(t.api_requests, "refund"), t.receipts, t.receipt_lines, t.packs, t.legacy_variants
    )
    purges, *_ = changes.purge_receipts(route(t.api_requests, "purge"), t.receipts, t.receipt_lines)
    deletes, *_ = changes.deactivate_models(
        route(t.api_requests, "deactivate_model"), t.catalogue_models, t.model_colours, t.packs
    )
    made, *_ = apply_creates(t)
    edited, *_ = apply_edits(t)
    outcomes = {
        "sale_paid": pays, "sale_refunded": refunds, "sale_deleted_permanently": purges,
        "model_created": made, "model_updated": edited, "model_deactivated": deletes,
    }
    events = [changes.request_events(event, frame) for event, frame in outcomes.items()]
    return reduce(DataFrame.unionByName, events, apply_checkouts(t)["events"])


def request_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Audit events of every successful change, appended as JSON lines and read back."""
    out = os.path.join(run_dir(spark, "audit-log"), "events")
    audit_log(open_tables(spark, path)).write.mode("append").json(out)
    return spark.read.schema(
        "event string, request_id string, target_id string, at timestamp, detail string"
    ).json(out)
