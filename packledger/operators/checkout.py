"""Checkout as set-based jobs over a request log: resolve, price, total, reserve, append.

Orders are served in request order. The first failing line rejects an order; an
order is accepted only if every one of its lines fits the stock left by earlier
accepted orders, and a rejected order takes nothing.

Stock reservation is sequential by nature. It is computed in rounds, each a few
shuffles over all order lines, bounding for every undecided line the demand that
earlier orders place on its pack: ``lo`` counts accepted orders only, ``hi`` adds
the undecided ones. An order whose line cannot fit even at ``lo`` is rejected; an
order whose every line fits at ``hi`` is accepted. The earliest undecided order
always has ``lo == hi``, so every round decides at least one order, and in
practice most of them.

A best-selling pack can appear in a large share of all orders, so the running
sums per pack are never one window over the pack: lines are cut into blocks of
consecutive order positions, summed inside each (pack, block), and offset by the
totals of the earlier blocks of that pack.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packledger.functions.money import dec, percent_of
from packledger.functions.ordering import global_position

log = logging.getLogger(__name__)

BLOCK = 1 << 16  # order positions per running-sum block
MAX_ROUNDS = 500


class RoundLimitReached(RuntimeError):
    """Stock reservation did not settle within the allowed number of rounds."""


def resolve_sale_lines(lines: DataFrame, models: DataFrame, colours: DataFrame, packs: DataFrame) -> DataFrame:
    """Per request: ok, or the reason and position of its first failing line.

    ``lines`` holds (request_id, position, model_id, colour_id, pack_id) of valid requests.
    """
    p = packs.select(
        F.col("id").alias("pack_id"), F.col("model_colour_id").alias("_colour"),
        F.col("sizes_per_pack").alias("_sizes"), F.col("is_active").alias("_pack_on"),
    )
    c = colours.select(
        F.col("id").alias("_colour"), F.col("model_id").alias("_model"), F.col("is_active").alias("_colour_on")
    )
    m = models.select(F.col("id").alias("_model"), F.col("price").alias("_price"), F.col("is_active").alias("_model_on"))
    joined = lines.join(p, "pack_id", "left").join(c, "_colour", "left").join(m, "_model", "left")
    live = (
        F.coalesce(F.col("_pack_on"), F.lit(False))
        & F.coalesce(F.col("_colour_on"), F.lit(False))
        & F.coalesce(F.col("_model_on"), F.lit(False))
    )
    reason = (
        F.when(~live, "unavailable")
        .when((F.col("_model") != F.col("model_id")) | (F.col("_colour") != F.col("colour_id")), "wrong_parent")
        .when(F.col("_price") < 0, "negative_price")
        .when(F.col("_sizes") <= 0, "invalid_size")
    )
    failed = joined.select("request_id", "position", reason.alias("reason"))
    per_request = failed.groupBy("request_id").agg(
        F.min_by(F.struct("position", "reason"), F.when(F.col("reason").isNotNull(), F.col("position"))).alias("_first"),
        F.count_if(F.col("reason").isNotNull()).alias("_bad"),
    )
    return per_request.select(
        "request_id",
        (F.col("_bad") == 0).alias("ok"),
        F.when(F.col("_bad") > 0, F.col("_first.reason")).alias("reason"),
        F.when(F.col("_bad") > 0, F.col("_first.position")).cast("int").alias("position"),
    )


def price_lines(lines: DataFrame, models: DataFrame, colours: DataFrame, packs: DataFrame) -> DataFrame:
    """Price resolved lines from the current catalogue and freeze their sale-time values."""
    p = packs.select(
        F.col("id").alias("pack_id"), F.col("model_colour_id").alias("colour_id"), "sizes_per_pack"
    )
    c = colours.select(F.col("id").alias("colour_id"), F.col("model_id"), F.col("name").alias("colour_name"))
    m = models.select(F.col("id").alias("model_id"), "model_number", F.col("price").alias("model_price"))
    priced = (
        lines.select("request_id", "position", "pack_id", "number_of_packs")
        .join(p, "pack_id")
        .join(c, "colour_id")
        .join(m, "model_id")
    )
    pack_price = F.round(F.col("model_price") * F.col("sizes_per_pack"), 2).cast("decimal(18,2)")
    subtotal = F.round(F.col("pack_price") * F.col("number_of_packs"), 2).cast("decimal(18,2)")
    return priced.withColumn("pack_price", pack_price).select(
        "request_id", "position", "pack_id", "model_id", "model_number", "colour_id", "colour_name",
        "model_price", "sizes_per_pack", "pack_price", "number_of_packs",
        subtotal.alias("line_subtotal"),
        dec("0").alias("discount_allocation"),
        subtotal.alias("final_line_total"),
    )


def order_amounts(priced: DataFrame, fields: DataFrame) -> DataFrame:
    """Per order: subtotal, half-up discount once per order, total, deposit and paid amounts.

    ``fields`` holds request_id, deposit (null when not given) and discount_percentage.
    A deposit above the total rejects the order; totals beyond the stored money
    type reject it as an overflow.
    """
    sums = priced.groupBy("request_id").agg(F.sum("line_subtotal").cast("decimal(18,2)").alias("subtotal"))
    o = sums.join(fields.select("request_id", "deposit", "discount_percentage"), "request_id")
    discount = percent_of(F.col("subtotal"), F.col("discount_percentage")).cast("decimal(18,2)")
    total = (F.col("subtotal") - F.col("discount")).cast("decimal(18,2)")
    return (
        o.withColumn("discount", discount)
        .withColumn("total", total)
        .withColumn("paid", F.coalesce(F.col("deposit").cast("decimal(18,2)"), F.col("total")))
        .withColumn(
            "amount_problem",
            F.when(F.col("total").try_cast("decimal(12,2)").isNull(), "amount_overflow").when(
                F.col("paid") > F.col("total"), "deposit_exceeds_total"
            ),
        )
    )


def _demand_bounds(lines: DataFrame, shelf: DataFrame) -> DataFrame:
    """Per line, the ``lo`` and ``hi`` demand of earlier orders on the same pack, and the pack's ``stock``.

    Sums run inside (pack, block of positions) windows. The totals of earlier blocks and the
    stock reach the lines by pack and block as well, so a pack that most orders name is spread
    over as many tasks as it has blocks. Packs that are not on the shelf have no stock.
    """
    inner = Window.partitionBy("pack_id", "block").orderBy("order_pos").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("pack_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    blocks = (
        lines.groupBy("pack_id", "block").agg(F.sum("w_lo").alias("_lo"), F.sum("w_hi").alias("_hi"))
        .select("pack_id", "block", before("_lo", earlier).alias("_lo_before"), before("_hi", earlier).alias("_hi_before"))
        .join(shelf, "pack_id", "left")
    )
    return lines.withColumn("_lo", before("w_lo", inner)).withColumn("_hi", before("w_hi", inner)).join(blocks, ["pack_id", "block"]).select(
        *lines.columns, (F.col("_lo") + F.col("_lo_before")).alias("lo"), (F.col("_hi") + F.col("_hi_before")).alias("hi"),
        F.coalesce("stock", F.lit(0)).alias("stock"),
    )


def reserve_stock(orders: DataFrame, lines: DataFrame, packs: DataFrame, checkpoint, max_rounds: int = MAX_ROUNDS):
    """Accept or reject orders exactly as serving them one at a time in request order would.

    ``orders``: request_id, requested_at. ``lines``: request_id, pack_id,
    number_of_packs. ``checkpoint`` cuts the lineage of each round (for example
    ``DataFrame.checkpoint``). Returns (decisions per order, remaining stock per pack).

    After each round the work shrinks: rejected lines weigh nothing and are set
    aside, and accepted lines before the first undecided order are taken off
    the shelf, since no later decision can change them.
    """
    positioned = global_position(
        orders.select("request_id", "requested_at"),
        [F.col("requested_at").asc(), F.col("request_id").asc()],
        "order_pos",
    )
    shelf = packs.select(F.col("id").alias("pack_id"), F.col("stock_quantity").cast("long").alias("stock"))
    work = checkpoint(
        lines.select("request_id", "pack_id", F.col("number_of_packs").cast("long").alias("q"))
        .join(positioned.select("request_id", "order_pos"), "request_id")
        .withColumn("block", F.floor(F.col("order_pos") / BLOCK))
        .withColumn("state", F.lit("undecided"))
    )
    settled = []
    rounds = 0
    while True:
        frontier = work.where(F.col("state") == "undecided").agg(F.min("order_pos").alias("p")).first()["p"]
        if frontier is None:
            break
        if rounds >= max_rounds:
            raise RoundLimitReached(f"stock reservation still undecided after {max_rounds} rounds")
        rounds += 1
        done = (F.col("order_pos") < frontier) | (F.col("state") == "rejected")
        if rounds > 1:
            gone = work.where((F.col("order_pos") < frontier) & (F.col("state") == "accepted")).groupBy("pack_id").agg(F.sum("q").alias("_gone"))
            shelf = checkpoint(
                shelf.join(gone, "pack_id", "left").select("pack_id", (F.col("stock") - F.coalesce("_gone", F.lit(0))).alias("stock"))
            )
        # ``work`` is already materialised, so the settled rows need no copy of their own.
        settled.append(work.where(done).select("request_id", "pack_id", "q", "state"))
        live = work.where(~done)
        weighted = live.withColumn(
            "w_lo", F.when(F.col("state") == "accepted", F.col("q")).otherwise(F.lit(0))
        ).withColumn("w_hi", F.col("q"))
        bounded = _demand_bounds(weighted, shelf)
        verdict = (
            bounded.where(F.col("state") == "undecided")
            .groupBy("request_id")
            .agg(
                F.bool_or(F.col("lo") + F.col("q") > F.col("stock")).alias("_reject"),
                F.bool_and(F.col("hi") + F.col("q") <= F.col("stock")).alias("_accept"),
            )
            .select(
                "request_id",
                F.when(F.col("_reject"), "rejected").when(F.col("_accept"), "accepted").alias("_new"),
            )
            .where(F.col("_new").isNotNull())
        )
        work = checkpoint(
            live.join(verdict, "request_id", "left")
            .withColumn("state", F.coalesce("_new", "state"))
            .drop("_new")
        )
    log.info("stock reservation settled in %d rounds", rounds)
    final = work.select("request_id", "pack_id", "q", "state")
    for part in settled:
        final = final.unionByName(part)
    decisions = final.groupBy("request_id").agg(
        F.first("state").alias("state"), F.sum("q").alias("_q")
    ).select(
        "request_id",
        (F.col("state") == "accepted").alias("accepted"),
        F.when(F.col("state") == "accepted", F.col("_q")).otherwise(F.lit(0)).cast("long").alias("packs_taken"),
    )
    taken = final.where(F.col("state") == "accepted").groupBy("pack_id").agg(F.sum("q").alias("taken"))
    remaining = packs.join(taken.withColumnRenamed("pack_id", "id"), "id", "left").withColumn(
        "stock_quantity", (F.col("stock_quantity") - F.coalesce(F.col("taken"), F.lit(0))).cast("int")
    ).drop("taken")
    return decisions, remaining
