"""Reports for buying and selling: shop accounts, sales by model, restocking and suggestions at the till."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packledger.functions.money import total
from packledger.functions.text import js_trim
from packledger.functions.timeutil import instant, parse_instant
from packledger.operators.catalogue import stock_levels
from packledger.operators.receipts import line_figures
from packledger.operators.revenue import unrefunded


def shop_accounts(receipts: DataFrame) -> DataFrame:
    """Per shop: number of receipts, amounts billed, paid and still due, latest sale and oldest open receipt.

    Shops are told apart by name without case and outer white space; receipts without a name share
    one account. What one receipt was overpaid does not lower what another one owes.
    """
    owed = F.col("total_amount") - F.col("paid_amount")
    name = F.lower(js_trim(F.col("shop_name")))
    return unrefunded(receipts).groupBy(F.nullif(name, F.lit("")).alias("shop")).agg(
        F.count(F.lit(1)).alias("receipts"),
        total(F.sum("total_amount")).alias("billed"),
        total(F.sum("paid_amount")).alias("paid"),
        total(F.sum(F.when(owed > 0, owed).otherwise(0))).alias("due"),
        F.max("created_at").alias("last_sale"),
        F.min(F.when(owed > 0, F.col("created_at"))).alias("oldest_due"),
    )


SHOP_ACCOUNTS_SQL = r"""
WITH named AS (
  SELECT *, greatest(total_amount - paid_amount, 0) AS owed,
         lower(regexp_replace(shop_name, '^[\s\x{0B}\x{A0}\x{FEFF}\p{Z}]+|[\s\x{0B}\x{A0}\x{FEFF}\p{Z}]+$', '', 'g')) AS shop
  FROM receipts WHERE deleted_at IS NULL
)
SELECT nullif(shop, '') AS shop, count(*) AS receipts, CAST(sum(total_amount) AS DECIMAL(18,2)) AS billed,
       CAST(sum(paid_amount) AS DECIMAL(18,2)) AS paid, CAST(sum(owed) AS DECIMAL(18,2)) AS due,
       max(created_at) AS last_sale, min(created_at) FILTER (owed > 0) AS oldest_due
FROM named GROUP BY 1
"""


def model_sales(receipts: DataFrame, lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Per UTC month and model: receipts, pieces and amount before discount, legacy and pack sales together.

    Lines are added up per receipt first, so counting receipts needs no second copy of the rows.
    """
    figures = line_figures()
    sold = lines.select(
        "sale_id", "item_variant_id", F.coalesce("model_id_at_sale", "legacy_model_id_at_sale").alias("named"),
        (figures["number_of_packs"].cast("long") * figures["sizes_per_pack"]).alias("pieces"), figures["subtotal"].alias("gross"),
    )
    sales = unrefunded(receipts).select(F.col("id").alias("sale_id"), F.trunc(F.to_date("created_at"), "month").alias("month"))
    items = variants.select(F.col("id").alias("item_variant_id"), "item_id")
    per_receipt = (
        sold.join(items, "item_variant_id", "left").join(sales, "sale_id")
        .groupBy("month", F.coalesce("named", "item_id").alias("model_id"), "sale_id").agg(F.sum("pieces").alias("pieces"), F.sum("gross").alias("gross"))
    )
    return per_receipt.groupBy("month", "model_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("pieces").alias("pieces"), total(F.sum("gross")).alias("gross")
    )


MODEL_SALES_SQL = """
SELECT CAST(date_trunc('month', r.created_at) AS DATE) AS month,
       coalesce(l.model_id_at_sale, l.legacy_model_id_at_sale, v.item_id) AS model_id,
       count(DISTINCT r.id) AS receipts,
       CAST(sum(CAST(coalesce(l.number_of_packs, l.quantity, 0) AS BIGINT)
         * CASE WHEN l.pack_id IS NULL AND l.item_variant_id IS NOT NULL THEN 1 ELSE coalesce(l.sizes_per_pack_at_sale, 1) END) AS BIGINT) AS pieces,
       CAST(sum(coalesce(l.line_subtotal, coalesce(l.number_of_packs, l.quantity, 0)
         * coalesce(l.pack_price_at_sale, l.model_price_at_sale, l.legacy_model_price_at_sale, l.unit_price_at_sale, 0))) AS DECIMAL(18,2)) AS gross
FROM receipt_lines l JOIN receipts r ON r.id = l.sale_id AND r.deleted_at IS NULL
LEFT JOIN legacy_variants v ON v.id = l.item_variant_id
GROUP BY 1, 2
"""


def restock_plan(
    models: DataFrame, colours: DataFrame, packs: DataFrame, receipts: DataFrame, lines: DataFrame, as_of="2026-12-01T00:00:00Z", days: int = 30
) -> DataFrame:
    """Per sellable pack: stock, packs sold in the ``days`` before ``as_of``, and the days that the stock lasts at that pace.

    A pack without stock lasts 0 days; one that did not sell has no figure.
    """
    end = parse_instant(as_of)
    recent = unrefunded(receipts).where((F.col("created_at") >= instant(end - dt.timedelta(days=days))) & (F.col("created_at") < instant(end)))
    sold = (
        lines.where(F.col("pack_id").isNotNull()).select("sale_id", "pack_id", "number_of_packs")
        .join(recent.select(F.col("id").alias("sale_id")), "sale_id")
        .groupBy("pack_id").agg(F.sum("number_of_packs").alias("packs_sold"))
    )
    planned = stock_levels(models, colours, packs).select("pack_id", "stock_quantity").join(sold, "pack_id", "left")
    pace = F.coalesce("packs_sold", F.lit(0))
    lasts = F.when(F.col("stock_quantity") <= 0, 0.0).when(pace != 0, F.col("stock_quantity").cast("double") * days / pace)
    return planned.select("pack_id", "stock_quantity", pace.cast("long").alias("packs_sold"), lasts.alias("days_left"))


RESTOCK_PLAN_SQL = """
WITH sold AS (
  SELECT l.pack_id, coalesce(sum(l.number_of_packs), 0) AS packs_sold
  FROM receipt_lines l JOIN receipts r ON r.id = l.sale_id
  WHERE r.deleted_at IS NULL AND r.created_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND r.created_at < TIMESTAMPTZ '2026-12-01 00:00:00+00'
  GROUP BY l.pack_id
)
SELECT p.id AS pack_id, p.stock_quantity, CAST(coalesce(s.packs_sold, 0) AS BIGINT) AS packs_sold,
       CASE WHEN p.stock_quantity <= 0 THEN 0.0 WHEN coalesce(s.packs_sold, 0) <> 0 THEN CAST(p.stock_quantity AS DOUBLE) * 30 / s.packs_sold END AS days_left
FROM packs p JOIN model_colours c ON c.id = p.model_colour_id JOIN catalogue_models m ON m.id = c.model_id
LEFT JOIN sold s ON s.pack_id = p.id
WHERE p.is_active AND c.is_active AND m.is_active
"""


def bought_together(receipts: DataFrame, lines: DataFrame, n: int = 3) -> DataFrame:
    """For each model, the ``n`` others that most receipts hold beside it; ties go by model id.

    Every pair of models on a receipt is counted once, with the smaller id first, and the counts are
    mirrored afterwards: that halves the rows to add up. Partial sums leave one row per pair and task.
    """
    baskets = (
        lines.select("sale_id", F.coalesce("model_id_at_sale", "legacy_model_id_at_sale").alias("model_id")).where(F.col("model_id").isNotNull())
        .join(unrefunded(receipts).select(F.col("id").alias("sale_id")), "sale_id").distinct()
    )
    others = baskets.withColumnRenamed("model_id", "other_model_id")
    pairs = baskets.join(others, "sale_id").where("model_id < other_model_id").groupBy("model_id", "other_model_id").agg(F.count(F.lit(1)).alias("receipts"))
    either = F.array(F.struct("model_id", "other_model_id"), F.struct(F.col("other_model_id").alias("model_id"), F.col("model_id").alias("other_model_id")))
    best = F.row_number().over(Window.partitionBy("model_id").orderBy(F.desc("receipts"), "other_model_id"))
    return (
        pairs.select(F.inline(either), "receipts").withColumn("rank", best).where(F.col("rank") <= n)
        .select("model_id", "rank", "other_model_id", "receipts")
    )


BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT l.sale_id, coalesce(l.model_id_at_sale, l.legacy_model_id_at_sale) AS model_id
  FROM receipt_lines l JOIN receipts r ON r.id = l.sale_id AND r.deleted_at IS NULL
  WHERE coalesce(l.model_id_at_sale, l.legacy_model_id_at_sale) IS NOT NULL
), counted AS (
  SELECT a.model_id, b.model_id AS other_model_id, count(*) AS receipts
  FROM baskets a JOIN baskets b ON a.sale_id = b.sale_id AND a.model_id <> b.model_id GROUP BY ALL
)
SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY receipts DESC, other_model_id) AS INTEGER) AS rank, other_model_id, receipts
FROM counted QUALIFY rank <= 3
"""
