"""Carts being built on the sell page: merged adds per pack, and their totals.

Each add of a pack counts at least one pack (fractions truncated, null as 0) and
never more than the pack's stock; repeated adds accumulate up to the stock. As
every add is positive, capping once at the end equals capping after every add,
so adds are summed per (cart, pack) first; the packs are joined as stored (their ids are
unique), which lets Spark split the best-selling pack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packledger.functions.money import percent_of


def merge_cart_lines(adds: DataFrame, packs: DataFrame) -> DataFrame:
    """One line per (cart, pack) with its quantity, first add and the stock left."""
    live = packs.where("is_active AND stock_quantity > 0").select(F.col("id").alias("pack_id"), F.col("stock_quantity").alias("stock"))
    asked = F.greatest(F.lit(1), F.coalesce(F.col("number_of_packs"), F.lit(0.0)).cast("long"))
    merged = (
        adds.dropDuplicates(["cart_id", "seq"]).groupBy("cart_id", "pack_id")
        .agg(F.min("seq").alias("first_seq"), F.sum(F.least(asked, F.lit(1 << 31))).alias("_sum"))
        .join(live, "pack_id")
    )
    quantity = F.least(F.col("_sum"), F.col("stock").cast("long")).cast("int")
    return merged.select(
        "cart_id", "pack_id", "first_seq", quantity.alias("quantity"),
        (F.col("stock") - quantity).cast("int").alias("remaining"),
    )


def cart_totals(lines: DataFrame, models: DataFrame, colours: DataFrame, packs: DataFrame, pct="0") -> DataFrame:
    """Per cart: packs, pieces, subtotal, half-up discount once per cart, total."""
    p = packs.groupBy(F.col("id").alias("pack_id")).agg(
        F.first("model_colour_id").alias("colour_id"), F.first("sizes_per_pack").alias("sizes_per_pack")
    )
    c = colours.groupBy(F.col("id").alias("colour_id")).agg(F.first("model_id").alias("model_id"))
    m = models.groupBy(F.col("id").alias("model_id")).agg(F.first("price").alias("price"))
    priced = lines.join(p, "pack_id").join(c, "colour_id").join(m, "model_id").withColumn(
        "line_subtotal", F.col("price") * F.col("sizes_per_pack") * F.col("quantity")
    )
    per_cart = priced.groupBy("cart_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("packs"),
        F.sum(F.col("quantity").cast("long") * F.col("sizes_per_pack")).alias("pieces"),
        F.sum("line_subtotal").cast("decimal(18,2)").alias("subtotal"),
    )
    rate = F.lit(str(pct)).cast("decimal(5,2)")
    discount = percent_of(F.col("subtotal"), rate).cast("decimal(18,2)")
    return per_cart.select(
        "cart_id", "packs", "pieces", "subtotal", discount.alias("discount"),
        (F.col("subtotal") - discount).cast("decimal(18,2)").alias("total"),
    )


MERGE_CART_LINES_SQL = """
WITH a AS (SELECT DISTINCT ON (cart_id, seq) * FROM cart_adds),
p AS (SELECT id, first(stock_quantity) AS stock FROM packs WHERE is_active GROUP BY id),
q AS (
    SELECT a.cart_id, a.pack_id, a.seq, p.stock,
           least(greatest(1, CAST(trunc(coalesce(a.number_of_packs, 0)) AS BIGINT)), p.stock) AS q
    FROM a JOIN p ON p.id = a.pack_id
)
SELECT cart_id, pack_id, min(seq) AS first_seq, CAST(least(sum(q), first(stock)) AS INTEGER) AS quantity,
       CAST(first(stock) - least(sum(q), first(stock)) AS INTEGER) AS remaining
FROM q WHERE q > 0 GROUP BY cart_id, pack_id
"""

CART_TOTALS_SQL = f"""
WITH l AS ({MERGE_CART_LINES_SQL}),
p AS (SELECT id, first(model_colour_id) AS colour_id, first(sizes_per_pack) AS sizes FROM packs GROUP BY id),
c AS (SELECT id, first(model_id) AS model_id FROM model_colours GROUP BY id),
m AS (SELECT id, first(price) AS price FROM catalogue_models GROUP BY id),
x AS (
    SELECT l.cart_id, l.quantity, p.sizes, m.price * p.sizes * l.quantity AS sub
    FROM l JOIN p ON p.id = l.pack_id JOIN c ON c.id = p.colour_id JOIN m ON m.id = c.model_id
)
SELECT cart_id, CAST(sum(quantity) AS BIGINT) AS packs, CAST(sum(CAST(quantity AS BIGINT) * sizes) AS BIGINT) AS pieces,
       CAST(sum(sub) AS DECIMAL(18,2)) AS subtotal, CAST(0 AS DECIMAL(18,2)) AS discount,
       CAST(sum(sub) AS DECIMAL(18,2)) AS total
FROM x GROUP BY cart_id
"""
