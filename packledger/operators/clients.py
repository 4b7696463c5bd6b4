"""Clients and what they owe: a directory drawn from receipts, and the monthly close of the books."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packledger.functions.linking import linked_groups
from packledger.functions.money import total
from packledger.functions.text import js_trim
from packledger.functions.timeutil import wallclock_utc


def _filled(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def client_directory(receipts: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per client: contact details, number of receipts, amounts billed and due, and the latest sale.

    Receipts belong together if they have the same digits in the phone number, or the same name and
    shop without case and outer white space, also by way of other receipts. Those with neither share
    one row without a client. Refunded receipts link and count, but bill nothing.

    Receipts that write the same contact are added up first; only these sums are linked, so a
    client with a large part of all receipts is a few rows.
    """
    phone = _filled(F.regexp_replace("customer_phone", "[^0-9]", ""))
    name, shop = (_filled(F.lower(js_trim(F.col(column)))) for column in ("customer_name", "shop_name"))
    standing, owed = F.col("deleted_at").isNull(), F.col("total_amount") - F.col("paid_amount")

    def newest(column: str, key: str) -> Column:
        return F.max(F.when(F.col(key).isNotNull(), F.struct("created_at", "id", F.col(column).alias("value")))).alias(column)

    contacts = keep(
        receipts.select("*", phone.alias("_phone"), name.alias("_name"), shop.alias("_shop"))
        .withColumn("_named", F.when(F.col("_name").isNotNull() & F.col("_shop").isNotNull(), F.struct("_name", "_shop")))
        .groupBy("_phone", "_named").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("receipts"),
            F.sum(F.when(standing, F.col("total_amount"))).alias("billed"), F.sum(F.when(standing & (owed > 0), owed)).alias("due"),
            F.max("created_at").alias("last_sale"),
            newest("customer_name", "_name"), newest("customer_phone", "_phone"), newest("shop_name", "_shop"),
        )
    )
    # The smallest receipt with a phone, or with a name and shop, stands for it.
    by_phone, by_name = (
        keep(contacts.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("id").alias(first)))
        for key, first in (("_phone", "by_phone"), ("_named", "by_name"))
    )
    placed = keep(contacts.join(by_phone, "_phone", "left").join(by_name, "_named", "left"))
    groups = linked_groups(placed.select(F.col("by_phone").alias("a"), F.col("by_name").alias("b")), keep)
    details = {"name": "customer_name", "phone": "customer_phone", "shop": "shop_name"}
    return (
        placed.withColumn("node", F.coalesce("by_phone", "by_name")).join(groups, "node", "left")
        .groupBy(F.coalesce("root", "node").alias("client_id")).agg(
            F.sum("receipts").alias("receipts"), total(F.coalesce(F.sum("billed"), F.lit(0))).alias("billed"),
            total(F.coalesce(F.sum("due"), F.lit(0))).alias("due"), F.max("last_sale").alias("last_sale"),
            *[F.max(column)["value"].alias(name) for name, column in details.items()],
        )
        .withColumns({name: F.when(F.col("client_id").isNotNull(), F.col(name)) for name in details})
    )


def unbookable_reason(receipts: DataFrame) -> DataFrame:
    """``receipts`` with the ``reason`` why a receipt cannot be booked, null if it can."""
    paid_at = wallclock_utc(F.col("paid_at"))
    later = F.col("paid_amount") > F.col("deposit_amount")
    ordered = (F.col("deposit_amount") >= 0) & ~later.isNull() & (F.col("deposit_amount") <= F.col("paid_amount")) & (F.col("paid_amount") <= F.col("total_amount"))
    reason = (
        F.when(~F.coalesce(ordered, F.lit(False)), "amounts out of order")
        .when(F.col("deleted_at") < F.col("created_at"), "refunded before the sale")
        .when(later & paid_at.isNull(), "payment without a date")
        .when(later & (paid_at < F.col("created_at")), "paid before the sale")
        .when(later & (paid_at > F.col("deleted_at")), "paid after the refund")
    )
    return receipts.withColumn("reason", reason)


def receivables_close(receipts: DataFrame) -> DataFrame:
    """Per UTC month: what clients owed at its start, were billed, paid, had cancelled, and owed at its end.

    A receipt is billed, and its deposit collected, when it is made; the rest is collected when it is
    paid, and what is open at a refund is cancelled. Receipts whose amounts or dates contradict each
    other are only counted, as ``set_aside``. Quiet months between others have a row.
    """
    none = F.lit(0).cast("decimal(12,2)")

    def booking(at: Column, billed=none, collected=none, cancelled=none, set_aside=0) -> Column:
        return F.struct(
            F.trunc(F.to_date(at), "month").alias("month"), billed.alias("billed"), collected.cast("decimal(13,2)").alias("collected"),
            cancelled.cast("decimal(13,2)").alias("cancelled"), F.lit(set_aside).alias("set_aside"),
        )

    amount = {name: F.col(f"{name}_amount") for name in ("total", "deposit", "paid")}
    booked = F.array(
        booking(F.col("created_at"), billed=amount["total"], collected=amount["deposit"]),
        booking(wallclock_utc(F.col("paid_at")), collected=amount["paid"] - amount["deposit"]),
        booking(F.col("deleted_at"), cancelled=F.when(F.col("deleted_at").isNotNull(), amount["total"] - amount["paid"]).otherwise(0)),
    )
    months = (
        unbookable_reason(receipts)
        .select(F.inline(F.when(F.col("reason").isNull(), booked).otherwise(F.array(booking(F.col("created_at"), set_aside=1)))))
        .where("billed > 0 OR collected > 0 OR cancelled > 0 OR set_aside > 0")
        .groupBy("month").agg(*[F.sum(name).alias(name) for name in ("billed", "collected", "cancelled", "set_aside")])
    )
    calendar = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
    change = F.col("billed") - F.col("collected") - F.col("cancelled")
    return (
        calendar.join(months, "month", "left").na.fill(0, ["set_aside"])
        .withColumns({name: total(F.coalesce(name, F.lit(0))) for name in ("billed", "collected", "cancelled")})
        .withColumn("closing", total(F.sum(change).over(so_far)))
        .select("month", total(F.col("closing") - change).alias("opening"), "billed", "collected", "cancelled", "closing", "set_aside")
    )


RECEIVABLES_CLOSE_SQL = """
WITH judged AS (
  SELECT *, timezone('UTC', paid_at) AS settled_at, paid_amount > deposit_amount AS later FROM receipts
), sorted AS (
  SELECT *, 0 <= deposit_amount AND deposit_amount <= paid_amount AND paid_amount <= total_amount
            AND (deleted_at IS NULL OR deleted_at >= created_at)
            AND (NOT later OR (settled_at IS NOT NULL AND settled_at >= created_at AND (deleted_at IS NULL OR settled_at <= deleted_at))) AS fine
  FROM judged
), booked AS (
  SELECT date_trunc('month', created_at) AS month, total_amount AS billed, deposit_amount AS collected, 0 AS cancelled, 0 AS aside FROM sorted WHERE fine
  UNION ALL SELECT date_trunc('month', settled_at), 0, paid_amount - deposit_amount, 0, 0 FROM sorted WHERE fine AND later
  UNION ALL SELECT date_trunc('month', deleted_at), 0, 0, total_amount - paid_amount, 0 FROM sorted WHERE fine AND deleted_at IS NOT NULL
  UNION ALL SELECT date_trunc('month', created_at), 0, 0, 0, 1 FROM sorted WHERE NOT fine
), active AS (
  SELECT * FROM booked WHERE billed > 0 OR collected > 0 OR cancelled > 0 OR aside > 0
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM active
), sums AS (
  SELECT m.month, coalesce(sum(billed), 0) AS billed, coalesce(sum(collected), 0) AS collected,
         coalesce(sum(cancelled), 0) AS cancelled, coalesce(sum(aside), 0) AS set_aside
  FROM months m LEFT JOIN active a ON CAST(a.month AS DATE) = m.month GROUP BY m.month
), closed AS (SELECT *, sum(billed - collected - cancelled) OVER (ORDER BY month) AS closing FROM sums)
SELECT month, CAST(closing - billed + collected + cancelled AS DECIMAL(18,2)) AS opening, CAST(billed AS DECIMAL(18,2)) AS billed,
       CAST(collected AS DECIMAL(18,2)) AS collected, CAST(cancelled AS DECIMAL(18,2)) AS cancelled,
       CAST(closing AS DECIMAL(18,2)) AS closing, CAST(set_aside AS BIGINT) AS set_aside
FROM closed
"""
