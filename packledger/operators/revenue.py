"""Cash-basis revenue: payment events, balances and per-day totals.

A receipt brings in cash at most twice: its deposit when it is created, and the
rest of what was paid when it is settled. Refunded receipts (``deleted_at`` set)
are erased from revenue history on every day. All sums are exact decimals and are
aggregated with a map-side partial sum before the single shuffle on the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packledger.functions.frames import side_by_side
from packledger.functions.money import dec, total
from packledger.functions.timeutil import (
    as_wallclock_utc,
    instant,
    local_day,
    parse_instant,
    utc_day,
    wallclock_utc,
)
from packledger.operators.catalogue import active_packs

DEFAULT_TZ = "Africa/Cairo"


def _event(seq: int, ts: Column, amount: Column) -> Column:
    return F.struct(F.lit(seq).alias("seq"), ts.alias("ts"), amount.alias("amount"))


def _events_column(r: DataFrame) -> Column:
    """The receipt's dated cash events: deposit > 0 at creation, then a later balance > 0."""
    paid_at = wallclock_utc(F.col("paid_at"))
    balance = (F.col("paid_amount") - F.col("deposit_amount")).cast("decimal(12,2)")
    return F.filter(
        F.array(
            _event(1, F.col("created_at"), F.col("deposit_amount")),
            _event(2, paid_at, balance),
        ),
        lambda e: (e["amount"] > 0) & e["ts"].isNotNull(),
    )


def payment_events(receipts: DataFrame) -> DataFrame:
    """One row per cash event of every receipt, refunded ones included."""
    return receipts.select(F.col("id").alias("sale_id"), F.inline(_events_column(receipts))).select(
        "sale_id", F.col("seq").cast("int").alias("seq"), "ts", "amount"
    )


def unrefunded(receipts: DataFrame) -> DataFrame:
    return receipts.where(F.col("deleted_at").isNull())


def revenue_by_day(receipts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Collected cash per local calendar day in ``tz`` over all unrefunded receipts."""
    events = payment_events(
        unrefunded(receipts).select("id", "created_at", "paid_at", "deposit_amount", "paid_amount")
    )
    return events.groupBy(local_day(F.col("ts"), tz).alias("day")).agg(
        total(F.sum("amount")).alias("amount")
    )


def daily_revenue(receipts: DataFrame, as_of="2026-12-01T00:00:00Z", days: int = 30) -> DataFrame:
    """Cash received per UTC day for unrefunded receipts, looking back ``days`` from ``as_of``.

    A receipt adds its deposit on its creation day when it was created on or after
    ``from = as_of - days``, even a zero deposit; it adds ``total - deposit`` on its
    payment day when paid after creation and on or after ``from``. There is no upper
    bound, so payments dated after ``as_of`` count too.
    """
    start = parse_instant(as_of) - dt.timedelta(days=days)
    lo = instant(start)
    paid_at = wallclock_utc(F.col("paid_at"))
    live = (
        unrefunded(receipts)
        .select("created_at", "paid_at", "deposit_amount", "total_amount")
        # Only receipts touching the window; both halves are pushed to the Parquet scan.
        .where((F.col("created_at") >= lo) | (F.col("paid_at") >= as_wallclock_utc(lo)))
    )
    events = F.filter(
        F.array(
            F.struct(
                (F.col("created_at") >= lo).alias("keep"),
                utc_day(F.col("created_at")).alias("day"),
                F.col("deposit_amount").cast("decimal(13,2)").alias("amount"),
            ),
            F.struct(
                ((paid_at > F.col("created_at")) & (paid_at >= lo)).alias("keep"),
                utc_day(paid_at).alias("day"),
                (F.col("total_amount") - F.col("deposit_amount")).alias("amount"),
            ),
        ),
        lambda e: F.coalesce(e["keep"], F.lit(False)),
    )
    return (
        live.select(F.inline(events))
        .groupBy("day")
        .agg(total(F.sum("amount")).alias("total"))
    )


def payment_balances(receipts: DataFrame) -> DataFrame:
    """Per receipt, refunded included: the amount still owed and the payment status."""
    owed = F.greatest(F.col("total_amount") - F.col("paid_amount"), dec("0", 13, 2))
    status = (
        F.when(F.col("deleted_at").isNotNull(), "Refunded")
        .when(F.col("paid_amount") >= F.col("total_amount"), "Paid")
        .otherwise("Part paid")
    )
    return receipts.select(
        F.col("id").alias("sale_id"),
        "total_amount",
        "paid_amount",
        owed.cast("decimal(12,2)").alias("outstanding"),
        status.alias("status"),
    )


def ledger_totals(receipts: DataFrame) -> DataFrame:
    """One row: all receipts, and over unrefunded ones the cash collected, still owed and dated."""
    r = receipts.select(
        "id", "deleted_at", "created_at", "paid_at", "deposit_amount", "paid_amount", "total_amount"
    )
    live = F.col("deleted_at").isNull()
    owed = F.greatest(F.col("total_amount") - F.col("paid_amount"), dec("0", 13, 2))
    dated = F.aggregate(
        _events_column(r), dec("0", 18, 2), lambda acc, e: (acc + e["amount"]).cast("decimal(18,2)")
    )
    zero = dec("0")
    return r.agg(
        F.count(F.lit(1)).alias("receipts"),
        total(F.coalesce(F.sum(F.when(live, F.col("paid_amount"))), zero)).alias("collected"),
        total(F.coalesce(F.sum(F.when(live, owed)), zero)).alias("outstanding"),
        total(F.coalesce(F.sum(F.when(live, dated)), zero)).alias("event_total"),
    )


def revenue_chart(daily: DataFrame, n: int = 14) -> DataFrame:
    """Bar heights for the newest ``n`` days: ``max(2, 100 * amount / max(1, peak))``.

    ``daily`` is a revenue-by-day frame (``day``, ``amount``). The top-n is a
    bounded ``TakeOrderedAndProject``; the peak is a window over those n rows only.
    """
    newest = daily.orderBy(F.col("day").desc()).limit(n)
    peak = F.greatest(F.max("amount").over(Window.partitionBy()), dec("1"))
    height = F.greatest(F.lit(2.0), (F.col("amount") * 100 / peak).cast("double"))
    return newest.select("day", "amount", height.alias("height"))


# The same results stated in SQL (DuckDB) at the default parameters, used as
# independent checks over the same tables registered as views.

_EVENTS_CTE = """
ev AS (
    SELECT id AS sale_id, 1 AS seq, created_at AS ts, deposit_amount AS amount, deleted_at
    FROM receipts WHERE deposit_amount > 0
    UNION ALL
    SELECT id, 2, timezone('UTC', paid_at), CAST(paid_amount - deposit_amount AS DECIMAL(12,2)),
           deleted_at
    FROM receipts WHERE paid_at IS NOT NULL AND paid_amount - deposit_amount > 0
)"""

PAYMENT_EVENTS_SQL = f"""
WITH {_EVENTS_CTE}
SELECT sale_id, CAST(seq AS INTEGER) AS seq, ts, amount FROM ev
"""

DAILY_REVENUE_SQL = """
WITH r AS (
    SELECT created_at AT TIME ZONE 'UTC' AS c, paid_at AS p, deposit_amount AS dep,
           total_amount AS tot
    FROM receipts WHERE deleted_at IS NULL
), ev AS (
    SELECT CAST(c AS DATE) AS day, CAST(dep AS DECIMAL(18,2)) AS amount
    FROM r WHERE c >= TIMESTAMP '2026-11-01 00:00:00'
    UNION ALL
    SELECT CAST(p AS DATE), CAST(tot - dep AS DECIMAL(18,2))
    FROM r WHERE p > c AND p >= TIMESTAMP '2026-11-01 00:00:00'
)
SELECT day, CAST(SUM(amount) AS DECIMAL(18,2)) AS total FROM ev GROUP BY day
"""

REVENUE_BY_DAY_SQL = f"""
WITH {_EVENTS_CTE}
SELECT CAST(timezone('Africa/Cairo', ts) AS DATE) AS day,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM ev WHERE deleted_at IS NULL GROUP BY 1
"""

PAYMENT_BALANCES_SQL = """
SELECT id AS sale_id, total_amount, paid_amount,
       CAST(greatest(total_amount - paid_amount, 0) AS DECIMAL(12,2)) AS outstanding,
       CASE WHEN deleted_at IS NOT NULL THEN 'Refunded'
            WHEN paid_amount >= total_amount THEN 'Paid' ELSE 'Part paid' END AS status
FROM receipts
"""

LEDGER_TOTALS_SQL = f"""
WITH {_EVENTS_CTE}
SELECT (SELECT count(*) FROM receipts) AS receipts,
       (SELECT CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(18,2))
          FROM receipts WHERE deleted_at IS NULL) AS collected,
       (SELECT CAST(coalesce(sum(greatest(total_amount - paid_amount, 0)), 0) AS DECIMAL(18,2))
          FROM receipts WHERE deleted_at IS NULL) AS outstanding,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2))
          FROM ev WHERE deleted_at IS NULL) AS event_total
"""

REVENUE_CHART_SQL = f"""
WITH {_EVENTS_CTE},
daily AS (
    SELECT CAST(timezone('Africa/Cairo', ts) AS DATE) AS day,
           CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
    FROM ev WHERE deleted_at IS NULL GROUP BY 1
), newest AS (SELECT * FROM daily ORDER BY day DESC LIMIT 14)
SELECT day, amount,
       greatest(2.0, CAST(100 * amount AS DOUBLE)
                     / CAST(greatest((SELECT max(amount) FROM newest), 1) AS DOUBLE)) AS height
FROM newest
"""


def dashboard_kpis(models, colours, packs, receipts, lines, as_of="2026-11-30T12:00:00Z", tz=DEFAULT_TZ) -> DataFrame:
    """Dashboard figures: active models, stock of the packs in scope, low stock, today's cash and sales.

    Packs in scope are active packs of active colours whose model is active or is
    named by a pack line of any receipt. Today is the local date of ``as_of`` in ``tz``.
    """
    today = local_day(instant(as_of), tz)
    named = lines.where(F.col("model_id_at_sale").isNotNull()).select(
        F.col("model_id_at_sale").alias("model_id")
    ).distinct()
    scope = (
        models.where(F.col("is_active")).select(F.col("id").alias("model_id")).unionByName(named).distinct()
    )
    seen = active_packs(colours, packs).join(scope, "model_id", "left_semi")
    stock = seen.agg(
        F.coalesce(F.sum(F.col("stock_quantity").cast("long")), F.lit(0)).alias("pack_stock"),
        F.count_if(F.col("stock_quantity") <= 3).alias("low_stock"),
    )
    active = models.agg(F.count_if(F.col("is_active")).alias("active_models"))
    live = unrefunded(receipts).select("id", "created_at", "paid_at", "deposit_amount", "paid_amount")
    cash = payment_events(live).where(local_day(F.col("ts"), tz) == today).agg(
        total(F.coalesce(F.sum("amount"), dec("0"))).alias("today_revenue")
    )
    sales = live.agg(F.count_if(local_day(F.col("created_at"), tz) == today).alias("today_sales"))
    return side_by_side(active, stock, cash, sales).select(
        "active_models", "pack_stock", "low_stock", "today_revenue", "today_sales"
    )


DASHBOARD_KPIS_SQL = f"""
WITH {_EVENTS_CTE},
scope AS (
    SELECT id FROM catalogue_models WHERE is_active
    UNION SELECT model_id_at_sale FROM receipt_lines WHERE model_id_at_sale IS NOT NULL
), seen AS (
    SELECT p.stock_quantity FROM packs p JOIN model_colours c ON c.id = p.model_colour_id
    WHERE p.is_active AND c.is_active AND c.model_id IN (SELECT id FROM scope)
)
SELECT (SELECT count(*) FROM catalogue_models WHERE is_active) AS active_models,
       (SELECT CAST(coalesce(sum(stock_quantity), 0) AS BIGINT) FROM seen) AS pack_stock,
       (SELECT count(*) FROM seen WHERE stock_quantity <= 3) AS low_stock,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) FROM ev WHERE deleted_at IS NULL
          AND CAST(timezone('Africa/Cairo', ts) AS DATE) = DATE '2026-11-30') AS today_revenue,
       (SELECT count(*) FROM receipts WHERE deleted_at IS NULL
          AND CAST(timezone('Africa/Cairo', created_at) AS DATE) = DATE '2026-11-30') AS today_sales
"""
