"""Report jobs over a table folder: revenue, balances and ledger totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packledger.operators import revenue
from packledger.sources.tables import open_tables


def daily_revenue(spark: SparkSession, path: str, as_of="2026-12-01T00:00:00Z", days: int = 30) -> DataFrame:
    """Cash received per UTC day over the lookback window, unrefunded receipts only."""
    return revenue.daily_revenue(open_tables(spark, path).receipts, as_of, days)


def revenue_by_day(spark: SparkSession, path: str, tz: str = revenue.DEFAULT_TZ) -> DataFrame:
    """Collected cash per local calendar day over all unrefunded receipts."""
    return revenue.revenue_by_day(open_tables(spark, path).receipts, tz)


def payment_events(spark: SparkSession, path: str) -> DataFrame:
    """Every receipt's dated cash events: deposit at creation, later balance payment."""
    return revenue.payment_events(open_tables(spark, path).receipts)


def payment_balances(spark: SparkSession, path: str) -> DataFrame:
    """Per receipt: amount still owed and payment status."""
    return revenue.payment_balances(open_tables(spark, path).receipts)


def ledger_totals(spark: SparkSession, path: str) -> DataFrame:
    """One-row ledger summary: receipts, collected, outstanding and dated cash."""
    return revenue.ledger_totals(open_tables(spark, path).receipts)


def revenue_chart(spark: SparkSession, path: str, tz: str = revenue.DEFAULT_TZ, n: int = 14) -> DataFrame:
    """Bar heights for the newest n days of collected revenue."""
    daily = revenue.revenue_by_day(open_tables(spark, path).receipts, tz)
    return revenue.revenue_chart(daily, n)


def dashboard_kpis(spark: SparkSession, path: str, as_of="2026-11-30T12:00:00Z", tz: str = revenue.DEFAULT_TZ) -> DataFrame:
    """Dashboard figures for the local day of ``as_of``."""
    t = open_tables(spark, path)
    return revenue.dashboard_kpis(
        t.catalogue_models, t.model_colours, t.packs, t.receipts, t.receipt_lines, as_of, tz
    )
