"""Streaming jobs over a table folder, run to completion over what is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packledger.operators.revenue import DEFAULT_TZ
from packledger.session import run_dir, use_utc
from packledger.sources.tables import table_path
from packledger.streaming.live_revenue import run_live_revenue


def live_revenue(spark: SparkSession, path: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Cash per local day kept current by streams of receipts, pays and refunds."""
    use_utc(spark)
    return run_live_revenue(
        spark, *[table_path(path, name) for name in ("receipts", "receipt_lines", "api_requests")], run_dir(spark, "live-revenue"), tz
    )


def stream_requests(spark: SparkSession, path: str) -> DataFrame:
    """Apply the request log as a stream, publishing fresh tables after each micro-batch."""
    from packledger.streaming.requests import run_stream_requests

    use_utc(spark)
    return run_stream_requests(spark, path, table_path(path, "api_requests"), run_dir(spark, "stream-requests"))
