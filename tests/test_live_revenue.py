"""The live revenue stream equals the whole-table computation, across a restart."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from packledger import schemas
from packledger.sources.tables import open_tables
from packledger.streaming.live_revenue import live_revenue_batch, run_live_revenue

from compare import rows


def test_stream_equals_batch_with_restart(spark, sf001, tmp_path):
    t = open_tables(spark, sf001)
    requests = t.api_requests
    sources = [tmp_path / name for name in ("receipts", "lines", "requests")]
    t.receipts.coalesce(1).write.parquet(str(sources[0] / "part=0"))
    t.receipt_lines.coalesce(1).write.parquet(str(sources[1] / "part=0"))
    cut = "2026-12-15"
    requests.where(F.col("requested_at") < cut).coalesce(1).write.parquet(str(sources[2] / "part=0"))
    run = lambda: run_live_revenue(spark, *map(str, sources), str(tmp_path / "run"), files_per_trigger=1)
    run()
    later = requests.where(F.col("requested_at") >= cut)
    later.coalesce(1).write.parquet(str(sources[2] / "part=1"))
    # The same requests delivered again must not count twice.
    later.coalesce(1).write.parquet(str(sources[2] / "part=2"))
    assert rows(run().collect()) == rows(live_revenue_batch(t.receipts, t.receipt_lines, requests).collect())


def test_a_refund_that_restores_nothing_keeps_its_revenue(spark, tmp_path):
    """Requests, receipts and lines are made up for the test and arrive one kind after the other, in any order."""
    day = dt.datetime(2026, 12, 1, 12)
    sales = {"good": 10, "stuck": 20, "late": 40, "open": 80}
    receipts = [
        {"id": key, "total_amount": Decimal(n), "deposit_amount": Decimal(0), "paid_amount": Decimal(0 if key == "open" else n), "paid_at": day, "created_at": day, "updated_at": day}
        for key, n in sales.items()
    ]
    receipts[-1]["paid_at"] = None
    lines = [{"id": key, "sale_id": key, "pack_id": "p", "number_of_packs": 0 if key in ("stuck", "late") else 1} for key in sales]

    def ask(name, method, path, hour=1):
        return {"request_id": name, "requested_at": day + dt.timedelta(days=1, hours=hour), "method": method, "path": f"/api/sales/{path}"}

    refunds = [ask(key, "DELETE", key) for key in ("good", "stuck", "late", "unknown")]
    pays = [ask("pay", "PATCH", "open/pay"), ask("pay", "PATCH", "open/pay"), ask("again", "PATCH", "open/pay", 30)]
    sources = {name: str(tmp_path / name) for name in ("receipts", "lines", "requests")}
    kinds = {"receipts": schemas.RECEIPTS, "lines": schemas.RECEIPT_LINES, "requests": schemas.API_REQUESTS}

    def arrive(name, records):
        frame = spark.createDataFrame([tuple(record.get(column) for column in kinds[name].fieldNames()) for record in records], kinds[name])
        frame.coalesce(1).write.mode("append").parquet(sources[name])

    def run():
        return {row["day"].day: row["amount"] for row in run_live_revenue(spark, *sources.values(), str(tmp_path / "run"), "UTC").collect()}

    arrive("requests", refunds[1:])
    arrive("lines", lines[:2])
    arrive("receipts", receipts)
    assert run() == {1: Decimal("30.00")}  # the line that saves "late" is still on its way
    arrive("requests", refunds[:1] + pays)
    arrive("lines", lines[2:])
    assert run() == {1: Decimal("60.00"), 2: Decimal("80.00")}
    assert run() == {1: Decimal("60.00"), 2: Decimal("80.00")}
