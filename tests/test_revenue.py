import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from packledger import schemas
from packledger.operators import revenue



def _receipts(spark, rows):
    base = dict.fromkeys(schemas.RECEIPTS.fieldNames())
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], schemas.RECEIPTS)


def test_payment_events_deposit_then_settlement(spark):
    created = dt.datetime(2026, 7, 1, 10, 0)
    df = _receipts(spark, [
        dict(id="a", total_amount=Decimal("1000.00"), deposit_amount=Decimal("250.00"),
             paid_amount=Decimal("250.00"), created_at=created),
        dict(id="b", total_amount=Decimal("1000.00"), deposit_amount=Decimal("250.00"),
             paid_amount=Decimal("1000.00"), created_at=created, paid_at=dt.datetime(2026, 7, 13)),
        dict(id="c", total_amount=Decimal("1000.00"), deposit_amount=Decimal("1000.00"),
             paid_amount=Decimal("1000.00"), created_at=created, paid_at=created),
    ])
    got = sorted((r.sale_id, r.seq, r.amount) for r in revenue.payment_events(df).collect())
    assert got == [("a", 1, Decimal("250.00")), ("b", 1, Decimal("250.00")),
                   ("b", 2, Decimal("750.00")), ("c", 1, Decimal("1000.00"))]
    bal = {r.sale_id: (r.outstanding, r.status) for r in revenue.payment_balances(df).collect()}
    assert bal["a"] == (Decimal("750.00"), "Part paid")
    assert bal["b"] == (Decimal("0.00"), "Paid")


def test_zero_deposit_day_only_in_daily_revenue(spark):
    df = _receipts(spark, [dict(id="z", total_amount=Decimal("80.00"), deposit_amount=Decimal("0.00"),
                                paid_amount=Decimal("0.00"), created_at=dt.datetime(2026, 11, 20, 9))])
    daily = revenue.daily_revenue(df, "2026-12-01T00:00:00Z", 30).collect()
    assert [(r.day, r.total) for r in daily] == [(dt.date(2026, 11, 20), Decimal("0.00"))]
    assert revenue.revenue_by_day(df).count() == 0


def test_refunded_receipts_never_count(spark):
    df = _receipts(spark, [dict(id="r", total_amount=Decimal("5.00"), deposit_amount=Decimal("5.00"),
                                paid_amount=Decimal("5.00"), created_at=dt.datetime(2026, 11, 20),
                                deleted_at=dt.datetime(2026, 11, 21))])
    assert revenue.daily_revenue(df).count() == 0
    row = revenue.ledger_totals(df).collect()[0]
    assert row.receipts == 1 and row.collected == Decimal("0.00")




def test_load_tables_fails_on_a_changed_type(spark, tmp_path):
    from pyspark.sql import functions as F

    from packledger.sources.tables import SchemaMismatch, load_tables

    bad = tmp_path / "tables"
    for name, schema in schemas.DOMAIN_TABLES.items():
        frame = spark.createDataFrame([], schema)
        if name == "packs":
            frame = frame.withColumn("stock_quantity", F.col("stock_quantity").cast("string"))
        frame.write.parquet(str(bad / name))
    with pytest.raises(SchemaMismatch, match="stock_quantity"):
        load_tables(spark, str(bad))


def test_discount_aware_audits_accept_undiscounted_pack_sales(spark):
    from packledger.operators import audits

    base = dict.fromkeys(schemas.RECEIPT_LINES.fieldNames())
    lines = spark.createDataFrame([Row(**{**base, "id": "l1", "sale_id": "s", "pack_id": "p", "number_of_packs": 2,
                                          "line_subtotal": Decimal("60.06"), "discount_allocation": Decimal("0.00"),
                                          "final_line_total": Decimal("60.06")})], schemas.RECEIPT_LINES)
    sales = _receipts(spark, [dict(id="s", total_amount=Decimal("52.55"), discount_percentage=Decimal("12.50"),
                                   deposit_amount=Decimal("10.00"), paid_amount=Decimal("10.00"),
                                   created_at=dt.datetime(2026, 12, 1))])
    literal = audits.allocation_audit(sales, lines).collect()[0]
    aware = audits.allocation_audit(sales, lines, discount_aware=True).collect()[0]
    assert literal.mismatched_receipts == 1 and aware.mismatched_receipts == 0
