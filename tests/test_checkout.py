"""Checkout, payment, refund and purge jobs on small made-up catalogues and request logs."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from packledger import schemas
from packledger.operators import checkout
from packledger.plans import requests as jobs
from packledger.sources.tables import Tables

T0 = dt.datetime(2026, 12, 2, 9, 0)
M1, C1, P1 = "00000000-0000-4000-8000-000000000001", "00000000-0000-4000-8000-000000000011", "00000000-0000-4000-8000-000000000111"
P2, P3 = "00000000-0000-4000-8000-000000000112", "00000000-0000-4000-8000-000000000113"
M2, C2, P9 = "00000000-0000-4000-8000-000000000002", "00000000-0000-4000-8000-000000000022", "00000000-0000-4000-8000-000000000222"


def _frame(spark, schema, rows):
    base = dict.fromkeys(schema.fieldNames())
    stamp = dict(created_at=T0 - dt.timedelta(days=30), updated_at=T0 - dt.timedelta(days=30), sync_status="synced")
    return spark.createDataFrame([Row(**{**base, **stamp, **r}) for r in rows], schema)


def _catalogue(spark, stocks=(5, 5, 5)):
    models = _frame(spark, schemas.CATALOGUE_MODELS, [
        dict(id=M1, model_number="M123", price=Decimal("10.01"), material="Silk", is_active=True),
        dict(id=M2, model_number="M200", price=Decimal("5.55"), is_active=True),
    ])
    colours = _frame(spark, schemas.MODEL_COLOURS, [
        dict(id=C1, model_id=M1, name="Black", is_active=True), dict(id=C2, model_id=M2, name="Gold", is_active=True),
    ])
    packs = _frame(spark, schemas.PACKS, [
        dict(id=P1, model_colour_id=C1, sizes_per_pack=3, stock_quantity=stocks[0], is_active=True),
        dict(id=P2, model_colour_id=C1, sizes_per_pack=2, stock_quantity=stocks[1], is_active=True),
        dict(id=P9, model_colour_id=C2, sizes_per_pack=3, stock_quantity=stocks[2], is_active=True),
    ])
    return models, colours, packs


def _bundle(spark, requests, stocks=(5, 5, 5), receipts=(), lines=()):
    models, colours, packs = _catalogue(spark, stocks)
    return Tables(spark, "/nonexistent").replace(
        catalogue_models=models, model_colours=colours, packs=packs,
        receipts=_frame(spark, schemas.RECEIPTS, list(receipts)),
        receipt_lines=_frame(spark, schemas.RECEIPT_LINES, list(lines)),
        legacy_variants=_frame(spark, schemas.LEGACY_VARIANTS, []),
        legacy_items=_frame(spark, schemas.LEGACY_ITEMS, []),
        api_requests=spark.createDataFrame(requests, schemas.API_REQUESTS),
    )


def _sale(rid, minute, items, **extra):
    body = {"items": [{"modelId": m, "colourId": c, "packId": p, "numberOfPacks": n} for m, c, p, n in items], **extra}
    return (rid, T0 + dt.timedelta(minutes=minute), "POST", "/api/sales", json.dumps(body), None)


def test_single_line_sale_with_deposit(spark):
    t = _bundle(spark, [_sale("r1", 0, [(M1, C1, P1, 2)], discountPercentage="12.50", depositAmount="10.00")])
    out = jobs.apply_checkouts(t)
    (o,) = out["outcomes"].collect()
    assert (o.outcome, str(o.total_amount)) == ("created", "52.55")
    (line,) = out["receipt_lines"].collect()
    assert (str(line.pack_price_at_sale), str(line.line_subtotal), str(line.discount_allocation)) == ("30.03", "60.06", "0.00")
    (r,) = out["receipts"].collect()
    assert (str(r.deposit_amount), str(r.paid_amount), r.paid_at) == ("10.00", "10.00", None)
    stock = {p.id: p.stock_quantity for p in out["packs"].collect()}
    assert stock[P1] == 3


def test_three_lines_one_discount(spark):
    t = _bundle(spark, [_sale("r1", 0, [(M1, C1, P1, 2), (M1, C1, P2, 1), (M2, C2, P9, 3)], discountPercentage="7.50")])
    out = jobs.apply_checkouts(t)
    (o,) = out["outcomes"].collect()
    assert str(o.total_amount) == "120.28"
    stock = {p.id: p.stock_quantity for p in out["packs"].collect()}
    assert (stock[P1], stock[P2], stock[P9]) == (3, 4, 2)


def test_last_pack_goes_to_the_earlier_order(spark):
    t = _bundle(spark, [_sale("r2", 1, [(M1, C1, P1, 1)]), _sale("r1", 0, [(M1, C1, P1, 1)])], stocks=(1, 5, 5))
    got = {o.request_id: o.outcome for o in jobs.apply_checkouts(t)["outcomes"].collect()}
    assert got == {"r1": "created", "r2": "out_of_stock"}


def test_pack_of_another_model_is_rejected(spark):
    t = _bundle(spark, [_sale("r1", 0, [(M1, C1, P9, 1)])])
    (o,) = jobs.apply_checkouts(t)["outcomes"].collect()
    assert o.outcome == "wrong_parent"


def test_hot_pack_reservation_equals_sequential_loop(spark, monkeypatch):
    # Made-up orders: most take the best-selling pack; tiny blocks exercise the block offsets.
    monkeypatch.setattr(checkout, "BLOCK", 4)
    rng = random.Random(3)
    packs = ["hot"] + [f"p{i}" for i in range(6)]
    stock = {"hot": 40, **{p: rng.randint(0, 6) for p in packs[1:]}}
    orders, lines = [], []
    for i in range(300):
        rid = f"o{i:03d}"
        orders.append((rid, T0 + dt.timedelta(seconds=rng.randint(0, 500))))
        chosen = {"hot"} if rng.random() < 0.7 else set()
        chosen |= set(rng.sample(packs[1:], rng.randint(0 if chosen else 1, 2)))
        lines += [(rid, p, rng.randint(1, 3)) for p in chosen]
    pack_rows = spark.createDataFrame(
        [(p, "c", 1, s, True, T0, T0, "synced") for p, s in stock.items()], schemas.PACKS)
    decisions, remaining = checkout.reserve_stock(
        spark.createDataFrame(orders, "request_id string, requested_at timestamp"),
        spark.createDataFrame(lines, "request_id string, pack_id string, number_of_packs int"),
        pack_rows, lambda d: d.checkpoint(eager=True))
    left, want = dict(stock), {}
    by = {}
    for rid, p, q in lines:
        by.setdefault(rid, []).append((p, q))
    for rid, _ in sorted(orders, key=lambda o: (o[1], o[0])):
        fits = all(q <= left[p] for p, q in by[rid])
        if fits:
            for p, q in by[rid]:
                left[p] -= q
        want[rid] = fits
    assert {d.request_id: d.accepted for d in decisions.collect()} == want
    assert {p.id: p.stock_quantity for p in remaining.collect()} == left
    assert min(left.values()) >= 0


def test_lines_of_a_hot_pack_are_spread_over_tasks(spark, monkeypatch):
    """Without broadcasts, half of all lines name one pack and still no task holds more than a few of its blocks."""
    monkeypatch.setattr(checkout, "BLOCK", 100)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        lines = spark.range(4000).selectExpr(
            "if(id % 2 = 0, 'hot', concat('p', id)) AS pack_id", "id AS order_pos", "id div 100 AS block", "0L AS w_lo", "1L AS w_hi"
        )
        found = checkout._demand_bounds(lines, spark.createDataFrame([("hot", 7)], "pack_id string, stock long"))
        hot = found.where("pack_id = 'hot'").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert all((row.lo, row.hi, row.stock) == (0, row.order_pos // 2, 7) for row in hot) and len(hot) == 2000
    sizes = [sum(row.task == task for row in hot) for task in {row.task for row in hot}]
    assert len(sizes) >= 8 and max(sizes) <= 600


def test_bodies_are_read_a_few_times_only(spark):
    """Checked checkouts are kept for the steps that follow, which do not check them again."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        reads.add(1)
        return body

    t = _bundle(spark, [_sale(f"r{at}", at, [(M1, C1, P1, 1)]) for at in range(10)], stocks=(7, 5, 5))
    out = jobs.apply_checkouts(t.replace(api_requests=t.api_requests.withColumn("body", counted("body"))))
    assert out["receipts"].count() == 7
    assert reads.value <= 30
