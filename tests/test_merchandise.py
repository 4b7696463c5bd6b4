"""Reports for buying and selling against plain counts. All receipts are made up for the test."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from packledger import schemas
from packledger.operators.merchandise import bought_together, restock_plan, shop_accounts

from compare import rows

NOON = dt.datetime(2026, 11, 10, 12)


def table(spark, schema, records):
    """Rows with the given columns; all others are null."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(record.get(name) for name in names) for record in records], schema)


def test_pairs_equal_a_plain_count(spark):
    random.seed(3)
    baskets = {f"r{at}": [f"m{random.randint(0, 30):03}" for _ in range(random.randint(0, 6))] for at in range(80)}
    baskets["long"] = [f"m{at:03}" for at in range(250)]
    refunded = {"r1", "r2"}
    receipts = table(spark, schemas.RECEIPTS, [{"id": key, "deleted_at": NOON if key in refunded else None} for key in baskets])
    lines = [
        {"sale_id": key, ("model_id_at_sale" if at % 2 else "legacy_model_id_at_sale"): model}
        for key, models in baskets.items() for at, model in enumerate(models)
    ]
    lines += [{"sale_id": "r5"}, {"sale_id": "lost", "model_id_at_sale": "m001"}, {"sale_id": "lost", "model_id_at_sale": "m002"}]
    pairs = Counter((a, b) for key, models in baskets.items() if key not in refunded for a in set(models) for b in set(models) if a != b)
    wanted = []
    for model in {a for a, _ in pairs}:
        best = sorted((-count, b) for (a, b), count in pairs.items() if a == model)[:3]
        wanted += [(model, rank, b, -count) for rank, (count, b) in enumerate(best, 1)]
    assert rows(bought_together(receipts, table(spark, schemas.RECEIPT_LINES, lines)).collect()) == rows(wanted)


def test_accounts_join_spellings_and_keep_overpaid_receipts_apart(spark):
    def receipt(key, shop, billed, paid, day=1, deleted=None):
        return {"id": key, "shop_name": shop, "total_amount": Decimal(billed), "paid_amount": Decimal(paid), "created_at": NOON + dt.timedelta(days=day), "deleted_at": deleted}

    found = shop_accounts(table(spark, schemas.RECEIPTS, [
        receipt("a", " Nile ", "100.10", "40.05", 3), receipt("b", "nile", "10", "15", 1), receipt("c", "NILE", "5", "0", 9, NOON),
        receipt("d", None, "1", "1"), receipt("e", "\t ", "2", "2", 2), receipt("f", "Ni le", "3", "1"),
    ])).collect()
    day = lambda n: NOON + dt.timedelta(days=n)
    assert rows(found) == rows([
        ("nile", 2, Decimal("110.10"), Decimal("55.05"), Decimal("60.05"), day(3), day(3)),
        (None, 2, Decimal("3.00"), Decimal("3.00"), Decimal("0.00"), day(2), None),
        ("ni le", 1, Decimal("3.00"), Decimal("1.00"), Decimal("2.00"), day(1), day(1)),
    ])


def test_stock_lasts_at_the_pace_of_the_window(spark):
    end = dt.datetime(2026, 12, 1)
    models = table(spark, schemas.CATALOGUE_MODELS, [{"id": "m", "is_active": True, "price": Decimal(1)}])
    colours = table(spark, schemas.MODEL_COLOURS, [{"id": "c", "model_id": "m", "is_active": True}])
    stock = {"sells": 12, "still": 5, "empty": 0, "below": -1}
    packs = table(spark, schemas.PACKS, [{"id": key, "model_colour_id": "c", "is_active": True, "sizes_per_pack": 4, "stock_quantity": n} for key, n in stock.items()])
    ages = {"first": 30, "early": 30.001, "end": 0, "last": 0.001}
    receipts = table(spark, schemas.RECEIPTS, [{"id": key, "created_at": end - dt.timedelta(days=age)} for key, age in ages.items()])
    lines = table(spark, schemas.RECEIPT_LINES, [{"sale_id": key, "pack_id": "sells", "number_of_packs": 3} for key in ages] + [
        {"sale_id": "last", "pack_id": "sells"}, {"sale_id": "last", "pack_id": "empty", "number_of_packs": 2},
    ])
    found = restock_plan(models, colours, packs, receipts, lines, "2026-12-01T00:00:00Z", 30).collect()
    assert rows(found) == rows([("sells", 12, 6, 60.0), ("still", 5, 0, None), ("empty", 0, 2, 0.0), ("below", -1, 0, 0.0)])
