"""Hand-worked cases for photo rules, browser money cleaning and cart merging."""

import base64
import datetime as dt

from pyspark.sql import functions as F

from packledger import schemas
from packledger.functions.money import normalize_money
from packledger.operators.cart import cart_totals, merge_cart_lines


def test_money_cleaning(spark):
    raw = ["1.999", "007.5", "-1", "1e2", ".5", None, " 12 ", "3."]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [str(r.v) for r in df.select(normalize_money(F.col("raw")).alias("v")).collect()]
    assert got == ["1.99", "7.50", "0.00", "0.00", "0.00", "0.00", "12.00", "0.00"]


def test_cart_merging(spark):
    now = dt.datetime(2026, 1, 1)
    models = spark.createDataFrame([("m", "M1", 10, None, None, True, now, now, "synced"),
                                    ("n", "M2", 10, None, None, True, now, now, "synced")],
                                   "id string, model_number string, price int, photo_url string, material string, "
                                   "is_active boolean, created_at timestamp, updated_at timestamp, sync_status string"
                                   ).withColumn("price", F.col("price").cast("decimal(12,2)"))
    colours = spark.createDataFrame([("black", "m", "Black", True, now, now, "synced"),
                                     ("gold", "n", "Gold", True, now, now, "synced")], schemas.MODEL_COLOURS)
    packs = spark.createDataFrame([
        ("black-3", "black", 3, 5, True, now, now, "synced"), ("black-6", "black", 6, 5, True, now, now, "synced"),
        ("gold-3", "gold", 3, 5, True, now, now, "synced"), ("other-3", "gold", 3, 0, True, now, now, "synced"),
    ], schemas.PACKS)
    adds = spark.createDataFrame([("c", 1, "black-3", 1.0), ("c", 2, "black-3", 2.0), ("c", 3, "black-6", None),
                                  ("c", 4, "gold-3", 0.5), ("c", 5, "other-3", 1.0), ("c", 5, "other-3", 1.0)],
                                 schemas.CART_ADDS)
    lines = merge_cart_lines(adds, packs)
    got = sorted((r.pack_id, r.quantity, r.first_seq) for r in lines.collect())
    assert got == [("black-3", 3, 1), ("black-6", 1, 3), ("gold-3", 1, 4)]
    (t,) = cart_totals(lines, models, colours, packs).collect()
    assert (t.packs, t.pieces) == (5, 18)
