"""Mapping parsing, proposals and discount allocation against hand-worked and brute-force results."""

import datetime as dt
import os
import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Row

from packledger import schemas
from packledger.operators import migration
from packledger.plans import migration as jobs

JS_WS = "\t\n\x0b\x0c\r  ﻿                　"
COLUMNS = ["modelNumber", "legacyColour", "newColourName", "sizesPerPack", "stockQuantity",
           "expectedSizeStocks", "approved"]


def _parse_files(frame: pd.DataFrame) -> list[tuple]:
    """Plain-Python reading of each mapping file, line by line as the format defines it."""
    out = []
    frame = frame.drop_duplicates(["file_name", "line_no"])
    for name, part in frame.groupby("file_name"):
        part = part.sort_values("line_no")
        numbers = list(part.line_no)
        text = "\n".join(part.line)
        stripped = text.strip(JS_WS)
        lead = len(text) - len(text.lstrip(JS_WS))
        first_index = text[:lead].count("\n")
        lines = [re.sub(r"\r$", "", x) for x in stripped.split("\n")]
        header = lines[0].split(",")
        for offset, line in enumerate(lines[1:], start=1):
            cells = line.split(",")
            row = []
            for col in COLUMNS:
                pos = header.index(col) if col in header else -1
                row.append(cells[pos] if 0 <= pos < len(cells) else "")
            out.append((name, numbers[first_index + offset], *row))
    return sorted(out)


def test_read_pack_mapping_matches_plain_parse(spark, sf001, odd):
    for path in (sf001, odd):
        got = sorted(tuple(r) for r in jobs.read_pack_mapping(spark, path).collect())
        raw = pd.read_parquet(os.path.join(path, "pack_mapping_lines.parquet"))
        assert got == _parse_files(raw)


def _lines(spark, rows):
    base = dict.fromkeys(schemas.RECEIPT_LINES.fieldNames())
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], schemas.RECEIPT_LINES)


def _sales(spark, rows):
    base = dict.fromkeys(schemas.RECEIPTS.fieldNames())
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], schemas.RECEIPTS)


def test_allocate_discount_examples(spark):
    cases = {
        "s1": ([("60.06", 1), ("20.02", 1), ("49.95", 1)], "120.28", ["4.50", "1.50", "3.75"]),
        "s2": ([("499.99", 1), ("500.01", 1)], "999.99", ["0.00", "0.01"]),
        "s3": ([("1.00", 1)] * 4, "3.98", ["0.01", "0.01", "0.01", "-0.01"]),
    }
    lines, sales = [], []
    for sid, (items, total, _) in cases.items():
        sales.append(dict(id=sid, total_amount=Decimal(total)))
        for i, (price, qty) in enumerate(items):
            lines.append(dict(id=f"{sid}-{i}", sale_id=sid, item_variant_id="v", quantity=qty,
                              unit_price_at_sale=Decimal(price)))
    lines.append(dict(id="orphan", sale_id="none", item_variant_id="v", quantity=1,
                      unit_price_at_sale=Decimal("1.00")))
    lines.append(dict(id="s1-9", sale_id="s1", pack_id="p", number_of_packs=1))
    got = migration.allocate_discount(_lines(spark, lines), _sales(spark, sales)).collect()
    by_sale = {}
    for r in sorted(got, key=lambda r: r.line_id):
        by_sale.setdefault(r.sale_id, []).append(str(r.discount_allocation))
        assert r.final_line_total == r.line_subtotal - r.discount_allocation
    assert by_sale == {sid: want for sid, (_, _, want) in cases.items()}


def test_proposal_takes_smallest_size_stock(spark):
    now = dt.datetime(2026, 1, 1)
    items = spark.createDataFrame([Row(id="i", model_number="M-1", price=Decimal("1.00"), photo_url=None,
                                       material=None, deleted_at=None, created_at=now, updated_at=now,
                                       sync_status="synced")], schemas.LEGACY_ITEMS)
    variants = spark.createDataFrame(
        [Row(id=f"v{k}", item_id="i", size=size, color=colour, stock_quantity=stock, deleted_at=None,
             created_at=now, updated_at=now, sync_status="synced")
         for k, (size, colour, stock) in enumerate([("S", "Black ", 3), (" m", "BLACK", 3),
                                                    ("L", "black", 3), ("XL", "Black", 5)])],
        schemas.LEGACY_VARIANTS,
    )
    (row,) = migration.propose_pack_mapping(items, variants).collect()
    assert (row.legacy_colour, row.sizes_per_pack, row.packs, row.leftover, row.uneven) == ("black", 4, 3, 2, True)
    assert row.expected_size_stocks == "L:3|M:3|S:3|XL:5" and row.approved is False


def test_backfill_keeps_other_lines(spark, sf001):
    from packledger.session import run_dir
    from packledger.sources.tables import open_tables

    t = open_tables(spark, sf001)
    out = run_dir(spark, "test-backfill")
    updated = jobs.backfill_legacy_snapshots_into(t, out)
    written = spark.read.parquet(os.path.join(out, "receipt_lines"))
    assert written.count() == t.receipt_lines.count()
    assert updated.where("legacy_model_id_at_sale IS NULL").count() == 0
    touched = updated.select(updated.line_id.alias("id"))
    before = t.receipt_lines.join(touched, "id", "left_anti")
    after = written.join(touched, "id", "left_anti")
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
