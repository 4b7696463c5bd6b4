"""Audit figures and other rules on small tables worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from packledger import schemas
from packledger.functions.text import UUID_PATTERN
from packledger.operators import audits, migration
from packledger.functions.ordering import global_position
from packledger.plans import migration as migration_jobs


def rows(spark, schema, *given):
    names = schema.fieldNames()
    money = {field.name for field in schema.fields if "decimal" in field.dataType.simpleString()}
    values = [[Decimal(one[n]) if n in money and one.get(n) is not None else one.get(n) for n in names] for one in given]
    return spark.createDataFrame([tuple(one) for one in values], schema)


@pytest.fixture(scope="module")
def ledger(spark):
    """Sale a: discounted by 10, spread over its lines; b: total 5 too high; c: no lines; one orphan line."""
    receipts = rows(
        spark, schemas.RECEIPTS,
        {"id": "a", "total_amount": "90", "discount_percentage": "10"},
        {"id": "b", "total_amount": "55", "discount_percentage": "0"},
        {"id": "c", "total_amount": "7", "discount_percentage": "0"},
    )
    lines = rows(
        spark, schemas.RECEIPT_LINES,
        {"id": "1", "sale_id": "a", "quantity": 2, "unit_price_at_sale": "30", "line_subtotal": "60", "discount_allocation": "6", "final_line_total": "54"},
        {"id": "2", "sale_id": "a", "quantity": 1, "unit_price_at_sale": "40", "line_subtotal": "40", "discount_allocation": "4", "final_line_total": "36"},
        {"id": "3", "sale_id": "b", "quantity": 5, "unit_price_at_sale": "10", "line_subtotal": "50", "discount_allocation": "0", "final_line_total": "50"},
        {"id": "4", "sale_id": "gone", "pack_id": "p", "line_subtotal": "8", "discount_allocation": "9", "final_line_total": "8"},
    )
    return receipts, lines


def test_legacy_pricing(ledger):
    assert tuple(audits.legacy_pricing_audit(*ledger).first()) == (1, 2, 1, Decimal("5.00"))


def test_allocations(ledger):
    assert tuple(audits.allocation_audit(*ledger).first()) == (1, Decimal("-5.00"), Decimal("5.00"), 0)


def test_sales_reconciliation(ledger):
    money = [Decimal(x) for x in ("152.00", "148.00", "145.00", "7.00", "8.00")]
    found = tuple(audits.sales_reconciliation(*ledger).first())
    assert found == (3, 4, money[0], money[1], money[2], 1, money[3], money[4])


PACK_LINE = {
    "pack_id": "p", "model_id_at_sale": "m", "model_number_at_sale": "M", "model_price_at_sale": "5", "colour_id_at_sale": "c", "colour_name_at_sale": "C",
    "sizes_per_pack_at_sale": 2, "pack_price_at_sale": "10", "number_of_packs": 1, "line_subtotal": "10", "discount_allocation": "0", "final_line_total": "10",
}
LEGACY_LINE = {
    "item_variant_id": "v", "quantity": 1, "unit_price_at_sale": "4", "legacy_model_id_at_sale": "m", "legacy_model_number_at_sale": "M",
    "legacy_model_price_at_sale": "4", "legacy_colour_name_at_sale": "C", "legacy_size_at_sale": "S", "line_subtotal": "4", "discount_allocation": "0", "final_line_total": "4",
}


@pytest.fixture(scope="module")
def faulty(spark):
    """A sound catalogue and ledger with a known number of each fault."""
    models = rows(spark, schemas.CATALOGUE_MODELS, {"id": "m", "model_number": "M", "price": "5", "is_active": True})
    colours = rows(spark, schemas.MODEL_COLOURS, *[{"id": c, "model_id": m, "name": c, "is_active": True} for c, m in (("c", "m"), ("d", "lost"), ("e", None))])
    packs = rows(spark, schemas.PACKS, *[
        {"id": p, "model_colour_id": c, "sizes_per_pack": n, "stock_quantity": 1, "is_active": True} for p, c, n in (("p", "c", 2), ("q", "lost", 3), ("r", "d", 4))
    ])
    day = dt.datetime(2026, 1, 1)
    receipts = rows(spark, schemas.RECEIPTS, *[
        {"id": key, "total_amount": amount, "deposit_amount": "0", "paid_amount": amount, "discount_percentage": "0", "deleted_at": gone}
        for key, amount, gone in (("exact", "14", None), ("off", "11", None), ("unknown", "9", None), ("bare", "1", None), ("bare too", "1", None), ("refunded", "1", day))
    ])
    lines = [
        {"sale_id": "exact", **PACK_LINE}, {"sale_id": "exact", **LEGACY_LINE},
        {"sale_id": "off", **PACK_LINE}, {"sale_id": "off", **PACK_LINE, "final_line_total": None},
        {"sale_id": "unknown", **LEGACY_LINE, "final_line_total": None, "quantity": 0},
        {"sale_id": "lost", **LEGACY_LINE, "item_variant_id": "lost", "unit_price_at_sale": "-1"},
        {"sale_id": "lost", **PACK_LINE, "pack_id": None}, {"sale_id": "lost", **LEGACY_LINE, "legacy_size_at_sale": None, "unit_price_at_sale": "0"},
    ]
    lines = rows(spark, schemas.RECEIPT_LINES, *[{"id": str(at), **line} for at, line in enumerate(lines)])
    return models, colours, packs, receipts, lines


PROBLEMS = {
    "colour_without_model": 2, "pack_without_colour": 1, "new_sale_line_without_pack": 1, "incomplete_new_snapshot": 1,
    "incomplete_legacy_snapshot": 2, "mismatched_receipt_total": 1, "active_header_only_receipt": 2,
}


def test_each_integrity_problem_is_counted(faulty):
    assert {row["problem"]: row["records"] for row in audits.integrity_problems(*faulty).collect()} == PROBLEMS


def test_legacy_relationships(spark, faulty):
    variants = rows(spark, schemas.LEGACY_VARIANTS, {"id": "v"}, {"id": "unsold"})
    # Four pack lines have no variant and no piece price; one legacy line names a lost variant.
    assert tuple(audits.legacy_relationship_audit(faulty[3], faulty[4], variants).first()) == (3, 5, 6, 1, 2)


def test_quality_report_puts_all_counts_together(spark, faulty):
    violations = spark.createDataFrame([("packs", "1", "stock"), ("packs", "2", "stock"), ("receipts", "1", "payment")], "table_name string, id string, rule string")
    duplicates = spark.createDataFrame([("packs", "a"), ("packs", "b")], "table_name string, key string")
    found = audits.quality_report(violations, duplicates, audits.integrity_problems(*faulty)).collect()
    wanted = {("constraint", "packs.stock"): 2, ("constraint", "receipts.payment"): 1, ("unique", "packs"): 2}
    assert {(row["check_kind"], row["name"]): row["n"] for row in found} == wanted | {("integrity", name): n for name, n in PROBLEMS.items()}
    assert len(found) == 10


def test_positions_equal_a_sort_of_many_rows(spark):
    frame = spark.range(400_000).select("id", F.xxhash64("id").alias("chance"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    placed = global_position(frame, [F.col("chance"), F.col("id")])
    first, last, different = placed.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
    assert (first, last, different) == (1, 400_000, 400_000)
    ordered = [row["chance"] for row in placed.where("position % 997 = 0").orderBy("position").collect()]
    assert ordered == sorted(ordered)


def test_backup_diff_counts_extra_and_missing_ids(spark, sf0001):
    same = migration_jobs.backup_diff(spark, sf0001).collect()
    assert len(same) == 7 and all(row["rows_now"] == row["rows_backup"] and row["only_now"] == row["only_backup"] == 0 for row in same)
    now, before = (spark.createDataFrame([(x,) for x in ids], "id string") for ids in ("abcd", "bcx"))
    assert tuple(migration.backup_diff({"t": now}, {"t": before}).first()) == ("t", 4, 3, 2, 1)


def test_equal_backup_runs_give_one_row_for_each_table(spark):
    run = [("packs", 3, dt.datetime(2026, 1, 1), Decimal("5.00")), ("receipts", 2, dt.datetime(2026, 1, 1), Decimal("5.00"))]
    manifests = spark.createDataFrame(run + run, "table_name string, rows bigint, created_at timestamp, sale_total decimal(18,2)")
    assert migration.latest_manifest(manifests).count() == 2


def test_ids_end_with_their_last_digit(spark):
    uid = "0123abcd-0000-0000-0000-0123456789ab"
    found = spark.createDataFrame([(uid,), (uid + "\n",)], "id string").select(F.col("id").rlike(UUID_PATTERN)).collect()
    assert [row[0] for row in found] == [True, False]
