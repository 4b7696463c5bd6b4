"""A piece-based shop converts to packs by its mapping, and every gate stops the fault planted for it."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from packledger.operators.migration import migration_gates
from packledger.plans.migration import convert_with, cutover_shop, parse_mapping, verdict_for


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return cutover_shop(spark, sf001)


def gates(t):
    found = migration_gates(parse_mapping(t.pack_mapping_lines), t.legacy_items, t.legacy_variants, t.receipt_lines, t.catalogue_models)
    return {row["gate"] for row in found.select("gate").distinct().collect()}


def test_the_shop_converts_and_the_verdict_passes(spark, shop, tmp_path):
    mapping = parse_mapping(shop.pack_mapping_lines)
    report, written = convert_with(shop, mapping, shop.catalogue_models, str(tmp_path))
    figures = {row["figure"]: row["value"] for row in report.collect()}
    rows = mapping.collect()
    live = {row["id"]: row for row in shop.legacy_items.where("deleted_at IS NULL").collect()}
    pieces = [row["stock_quantity"] for row in shop.legacy_variants.where("deleted_at IS NULL").collect() if row["item_id"] in live]
    packs = [(int(row["sizesPerPack"]), int(row["stockQuantity"])) for row in rows]
    assert figures == {
        "models": len(live), "colours": len(rows), "pack_configurations": len(rows), "packs": sum(n for _, n in packs),
        "represented_pieces": sum(size * n for size, n in packs), "legacy_pieces": sum(pieces),
    }
    assert {row["id"]: row["price"] for row in written["catalogue_models"].collect()} == {key: row["price"] for key, row in live.items()}
    chain = written["packs"].join(written["model_colours"].select(F.col("id").alias("model_colour_id"), "model_id", "name"), "model_colour_id").collect()
    number = lambda text: text.strip().lower()
    assert Counter((number(live[row["model_id"]]["model_number"]), row["name"].strip(), row["sizes_per_pack"], row["stock_quantity"]) for row in chain) == Counter(
        (number(row["modelNumber"]), row["newColourName"].strip(), *own) for row, own in zip(rows, packs)
    )

    # Receipts made up for the test, each with the total of its lines.
    totals = shop.receipt_lines.groupBy(F.col("sale_id").alias("id")).agg(F.sum("final_line_total").cast("decimal(12,2)").alias("total_amount"))
    columns = [F.col(f.name) if f.name in totals.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in shop.receipts.schema.fields]
    after = shop.replace(**written, receipts=totals.select(columns))
    groups = spark.createDataFrame([(len(rows),)], "expected_groups bigint")
    saved = spark.createDataFrame([("receipts",)], "table_name string")
    verdict = verdict_for(after, saved, groups, False).first().asDict()
    assert all(verdict.values()), verdict
    assert not verdict_for(after, saved.where("false"), groups, False).first()["passed"]


def test_each_gate_stops_its_fault(spark, shop):
    assert gates(shop) == set()
    model = spark.createDataFrame([("m",)], "id string")
    assert gates(shop.replace(catalogue_models=model)) == {"existing_model"}
    line = shop.receipt_lines.agg(F.min("id")).first()[0]
    torn = shop.receipt_lines.withColumn("legacy_size_at_sale", F.when(F.col("id") != line, F.col("legacy_size_at_sale")))
    assert gates(shop.replace(receipt_lines=torn)) == {"incomplete_legacy_snapshot"}
    live = shop.legacy_variants.where("deleted_at IS NULL").join(shop.legacy_items.where("deleted_at IS NULL").select(F.col("id").alias("item_id")), "item_id")
    variant = live.agg(F.min("id")).first()[0]
    moved = shop.legacy_variants.withColumn("stock_quantity", F.col("stock_quantity") + F.when(F.col("id") == variant, 1).otherwise(0))
    assert gates(shop.replace(legacy_variants=moved)) == {"drift"}
    lines = shop.pack_mapping_lines
    name, number = lines.where("line_no > 1").agg(F.min(F.struct("file_name", "line_no"))).first()[0]
    here = (F.col("file_name") == name) & (F.col("line_no") == number)
    assert {gate.split("_")[0] for gate in gates(shop.replace(pack_mapping_lines=lines.where(~here)))} == {"coverage"}
    refused = lines.withColumn("line", F.when(here, F.regexp_replace("line", "(?i)true", "false")).otherwise(F.col("line")))
    assert "mapping_row" in gates(shop.replace(pack_mapping_lines=refused))
