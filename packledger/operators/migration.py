"""Piece-to-pack migration: proposal, mapping gates, discount allocation, backfills, conversion.

The legacy catalogue stocks single pieces per (item, size, colour). The pack
catalogue sells a pack of one piece per size, so each live (item, colour) group
becomes one colour with one pack whose stock is the smallest size stock. Every
gate reports all of its faults; nothing is converted while any fault remains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packledger.functions.frames import side_by_side
from packledger.functions.money import dec
from packledger.functions.text import js_trim, uid_from
from packledger.functions.timeutil import instant
from packledger.operators.audits import LEGACY_SNAPSHOT, live_legacy_variants

MAX_SIZES = 10_000  # largest pack size the mapping accepts
MAX_STOCK = 100_000  # largest pack stock the mapping accepts


def colour_key(col: Column) -> Column:
    return F.lower(js_trim(col))


def _size_token(size: Column, stock: Column) -> Column:
    return F.concat(F.upper(js_trim(size)), F.lit(":"), stock.cast("string"))


def legacy_groups(items: DataFrame, variants: DataFrame) -> DataFrame:
    """Live variants grouped by (item, lower-cased trimmed colour) with their size signature."""
    live = live_legacy_variants(items, variants)
    return live.groupBy("item_id", colour_key(F.col("color")).alias("legacy_colour")).agg(
        F.first("model_number").alias("model_number"),
        F.count(F.lit(1)).cast("int").alias("sizes_per_pack"),
        F.min("stock_quantity").alias("_min"),
        F.max("stock_quantity").alias("_max"),
        F.sum("stock_quantity").alias("_sum"),
        F.array_join(
            F.sort_array(F.collect_list(_size_token(F.col("size"), F.col("stock_quantity")))), "|"
        ).alias("signature"),
    )


def propose_pack_mapping(items: DataFrame, variants: DataFrame) -> DataFrame:
    """One unapproved pack proposal per live legacy group: packs from the smallest size stock."""
    g = legacy_groups(items, variants)
    return g.select(
        "item_id",
        "legacy_colour",
        "model_number",
        "sizes_per_pack",
        F.col("_min").cast("int").alias("packs"),
        (F.col("_sum") - F.col("_min").cast("long") * F.col("sizes_per_pack")).cast("long").alias("leftover"),
        (F.col("_min") != F.col("_max")).alias("uneven"),
        F.col("signature").alias("expected_size_stocks"),
        F.lit(False).alias("approved"),
    )


def validate_pack_mapping(mapping: DataFrame) -> DataFrame:
    """First failing rule per parsed mapping row, then repeated (model, colour) keys."""
    c = F.col
    digits = r"^[0-9]+\z"
    required = reduce(
        lambda a, b: a | b,
        [c(x) == "" for x in ("modelNumber", "legacyColour", "newColourName", "sizesPerPack",
                              "expectedSizeStocks")],
    )
    sizes = c("sizesPerPack").try_cast("decimal(38,0)")
    stock = c("stockQuantity").try_cast("decimal(38,0)")
    reason = (
        F.when(required, "incomplete")
        .when(c("approved") != "true", "not_approved")
        .when(~c("stockQuantity").rlike(digits), "bad_stock")
        .when(~c("sizesPerPack").rlike(digits) | (sizes < 1) | (sizes > MAX_SIZES) | sizes.isNull(), "bad_sizes")
        .when((stock > MAX_STOCK) | stock.isNull(), "stock_too_large")
    )
    key = [F.lower(js_trim(c("modelNumber"))).alias("_m"), F.lower(js_trim(c("legacyColour"))).alias("_c")]
    keyed = mapping.select("file_name", "line_no", *key, reason.alias("reason"))
    counts = keyed.groupBy("_m", "_c").agg(F.count(F.lit(1)).alias("_n"))
    return keyed.join(counts, ["_m", "_c"]).select(
        "file_name",
        "line_no",
        F.coalesce(F.col("reason"), F.when(F.col("_n") > 1, F.lit("duplicate"))).alias("reason"),
    )


def mapping_coverage(mapping: DataFrame, items: DataFrame, variants: DataFrame) -> DataFrame:
    """Keys of live legacy groups the mapping lacks (``missing``) and keys it has extra."""
    source = live_legacy_variants(items, variants).select(
        F.lower("model_number").alias("model_key"), colour_key(F.col("color")).alias("colour_key")
    ).distinct()
    mapped = mapping.select(
        F.lower("modelNumber").alias("model_key"), F.lower("legacyColour").alias("colour_key")
    ).distinct()
    missing = source.join(mapped, ["model_key", "colour_key"], "left_anti").withColumn("kind", F.lit("missing"))
    extra = mapped.join(source, ["model_key", "colour_key"], "left_anti").withColumn("kind", F.lit("extra"))
    return missing.unionByName(extra).select("kind", "model_key", "colour_key")


def expected_signature(col: Column) -> Column:
    """The mapping's ``SIZE:stock|...`` text normalised token by token, as the gate reads it."""
    def token(part):
        pieces = F.split(part, ":", -1)
        stock = F.when(F.size(pieces) > 1, F.get(pieces, 1)).otherwise(F.lit("undefined"))
        return F.concat(F.upper(js_trim(F.get(pieces, 0))), F.lit(":"), stock)

    return F.array_join(F.sort_array(F.transform(F.split(col, r"\|", -1), token)), "|")


def first_mapping_rows(mapping: DataFrame) -> DataFrame:
    """The first row, by (file, line), per lower-cased (model number, legacy colour)."""
    keyed = mapping.select(
        F.lower("modelNumber").alias("_model"),
        F.lower("legacyColour").alias("legacy_colour"),
        F.struct("file_name", "line_no").alias("_pos"),
        F.struct(*mapping.columns).alias("_row"),
    )
    return keyed.groupBy("_model", "legacy_colour").agg(F.min_by("_row", "_pos").alias("_row")).select(
        "_model", "legacy_colour", "_row.*"
    )


def inventory_drift(mapping: DataFrame, items: DataFrame, variants: DataFrame) -> DataFrame:
    """Per live legacy group with a mapping row: actual against expected size-stock signature."""
    groups = legacy_groups(items, variants).withColumn("_model", F.lower("model_number"))
    firsts = first_mapping_rows(mapping).select(
        "_model", "legacy_colour", expected_signature(F.col("expectedSizeStocks")).alias("expected")
    )
    return groups.join(firsts, ["_model", "legacy_colour"]).select(
        "item_id",
        "legacy_colour",
        F.col("signature").alias("actual"),
        "expected",
        (F.col("signature") != F.col("expected")).alias("drift"),
    )


def _cents(col: Column) -> Column:
    return (col * 100).cast("decimal(38,0)")


def allocate_discount(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Spread each sale's legacy discount over its legacy lines in id order; the last takes the rest.

    Work is in whole cents held as scale-0 decimals, so the share
    ``s / G * D`` is rounded once, half away from zero, with no intermediate
    rounding. The window is one sale's lines (at most an order's worth).
    """
    legacy = lines.where(F.col("item_variant_id").isNotNull()).select(
        F.col("id").alias("line_id"), "sale_id", "quantity", "unit_price_at_sale"
    )
    sales = receipts.groupBy(F.col("id").alias("sale_id")).agg(F.min("total_amount").alias("total_amount"))
    s = (F.col("quantity") * F.col("unit_price_at_sale")).cast("decimal(18,2)")
    ordered = Window.partitionBy("sale_id").orderBy("line_id")
    whole = Window.partitionBy("sale_id")
    base = (
        legacy.join(sales, "sale_id")
        .withColumn("s", s)
        .withColumn("_pos", F.row_number().over(ordered))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .withColumn("_g", F.sum("s").over(whole))
    )
    g_c = _cents(F.col("_g"))
    d_c = _cents(F.col("_g") - F.col("total_amount"))
    num = _cents(F.col("s")) * d_c
    sign = F.when(num < 0, F.lit(-1)).otherwise(F.lit(1))
    share = sign * F.expr("(2 * abs(_num) + _gc) div (2 * _gc)")
    first_lines = (
        base.withColumn("_num", num)
        .withColumn("_gc", g_c)
        .withColumn(
            "_a",
            F.when(F.col("s").isNull(), F.lit(None))
            .when(F.col("_gc") > 0, share)
            .otherwise(F.lit(0))
            .cast("decimal(38,0)"),
        )
        .withColumn("_d", d_c)
    )
    others = F.sum(F.when(F.col("_pos") < F.col("_n"), F.col("_a"))).over(whole)
    last = F.col("_d") - F.coalesce(others, F.lit(0).cast("decimal(38,0)"))
    alloc_c = F.when(F.col("_pos") == F.col("_n"), last).otherwise(F.col("_a"))
    return first_lines.withColumn("_alloc", (alloc_c / 100).cast("decimal(18,2)")).select(
        "line_id",
        "sale_id",
        F.col("s").alias("line_subtotal"),
        F.col("_alloc").alias("discount_allocation"),
        (F.col("s") - F.col("_alloc")).cast("decimal(18,2)").alias("final_line_total"),
    )


def backfill_legacy_snapshots(lines, receipts, variants, items) -> DataFrame:
    """Frozen legacy values for every legacy line whose sale, variant and item exist (deleted ones too)."""
    alloc = allocate_discount(lines, receipts)
    ref = variants.select(
        F.col("id").alias("item_variant_id"), F.col("item_id"), F.col("size"), F.col("color")
    ).join(items.select(F.col("id").alias("item_id"), "model_number"), "item_id")
    picked = lines.where(F.col("item_variant_id").isNotNull()).select(
        F.col("id").alias("line_id"), "item_variant_id", "unit_price_at_sale"
    )
    return picked.join(ref, "item_variant_id").join(alloc, "line_id").select(
        "line_id",
        F.col("item_id").alias("legacy_model_id_at_sale"),
        F.col("model_number").alias("legacy_model_number_at_sale"),
        F.col("unit_price_at_sale").alias("legacy_model_price_at_sale"),
        F.col("color").alias("legacy_colour_name_at_sale"),
        F.col("size").alias("legacy_size_at_sale"),
        "line_subtotal",
        "discount_allocation",
        "final_line_total",
    )


def apply_legacy_snapshots(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Lines with the backfilled legacy values merged in by id; other lines unchanged."""
    cols = [x for x in updates.columns if x != "line_id"]
    u = updates.select(F.col("line_id").alias("id"), *[F.col(x).alias(f"_new_{x}") for x in cols],
                       F.lit(True).alias("_hit"))
    merged = lines.join(u, "id", "left")
    out = []
    for name in lines.columns:
        if name in cols:
            out.append(
                F.when(F.col("_hit").isNotNull(), F.col(f"_new_{name}"))
                .otherwise(F.col(name))
                .cast(lines.schema[name].dataType)
                .alias(name)
            )
        else:
            out.append(F.col(name))
    return merged.select(*out)


def backfill_payments(old_sales: DataFrame) -> DataFrame:
    """Sales from before the payment columns: no discount, paid in full at creation, deposit = paid.

    Only absent columns are added, so rows already in the current shape pass unchanged.
    """
    out = old_sales
    have = set(old_sales.columns)
    if "discount_percentage" not in have:
        out = out.withColumn("discount_percentage", dec("0", 5, 2))
    if "paid_amount" not in have:
        out = out.withColumn("paid_amount", F.col("total_amount"))
    if "paid_at" not in have:
        out = out.withColumn("paid_at", F.col("created_at").cast("timestamp_ntz"))
    if "deposit_amount" not in have:
        out = out.withColumn("deposit_amount", F.col("paid_amount"))
    return out


def backfill_variant_sizes(variants: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Each variant's size trimmed of spaces; null or blank becomes ``One size``.

    When ``items`` is given and the variant has no size column yet, the size is
    taken from its item first (older rows kept the size on the item).
    """
    source = variants
    if "size" not in variants.columns and items is not None:
        source = variants.join(
            items.select(F.col("id").alias("item_id"), F.col("size")), "item_id", "left"
        )
    return source.select(
        F.col("id").alias("variant_id"),
        F.coalesce(F.nullif(F.trim(F.col("size")), F.lit("")), F.lit("One size")).alias("size"),
    )


def latest_manifest(manifests: DataFrame) -> DataFrame:
    """The newest backup run, one row per table (ties by larger sale total); none without a backup.

    Runs that share both time and total are one run; the larger count stands.
    """
    runs = manifests.select("created_at", "sale_total").distinct()
    newest = runs.agg(F.max_by(F.struct("created_at", "sale_total"), F.struct("created_at", "sale_total")).alias("r"))
    pick = newest.select(F.col("r.created_at").alias("created_at"), F.col("r.sale_total").alias("sale_total"))
    return manifests.join(pick, ["created_at", "sale_total"], "left_semi").groupBy(
        "table_name", "created_at", "sale_total"
    ).agg(F.max("rows").alias("rows")).select("table_name", "rows", "created_at", "sale_total")


def backup_diff(now: dict[str, DataFrame], backup: dict[str, DataFrame]) -> DataFrame:
    """Per table: row counts now and in the backup, and ids present on one side only."""
    parts = []
    for name, frame in now.items():
        before = backup[name]
        a = frame.select("id").withColumn("_now", F.lit(1))
        b = before.select("id").withColumn("_bak", F.lit(1))
        ids_a = a.groupBy("id").agg(F.count(F.lit(1)).alias("_na"))
        ids_b = b.groupBy("id").agg(F.count(F.lit(1)).alias("_nb"))
        joined = ids_a.join(ids_b, "id", "full_outer")
        parts.append(
            joined.agg(
                F.coalesce(F.sum("_na"), F.lit(0)).cast("long").alias("rows_now"),
                F.coalesce(F.sum("_nb"), F.lit(0)).cast("long").alias("rows_backup"),
                F.count_if(F.col("_nb").isNull()).alias("only_now"),
                F.count_if(F.col("_na").isNull()).alias("only_backup"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def migration_verdict(catalogue_figures, sales_figures, problems, expected_groups: DataFrame, manifests) -> DataFrame:
    """One row of pass/fail checks over the reconciliation figures, problems and backups.

    ``expected_groups`` is a one-row frame with column ``expected_groups``.
    """
    c = side_by_side(catalogue_figures, expected_groups).select(
        (F.col("legacy_models") == F.col("normalized_models")).alias("models_match"),
        (F.col("normalized_colours") == F.col("expected_groups")).alias("colours_match"),
        (F.col("normalized_packs") == F.col("expected_groups")).alias("packs_match"),
    )
    s = sales_figures.select(
        (F.col("receipts_with_lines_total") == F.col("all_line_total")).alias("totals_match")
    )
    p = problems.agg(F.coalesce(F.bool_and(F.col("records") == 0), F.lit(True)).alias("no_problems"))
    b = manifests.agg((F.count(F.lit(1)) > 0).alias("backed_up"))
    row = side_by_side(c, s, p, b)
    checks = ["models_match", "colours_match", "packs_match", "totals_match", "no_problems", "backed_up"]
    return row.withColumn("passed", reduce(lambda x, y: x & y, [F.col(k) for k in checks]))


def convert_to_packs(mapping: DataFrame, items: DataFrame, variants: DataFrame, as_of) -> dict[str, DataFrame]:
    """One model per live item (same id), one colour and one pack per mapped legacy group."""
    stamp = instant(as_of)
    live_items = items.where(F.col("deleted_at").isNull())
    models = live_items.select(
        "id", "model_number", "price", "photo_url", "material", F.lit(True).alias("is_active"),
        stamp.alias("created_at"), stamp.alias("updated_at"), F.lit("synced").alias("sync_status"),
    )
    groups = legacy_groups(items, variants).withColumn("_model", F.lower("model_number"))
    rows = first_mapping_rows(mapping)
    joined = groups.join(rows, ["_model", "legacy_colour"])
    colour_id = uid_from(F.lit("colour"), F.col("item_id"), F.col("legacy_colour"))
    colours = joined.select(
        colour_id.alias("id"), F.col("item_id").alias("model_id"), F.col("newColourName").alias("name"),
        F.lit(True).alias("is_active"), stamp.alias("created_at"), stamp.alias("updated_at"),
        F.lit("synced").alias("sync_status"),
    )
    packs = joined.select(
        uid_from(F.lit("pack"), F.col("item_id"), F.col("legacy_colour")).alias("id"),
        colour_id.alias("model_colour_id"),
        F.col("sizesPerPack").cast("int").alias("sizes_per_pack"),
        F.col("stockQuantity").cast("int").alias("stock_quantity"),
        F.lit(True).alias("is_active"), stamp.alias("created_at"), stamp.alias("updated_at"),
        F.lit("synced").alias("sync_status"),
    )
    return {"catalogue_models": models, "model_colours": colours, "packs": packs}


def migration_gates(mapping, items, variants, lines, models) -> DataFrame:
    """Every fault that stops the conversion, as (gate, detail) rows; empty means go."""
    bad_rows = validate_pack_mapping(mapping).where(F.col("reason").isNotNull()).select(
        F.lit("mapping_row").alias("gate"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string"), "reason").alias("detail"),
    )
    existing = models.select(F.lit("existing_model").alias("gate"), F.col("id").alias("detail"))
    incomplete = lines.where(
        F.col("item_variant_id").isNotNull()
        & reduce(lambda a, b: a | b, [F.col(x).isNull() for x in LEGACY_SNAPSHOT])
    ).select(F.lit("incomplete_legacy_snapshot").alias("gate"), F.col("id").alias("detail"))
    coverage = mapping_coverage(mapping, items, variants).select(
        F.concat(F.lit("coverage_"), F.col("kind")).alias("gate"),
        F.concat_ws("|", "model_key", "colour_key").alias("detail"),
    )
    drift = inventory_drift(mapping, items, variants).where(F.col("drift")).select(
        F.lit("drift").alias("gate"), F.concat_ws("|", "item_id", "legacy_colour").alias("detail")
    )
    return reduce(DataFrame.unionByName, [bad_rows, existing, incomplete, coverage, drift])


def migration_report(gates: DataFrame, converted: dict[str, DataFrame] | None, items, variants) -> DataFrame:
    """Figures of one migration run: gate faults by kind, or the converted counts and pieces."""
    faults = gates.groupBy(F.concat(F.lit("fault:"), F.col("gate")).alias("figure")).agg(
        F.count(F.lit(1)).alias("value")
    )
    if converted is None:
        return faults.unionByName(
            gates.agg(F.lit("aborted").alias("figure"), (F.count(F.lit(1)) > 0).cast("long").alias("value"))
        )
    pieces = live_legacy_variants(items, variants).agg(
        F.coalesce(F.sum("stock_quantity"), F.lit(0)).cast("long").alias("value")
    ).select(F.lit("legacy_pieces").alias("figure"), "value")
    packs = converted["packs"]
    parts = [
        faults,
        _figure_count(converted["catalogue_models"], "models"),
        _figure_count(converted["model_colours"], "colours"),
        _figure_count(packs, "pack_configurations"),
        packs.agg(F.coalesce(F.sum("stock_quantity"), F.lit(0)).cast("long").alias("value")).select(
            F.lit("packs").alias("figure"), "value"
        ),
        packs.agg(
            F.coalesce(F.sum(F.col("stock_quantity").cast("long") * F.col("sizes_per_pack")), F.lit(0))
            .cast("long")
            .alias("value")
        ).select(F.lit("represented_pieces").alias("figure"), "value"),
        pieces,
    ]
    return reduce(DataFrame.unionByName, parts)


def _figure_count(df: DataFrame, figure: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(figure).alias("figure"), "value")



# The same results stated in SQL (DuckDB) as independent checks; amounts in integer cents.

PROPOSE_PACK_MAPPING_SQL = """
WITH live AS (
    SELECT v.*, i.model_number FROM legacy_variants v JOIN legacy_items i ON i.id = v.item_id
    WHERE v.deleted_at IS NULL AND i.deleted_at IS NULL
)
SELECT item_id, lower(trim(color)) AS legacy_colour, first(model_number) AS model_number,
       CAST(count(*) AS INTEGER) AS sizes_per_pack, CAST(min(stock_quantity) AS INTEGER) AS packs,
       CAST(sum(stock_quantity) - CAST(min(stock_quantity) AS BIGINT) * count(*) AS BIGINT) AS leftover,
       min(stock_quantity) <> max(stock_quantity) AS uneven,
       string_agg(upper(trim(size)) || ':' || CAST(stock_quantity AS VARCHAR), '|'
                  ORDER BY upper(trim(size)) || ':' || CAST(stock_quantity AS VARCHAR)) AS expected_size_stocks,
       false AS approved
FROM live GROUP BY 1, 2
"""

ALLOCATE_DISCOUNT_SQL = """
WITH s AS (SELECT id, min(total_amount) AS total FROM receipts GROUP BY id),
l AS (
    SELECT l.id AS line_id, l.sale_id, CAST(l.quantity * l.unit_price_at_sale AS DECIMAL(18,2)) AS s, s.total
    FROM receipt_lines l JOIN s ON s.id = l.sale_id WHERE l.item_variant_id IS NOT NULL
), w AS (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY line_id) AS pos,
           count(*) OVER (PARTITION BY sale_id) AS n, sum(s) OVER (PARTITION BY sale_id) AS g
    FROM l
), c AS (
    SELECT *, CAST(s * 100 AS HUGEINT) AS sc, CAST(g * 100 AS HUGEINT) AS gc,
           CAST((g - total) * 100 AS HUGEINT) AS dc
    FROM w
), a AS (
    SELECT *, CASE WHEN s IS NULL THEN NULL
                   WHEN gc > 0 THEN sign(sc * dc) * ((2 * abs(sc * dc) + gc) // (2 * gc))
                   ELSE 0 END AS ac
    FROM c
), b AS (SELECT *, sum(CASE WHEN pos < n THEN ac END) OVER (PARTITION BY sale_id) AS others FROM a),
r AS (
    SELECT line_id, sale_id, s,
           CAST(CAST(CASE WHEN pos = n THEN dc - coalesce(others, 0) ELSE ac END AS DECIMAL(38,0))
                * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS alloc
    FROM b
)
SELECT line_id, sale_id, s AS line_subtotal, alloc AS discount_allocation,
       CAST(s - alloc AS DECIMAL(18,2)) AS final_line_total
FROM r
"""

BACKFILL_VARIANT_SIZES_SQL = """
SELECT id AS variant_id, coalesce(nullif(trim(size), ''), 'One size') AS size FROM legacy_variants
"""
