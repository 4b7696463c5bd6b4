"""Data-quality and reconciliation audits of the catalogue and ledger.

Table rules follow SQL CHECK semantics: a rule fails only when its condition is
false, so a null operand passes. Every audit is one scan per table with
conditional counts (one shared aggregate instead of a query per figure), joined
to per-sale aggregates that are summed before the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packledger.functions.frames import side_by_side
from packledger.functions.money import dec, total
from packledger.functions.timeutil import instant

PACK_SNAPSHOT = (
    "model_id_at_sale", "model_number_at_sale", "model_price_at_sale", "colour_id_at_sale",
    "colour_name_at_sale", "sizes_per_pack_at_sale", "pack_price_at_sale", "number_of_packs",
    "line_subtotal", "discount_allocation", "final_line_total",
)
LEGACY_SNAPSHOT = (
    "legacy_model_id_at_sale", "legacy_model_number_at_sale", "legacy_model_price_at_sale",
    "legacy_colour_name_at_sale", "legacy_size_at_sale", "line_subtotal", "discount_allocation",
    "final_line_total",
)


def _fails(condition: Column) -> Column:
    """CHECK semantics: true only when the condition is definitely false."""
    return F.coalesce(~condition, F.lit(False))


def _violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    failed = F.filter(
        F.array(*[F.when(_fails(cond), F.lit(name)) for name, cond in rules.items()]),
        lambda r: r.isNotNull(),
    )
    return df.select(F.lit(table).alias("table_name"), "id", F.explode(failed).alias("rule"))


def _between(lo, x, hi) -> Column:
    return (lo <= x) & (x <= hi)


def check_constraints(models, colours, packs, receipts, lines) -> DataFrame:
    """One row per (table, id, rule) that a stored row breaks."""
    c = F.col
    pack_line = (
        (c("number_of_packs") > 0)
        & (c("model_price_at_sale") >= 0)
        & (c("pack_price_at_sale") == c("model_price_at_sale") * c("sizes_per_pack_at_sale"))
        & (c("line_subtotal") == c("pack_price_at_sale") * c("number_of_packs"))
    )
    legacy_line = (
        (c("quantity") > 0)
        & (c("unit_price_at_sale") >= 0)
        & (c("line_subtotal") == c("unit_price_at_sale") * c("quantity"))
    )
    parts = [
        _violations(models, "catalogue_models", {
            "price": c("price") >= 0,
            "number": F.trim(c("model_number")) != "",
        }),
        _violations(colours, "model_colours", {"name": F.trim(c("name")) != ""}),
        _violations(packs, "packs", {
            "sizes": c("sizes_per_pack") > 0,
            "stock": c("stock_quantity") >= 0,
        }),
        _violations(receipts, "receipts", {
            "discount": _between(F.lit(0), c("discount_percentage"), F.lit(100)),
            "payment": (F.lit(0) <= c("deposit_amount"))
            & (c("deposit_amount") <= c("paid_amount"))
            & (c("paid_amount") <= c("total_amount")),
        }),
        _violations(lines, "receipt_lines", {
            "format": c("pack_id").isNotNull() != c("item_variant_id").isNotNull(),
            "pack": c("pack_id").isNull() | pack_line,
            "legacy": c("item_variant_id").isNull() | legacy_line,
            "allocation": _between(F.lit(0), c("discount_allocation"), c("line_subtotal"))
            & (c("final_line_total") == c("line_subtotal") - c("discount_allocation")),
        }),
    ]
    return reduce(DataFrame.unionByName, parts)


def _key_text(*cols: Column) -> Column:
    return F.concat_ws("|", *[x.cast("string") for x in cols])


def _dupes(df: DataFrame, table: str, live: Column, keys: list[Column]) -> DataFrame:
    present = reduce(lambda a, b: a & b, [k.isNotNull() for k in keys])
    return (
        df.where(live & present)
        .groupBy(_key_text(*keys).alias("key_text"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(table).alias("table_name"), "key_text", "n")
    )


def check_unique_keys(models, colours, packs, items, variants) -> DataFrame:
    """Natural keys held by more than one live row (lower-cased, not trimmed)."""
    c, lower = F.col, F.lower
    parts = [
        _dupes(models, "catalogue_models", c("is_active"), [lower(c("model_number"))]),
        _dupes(items, "legacy_items", c("deleted_at").isNull(), [lower(c("model_number"))]),
        _dupes(colours, "model_colours", c("is_active"), [c("model_id"), lower(c("name"))]),
        _dupes(packs, "packs", c("is_active"), [c("model_colour_id"), c("sizes_per_pack")]),
        _dupes(variants, "legacy_variants", c("deleted_at").isNull(),
               [c("item_id"), lower(c("size")), lower(c("color"))]),
    ]
    return reduce(DataFrame.unionByName, parts)


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(x).isNull() for x in cols])


def per_sale_lines(lines: DataFrame) -> DataFrame:
    """Per sale id: line count, sums of final totals and subtotals, invalid allocations."""
    alloc = F.col("discount_allocation")
    return lines.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("final_line_total").alias("final_sum"),
        F.count_if(F.coalesce((alloc < 0) | (alloc > F.col("line_subtotal")), F.lit(False))).alias(
            "invalid_allocations"
        ),
        F.sum(F.col("quantity") * F.col("unit_price_at_sale")).alias("legacy_subtotal"),
        F.count_if(F.col("pack_id").isNotNull()).alias("pack_lines"),
        F.count_if(F.coalesce(F.col("discount_allocation") != 0, F.lit(False))).alias("allocated_lines"),
    )


def undistributed_discount(receipts: DataFrame, sums: DataFrame) -> DataFrame:
    """Per sale with lines: the order discount that checkout kept off its lines.

    Checkout leaves pack lines undiscounted (allocation 0), so their final totals
    add up to the subtotal, not the total. For such sales this is the half-up
    order discount; sales whose lines carry allocations get 0.
    """
    pct = receipts.select(F.col("id").alias("sale_id"), "discount_percentage")
    kept = F.round(F.col("final_sum") * F.col("discount_percentage") * F.lit(0.01).cast("decimal(3,2)"), 2)
    return sums.join(pct, "sale_id", "left").select(
        "sale_id",
        F.when(F.col("allocated_lines") == 0, kept).otherwise(dec("0")).cast("decimal(18,2)").alias("undistributed"),
    )


def integrity_problems(models, colours, packs, receipts, lines, discount_aware: bool = False) -> DataFrame:
    """Always seven named problems with their record counts.

    With ``discount_aware`` a receipt whose lines are undiscounted is compared
    after taking its order-level discount off the line totals.
    """
    model_ids = models.select(F.col("id").alias("model_id")).distinct()
    colour_ids = colours.select(F.col("id").alias("model_colour_id")).distinct()
    orphan_colours = colours.join(model_ids, "model_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    orphan_packs = packs.join(colour_ids, "model_colour_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    line_counts = lines.agg(
        F.count_if(F.col("model_id_at_sale").isNotNull() & F.col("pack_id").isNull()).alias("a"),
        F.count_if(F.col("pack_id").isNotNull() & _any_null(PACK_SNAPSHOT)).alias("b"),
        F.count_if(F.col("item_variant_id").isNotNull() & _any_null(LEGACY_SNAPSHOT)).alias("c"),
    )
    sums = per_sale_lines(lines)
    if discount_aware:
        sums = sums.join(undistributed_discount(receipts, sums), "sale_id", "left").withColumn(
            "final_sum", F.col("final_sum") - F.coalesce("undistributed", dec("0"))
        )
    r = (
        receipts.select(F.col("id").alias("sale_id"), "total_amount", "deleted_at")
        .join(sums.select("sale_id", "final_sum", "line_count"), "sale_id", "left")
        .agg(
            F.count_if(
                F.col("line_count").isNotNull()
                & F.col("final_sum").isNotNull()
                & (F.col("final_sum") != F.col("total_amount"))
            ).alias("d"),
            F.count_if(F.col("line_count").isNull() & F.col("deleted_at").isNull()).alias("e"),
        )
    )
    lines_by_problem = line_counts.select(F.expr(
        "stack(3, 'new_sale_line_without_pack', a, 'incomplete_new_snapshot', b, 'incomplete_legacy_snapshot', c)"
    ).alias("problem", "records"))
    receipts_by_problem = r.select(F.expr(
        "stack(2, 'mismatched_receipt_total', d, 'active_header_only_receipt', e)"
    ).alias("problem", "records"))
    rows = [
        orphan_colours.select(F.lit("colour_without_model").alias("problem"), F.col("n").alias("records")),
        orphan_packs.select(F.lit("pack_without_colour").alias("problem"), F.col("n").alias("records")),
        lines_by_problem,
        receipts_by_problem,
    ]
    return reduce(DataFrame.unionByName, rows)


def header_only_sales(receipts, lines) -> DataFrame:
    """Receipts without any line: count, total and how many are not refunded."""
    lonely = receipts.join(lines.select(F.col("sale_id").alias("id")).distinct(), "id", "left_anti")
    return lonely.agg(
        F.count(F.lit(1)).alias("sales"),
        total(F.coalesce(F.sum("total_amount"), dec("0"))).alias("total"),
        F.count_if(F.col("deleted_at").isNull()).alias("active"),
    )


def legacy_relationship_audit(receipts, lines, variants) -> DataFrame:
    """Lines with no sale, with no legacy variant, and with unusable legacy quantity or price."""
    sale_ids = receipts.select(F.col("id").alias("sale_id")).distinct().withColumn("_sale", F.lit(True))
    variant_ids = (
        variants.select(F.col("id").alias("item_variant_id")).distinct().withColumn("_variant", F.lit(True))
    )
    joined = (
        lines.select("sale_id", "item_variant_id", "quantity", "unit_price_at_sale")
        .join(sale_ids, "sale_id", "left")
        .join(variant_ids, "item_variant_id", "left")
    )
    unusable = ~F.coalesce((F.col("quantity") > 0) & (F.col("unit_price_at_sale") >= 0), F.lit(False))
    legacy = F.col("item_variant_id").isNotNull()
    return joined.agg(
        F.count_if(F.col("_sale").isNull()).alias("orphan_lines"),
        F.count_if(F.col("_variant").isNull()).alias("missing_variant"),
        F.count_if(unusable).alias("incomplete_legacy_values"),
        F.count_if(legacy & F.col("_variant").isNull()).alias("legacy_missing_variant"),
        F.count_if(legacy & unusable).alias("legacy_incomplete_values"),
    )


def sales_profile(receipts, lines) -> DataFrame:
    """Counts of all, active and refunded sales and lines, the active total and the date range."""
    live = F.col("deleted_at").isNull()
    head = receipts.agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(live).alias("active_sales"),
        F.count_if(~live).alias("refunded_sales"),
        total(F.coalesce(F.sum(F.when(live, F.col("total_amount"))), dec("0"))).alias("active_total"),
        F.min("created_at").alias("oldest"),
        F.max("created_at").alias("newest"),
    )
    active_ids = receipts.where(live).select(F.col("id").alias("sale_id")).distinct().withColumn(
        "_active", F.lit(True)
    )
    line_counts = lines.select("sale_id").join(active_ids, "sale_id", "left").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_active").isNotNull()).alias("active_lines")
    )
    return _one_row(head, line_counts).select(
        "sales", "active_sales", "refunded_sales", "lines", "active_lines", "active_total", "oldest", "newest"
    )


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates side by side."""
    return side_by_side(*frames)


def legacy_pricing_audit(receipts, lines) -> DataFrame:
    """Compare each sale's quantity-times-price subtotal with its stored total."""
    sums = lines.groupBy("sale_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price_at_sale")).alias("subtotal")
    )
    joined = sums.join(
        receipts.select(F.col("id").alias("sale_id"), "discount_percentage", "total_amount"), "sale_id"
    )
    diff = F.col("subtotal") - F.col("total_amount")
    return joined.agg(
        F.count_if(F.col("discount_percentage") > 0).alias("discounted_sales"),
        F.count_if(F.coalesce(F.col("subtotal") != F.col("total_amount"), F.lit(False))).alias(
            "subtotal_mismatches"
        ),
        F.count_if(F.coalesce(F.col("subtotal") < F.col("total_amount"), F.lit(False))).alias(
            "negative_discounts"
        ),
        total(F.coalesce(F.sum(diff), dec("0"))).alias("subtotal_total_difference"),
    )


def allocation_audit(receipts, lines, discount_aware: bool = False) -> DataFrame:
    """Do final line totals add up to each sale total, and do allocations fit their lines?

    With ``discount_aware`` undiscounted pack sales are compared after their
    order-level discount, instead of counting every discounted pack sale.
    """
    sums = per_sale_lines(lines)
    if discount_aware:
        sums = sums.join(undistributed_discount(receipts, sums), "sale_id", "left").withColumn(
            "final_sum", F.col("final_sum") - F.coalesce("undistributed", dec("0"))
        )
    joined = sums.join(receipts.select(F.col("id").alias("sale_id"), "total_amount"), "sale_id")
    d = F.coalesce(F.col("final_sum"), dec("0")) - F.col("total_amount")
    return joined.agg(
        F.count_if(d != 0).alias("mismatched_receipts"),
        total(F.coalesce(F.sum(d), dec("0"))).alias("total_difference"),
        total(F.coalesce(F.max(F.abs(d)), dec("0"))).alias("largest_absolute_difference"),
        F.coalesce(F.sum("invalid_allocations"), F.lit(0)).cast("long").alias("invalid_allocations"),
    )


def live_legacy_variants(items: DataFrame, variants: DataFrame) -> DataFrame:
    """Variants not deleted whose item is not deleted either, with the item's number."""
    live_items = items.where(F.col("deleted_at").isNull()).select(
        F.col("id").alias("item_id"), F.col("model_number")
    )
    return variants.where(F.col("deleted_at").isNull()).join(live_items, "item_id")


def catalogue_reconciliation(items, variants, models, colours, packs) -> DataFrame:
    """Legacy piece catalogue against the pack catalogue: counts, stock and represented pieces."""
    legacy = items.agg(F.count_if(F.col("deleted_at").isNull()).alias("legacy_models"))
    pieces = live_legacy_variants(items, variants).agg(
        F.coalesce(F.sum("stock_quantity"), F.lit(0)).cast("long").alias("legacy_piece_stock")
    )
    m = models.agg(F.count_if(F.col("is_active")).alias("normalized_models"))
    c = colours.agg(F.count_if(F.col("is_active")).alias("normalized_colours"))
    active = F.col("is_active")
    p = packs.agg(
        F.count_if(active).alias("normalized_packs"),
        F.coalesce(F.sum(F.when(active, F.col("stock_quantity").cast("long"))), F.lit(0)).alias("pack_stock"),
        F.coalesce(
            F.sum(F.when(active, F.col("stock_quantity").cast("long") * F.col("sizes_per_pack"))), F.lit(0)
        ).alias("represented_sizes"),
    )
    return _one_row(legacy, m, c, p, pieces).select(
        "legacy_models", "normalized_models", "normalized_colours", "normalized_packs",
        "legacy_piece_stock", "pack_stock", "represented_sizes",
        (F.col("represented_sizes") - F.col("legacy_piece_stock")).alias("represented_size_delta"),
    )


def sales_reconciliation(receipts, lines) -> DataFrame:
    """Ledger figures with refunds and orphans included."""
    zero = dec("0")
    line_side = lines.agg(
        F.count(F.lit(1)).alias("sale_lines"),
        total(F.coalesce(F.sum("final_line_total"), zero)).alias("all_line_total"),
        total(F.coalesce(F.sum(F.when(F.col("pack_id").isNotNull(), F.col("final_line_total"))), zero)).alias(
            "new_pack_line_total"
        ),
    )
    with_lines = lines.select(F.col("sale_id").alias("id")).distinct().withColumn("_lines", F.lit(True))
    head = receipts.select("id", "total_amount").join(with_lines, "id", "left").agg(
        F.count(F.lit(1)).alias("sales"),
        total(F.coalesce(F.sum("total_amount"), zero)).alias("sale_total"),
        total(F.coalesce(F.sum(F.when(F.col("_lines").isNotNull(), F.col("total_amount"))), zero)).alias(
            "receipts_with_lines_total"
        ),
        F.count_if(F.col("_lines").isNull()).alias("header_only_receipts"),
        total(F.coalesce(F.sum(F.when(F.col("_lines").isNull(), F.col("total_amount"))), zero)).alias(
            "header_only_total"
        ),
    )
    return _one_row(head, line_side).select(
        "sales", "sale_lines", "sale_total", "all_line_total", "receipts_with_lines_total",
        "header_only_receipts", "header_only_total", "new_pack_line_total",
    )


def state_version(frames: list[DataFrame], previous: tuple | None = None) -> DataFrame:
    """Latest update time and total row count over the given tables, and whether it changed."""
    parts = [f.select("updated_at") for f in frames]
    stacked = reduce(DataFrame.unionByName, parts)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp")
    token = stacked.agg(
        F.coalesce(F.max("updated_at"), epoch).alias("updated_at"), F.count(F.lit(1)).alias("rows")
    )
    if previous is None:
        unchanged = F.lit(False)
    else:
        unchanged = (F.col("updated_at") == instant(previous[0])) & (F.col("rows") == F.lit(int(previous[1])))
    return token.withColumn("unchanged", unchanged)


def quality_report(violations: DataFrame, duplicates: DataFrame, problems: DataFrame) -> DataFrame:
    """One count table: rule violations, duplicated keys per table, and the seven integrity problems."""
    constraint = violations.groupBy(F.concat_ws(".", "table_name", "rule").alias("name")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.lit("constraint").alias("check_kind"), "name", "n")
    unique = duplicates.groupBy(F.col("table_name").alias("name")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("unique").alias("check_kind"), "name", "n"
    )
    integrity = problems.select(
        F.lit("integrity").alias("check_kind"), F.col("problem").alias("name"), F.col("records").alias("n")
    )
    return constraint.unionByName(unique).unionByName(integrity)


# Results of some audits stated in SQL (DuckDB), as independent checks.

CHECK_CONSTRAINTS_SQL = """
WITH v AS (
    SELECT 'catalogue_models' AS table_name, id, 'price' AS rule FROM catalogue_models WHERE NOT (price >= 0)
    UNION ALL SELECT 'catalogue_models', id, 'number' FROM catalogue_models WHERE NOT (trim(model_number) <> '')
    UNION ALL SELECT 'model_colours', id, 'name' FROM model_colours WHERE NOT (trim(name) <> '')
    UNION ALL SELECT 'packs', id, 'sizes' FROM packs WHERE NOT (sizes_per_pack > 0)
    UNION ALL SELECT 'packs', id, 'stock' FROM packs WHERE NOT (stock_quantity >= 0)
    UNION ALL SELECT 'receipts', id, 'discount' FROM receipts
        WHERE NOT (discount_percentage >= 0 AND discount_percentage <= 100)
    UNION ALL SELECT 'receipts', id, 'payment' FROM receipts
        WHERE NOT (deposit_amount >= 0 AND deposit_amount <= paid_amount AND paid_amount <= total_amount)
    UNION ALL SELECT 'receipt_lines', id, 'format' FROM receipt_lines
        WHERE NOT ((pack_id IS NOT NULL) <> (item_variant_id IS NOT NULL))
    UNION ALL SELECT 'receipt_lines', id, 'pack' FROM receipt_lines
        WHERE NOT (pack_id IS NULL OR (number_of_packs > 0 AND model_price_at_sale >= 0
              AND pack_price_at_sale = model_price_at_sale * sizes_per_pack_at_sale
              AND line_subtotal = pack_price_at_sale * number_of_packs))
    UNION ALL SELECT 'receipt_lines', id, 'legacy' FROM receipt_lines
        WHERE NOT (item_variant_id IS NULL OR (quantity > 0 AND unit_price_at_sale >= 0
              AND line_subtotal = unit_price_at_sale * quantity))
    UNION ALL SELECT 'receipt_lines', id, 'allocation' FROM receipt_lines
        WHERE NOT (discount_allocation >= 0 AND discount_allocation <= line_subtotal
              AND final_line_total = line_subtotal - discount_allocation)
)
SELECT * FROM v
"""

CHECK_UNIQUE_KEYS_SQL = """
WITH k AS (
    SELECT 'catalogue_models' AS table_name, lower(model_number) AS key_text
    FROM catalogue_models WHERE is_active AND model_number IS NOT NULL
    UNION ALL SELECT 'legacy_items', lower(model_number) FROM legacy_items
        WHERE deleted_at IS NULL AND model_number IS NOT NULL
    UNION ALL SELECT 'model_colours', model_id || '|' || lower(name) FROM model_colours
        WHERE is_active AND model_id IS NOT NULL AND name IS NOT NULL
    UNION ALL SELECT 'packs', model_colour_id || '|' || CAST(sizes_per_pack AS VARCHAR) FROM packs
        WHERE is_active AND model_colour_id IS NOT NULL AND sizes_per_pack IS NOT NULL
    UNION ALL SELECT 'legacy_variants', item_id || '|' || lower(size) || '|' || lower(color)
        FROM legacy_variants
        WHERE deleted_at IS NULL AND item_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL
)
SELECT table_name, key_text, count(*) AS n FROM k GROUP BY 1, 2 HAVING count(*) > 1
"""

HEADER_ONLY_SALES_SQL = """
SELECT count(*) AS sales, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS total,
       count(*) FILTER (WHERE deleted_at IS NULL) AS active
FROM receipts r WHERE NOT EXISTS (SELECT 1 FROM receipt_lines l WHERE l.sale_id = r.id)
"""

SALES_PROFILE_SQL = """
SELECT (SELECT count(*) FROM receipts) AS sales,
       (SELECT count(*) FROM receipts WHERE deleted_at IS NULL) AS active_sales,
       (SELECT count(*) FROM receipts WHERE deleted_at IS NOT NULL) AS refunded_sales,
       (SELECT count(*) FROM receipt_lines) AS lines,
       (SELECT count(*) FROM receipt_lines l WHERE EXISTS
           (SELECT 1 FROM receipts r WHERE r.id = l.sale_id AND r.deleted_at IS NULL)) AS active_lines,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) FROM receipts
        WHERE deleted_at IS NULL) AS active_total,
       (SELECT min(created_at) FROM receipts) AS oldest,
       (SELECT max(created_at) FROM receipts) AS newest
"""

CATALOGUE_RECONCILIATION_SQL = """
WITH pieces AS (
    SELECT CAST(coalesce(sum(v.stock_quantity), 0) AS BIGINT) AS n
    FROM legacy_variants v JOIN legacy_items i ON i.id = v.item_id
    WHERE v.deleted_at IS NULL AND i.deleted_at IS NULL
), p AS (
    SELECT count(*) AS packs, CAST(coalesce(sum(stock_quantity), 0) AS BIGINT) AS stock,
           CAST(coalesce(sum(CAST(stock_quantity AS BIGINT) * sizes_per_pack), 0) AS BIGINT) AS rep
    FROM packs WHERE is_active
)
SELECT (SELECT count(*) FROM legacy_items WHERE deleted_at IS NULL) AS legacy_models,
       (SELECT count(*) FROM catalogue_models WHERE is_active) AS normalized_models,
       (SELECT count(*) FROM model_colours WHERE is_active) AS normalized_colours,
       p.packs AS normalized_packs, pieces.n AS legacy_piece_stock, p.stock AS pack_stock,
       p.rep AS represented_sizes, p.rep - pieces.n AS represented_size_delta
FROM p, pieces
"""

STATE_VERSION_SQL = """
WITH u AS (
    SELECT updated_at FROM catalogue_models UNION ALL SELECT updated_at FROM model_colours
    UNION ALL SELECT updated_at FROM packs UNION ALL SELECT updated_at FROM receipts
    UNION ALL SELECT updated_at FROM receipt_lines
)
SELECT coalesce(max(updated_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS updated_at,
       count(*) AS rows, false AS unchanged
FROM u
"""
