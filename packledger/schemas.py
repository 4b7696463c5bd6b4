"""Declared schemas of the domain tables. Nothing is ever inferred from data.

Money is ``decimal(12,2)`` in EGP, discounts ``decimal(5,2)``. Instants are
``timestamp`` in UTC; ``receipts.paid_at`` alone is a zone-less UTC wall-clock
value (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)
TOTAL = T.DecimalType(18, 2)
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_AUDIT = (("created_at", TS), ("updated_at", TS), ("sync_status", S))

CATALOGUE_MODELS = _struct(
    ("id", S), ("model_number", S), ("price", MONEY), ("photo_url", S), ("material", S),
    ("is_active", B), *_AUDIT,
)
MODEL_COLOURS = _struct(("id", S), ("model_id", S), ("name", S), ("is_active", B), *_AUDIT)
PACKS = _struct(
    ("id", S), ("model_colour_id", S), ("sizes_per_pack", I), ("stock_quantity", I),
    ("is_active", B), *_AUDIT,
)
LEGACY_ITEMS = _struct(
    ("id", S), ("model_number", S), ("price", MONEY), ("photo_url", S), ("material", S),
    ("deleted_at", TS), *_AUDIT,
)
LEGACY_VARIANTS = _struct(
    ("id", S), ("item_id", S), ("size", S), ("color", S), ("stock_quantity", I),
    ("deleted_at", TS), *_AUDIT,
)
RECEIPTS = _struct(
    ("id", S), ("total_amount", MONEY), ("discount_percentage", PERCENT),
    ("deposit_amount", MONEY), ("paid_amount", MONEY), ("paid_at", NTZ), ("deleted_at", TS),
    ("customer_name", S), ("customer_phone", S), ("shop_name", S), ("customer_address", S),
    *_AUDIT,
)
PACK_LINE_COLUMNS = (
    "pack_id", "model_id_at_sale", "model_number_at_sale", "model_price_at_sale",
    "colour_id_at_sale", "colour_name_at_sale", "sizes_per_pack_at_sale",
    "pack_price_at_sale", "number_of_packs",
)
LEGACY_LINE_COLUMNS = (
    "item_variant_id", "quantity", "unit_price_at_sale", "legacy_model_id_at_sale",
    "legacy_model_number_at_sale", "legacy_model_price_at_sale",
    "legacy_colour_name_at_sale", "legacy_size_at_sale",
)
RECEIPT_LINES = _struct(
    ("id", S), ("sale_id", S),
    ("item_variant_id", S), ("quantity", I), ("unit_price_at_sale", MONEY),
    ("legacy_model_id_at_sale", S), ("legacy_model_number_at_sale", S),
    ("legacy_model_price_at_sale", MONEY), ("legacy_colour_name_at_sale", S),
    ("legacy_size_at_sale", S),
    ("model_id_at_sale", S), ("model_number_at_sale", S), ("model_price_at_sale", MONEY),
    ("colour_id_at_sale", S), ("colour_name_at_sale", S), ("pack_id", S),
    ("sizes_per_pack_at_sale", I), ("pack_price_at_sale", MONEY), ("number_of_packs", I),
    ("line_subtotal", MONEY), ("discount_allocation", MONEY), ("final_line_total", MONEY),
    *_AUDIT,
)
API_REQUESTS = _struct(
    ("request_id", S), ("requested_at", TS), ("method", S), ("path", S), ("body", S),
    ("admin_id", S),
)
LOGIN_ATTEMPTS = _struct(("event_id", L), ("ts", TS), ("username", S), ("ip", S), ("success", B))
CART_ADDS = _struct(("cart_id", S), ("seq", L), ("pack_id", S), ("number_of_packs", D))
PACK_MAPPING_LINES = _struct(("file_name", S), ("line_no", I), ("line", S))

#: The seven tables that make up the catalogue and ledger, in backup order.
DOMAIN_TABLES: dict[str, T.StructType] = {
    "legacy_items": LEGACY_ITEMS,
    "legacy_variants": LEGACY_VARIANTS,
    "receipts": RECEIPTS,
    "receipt_lines": RECEIPT_LINES,
    "catalogue_models": CATALOGUE_MODELS,
    "model_colours": MODEL_COLOURS,
    "packs": PACKS,
}

#: Raw inputs the jobs read next to the domain tables.
INPUT_TABLES: dict[str, T.StructType] = {
    "api_requests": API_REQUESTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "cart_adds": CART_ADDS,
    "pack_mapping_lines": PACK_MAPPING_LINES,
}

ALL_TABLES: dict[str, T.StructType] = {**DOMAIN_TABLES, **INPUT_TABLES}

#: The five tables of the current catalogue and ledger, the scope of the version token.
CURRENT_TABLES = ("catalogue_models", "model_colours", "packs", "receipts", "receipt_lines")

THROTTLE_STATE = _struct(
    ("key", S), ("failure_count", I), ("window_started_at", TS), ("blocked_until", TS),
    ("updated_at", TS),
)
