"""Nested JSON snapshots of the catalogue and ledger, as the shop's clients exchange them.

A snapshot carries the newest sales with their lines, every model in scope as a
model -> colour -> pack tree, and the version token. Export builds one JSON
document per model and per sale with ``to_json(struct(...))``; ingest flattens
documents back into the five tables with the clients' defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packledger import schemas
from packledger.functions.money import normalize_money

_CAMEL = {
    "model_colour_id": "modelColourId", "sizes_per_pack": "sizesPerPack", "stock_quantity": "stockQuantity",
    "is_active": "isActive", "created_at": "createdAt", "updated_at": "updatedAt", "sync_status": "syncStatus",
    "model_id": "modelId", "model_number": "modelNumber", "photo_url": "photoUrl",
    "total_amount": "totalAmount", "deposit_amount": "depositAmount", "paid_amount": "paidAmount",
    "paid_at": "paidAt", "deleted_at": "deletedAt", "customer_name": "customerName",
    "customer_phone": "customerPhone", "shop_name": "shopName", "customer_address": "customerAddress",
    "discount_percentage": "discountPercentage", "sale_id": "saleId",
}


def camel(name: str) -> str:
    if name in _CAMEL:
        return _CAMEL[name]
    head, *rest = name.split("_")
    return head + "".join(p.capitalize() for p in rest)


def _iso(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def _value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.DecimalType):
        return col.cast("string")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return _iso(col)
    return col


def _node(df: DataFrame, names) -> Column:
    return F.struct(*[_value(df, n).alias(camel(n)) for n in names])


def export_snapshot(models, colours, packs, sales, lines, scope_ids: DataFrame, version: DataFrame) -> DataFrame:
    """One JSON document per model in scope and per sale, plus the version: (kind, id, document)."""
    p = packs.where(F.col("is_active"))
    pack_docs = p.groupBy(F.col("model_colour_id").alias("_cid")).agg(
        F.sort_array(F.collect_list(F.struct("sizes_per_pack", "id", _node(p, p.columns).alias("doc")))).alias("_p")
    ).select("_cid", F.transform("_p", lambda x: x["doc"]).alias("packs"))
    c = colours.where(F.col("is_active"))
    colour_docs = (
        c.join(pack_docs, c.id == pack_docs._cid, "left")
        .select("model_id", "name", "id", F.struct(
            *[_value(c, n).alias(camel(n)) for n in c.columns],
            F.coalesce("packs", F.array()).alias("packs"),
        ).alias("doc"))
        .groupBy("model_id")
        .agg(F.sort_array(F.collect_list(F.struct("name", "id", "doc"))).alias("_c"))
        .select("model_id", F.transform("_c", lambda x: x["doc"]).alias("colours"))
    )
    m = models.join(scope_ids.select(F.col("model_id").alias("id")), "id", "left_semi")
    model_docs = m.join(colour_docs, m.id == colour_docs.model_id, "left").select(
        F.lit("model").alias("kind"),
        m.id.alias("id"),
        F.to_json(F.struct(
            *[_value(m, n).alias(camel(n)) for n in models.columns],
            F.coalesce("colours", F.array()).alias("colours"),
        ), {"ignoreNullFields": "false"}).alias("document"),
    )
    line_docs = lines.join(sales.select(F.col("id").alias("sale_id")), "sale_id", "left_semi").groupBy("sale_id").agg(
        F.sort_array(F.collect_list(F.struct("id", _node(lines, lines.columns).alias("doc")))).alias("_l")
    ).select("sale_id", F.transform("_l", lambda x: x["doc"]).alias("items"))
    sale_docs = sales.join(line_docs, sales.id == line_docs.sale_id, "left").select(
        F.lit("sale").alias("kind"),
        sales.id.alias("id"),
        F.to_json(F.struct(
            *[_value(sales, n).alias(camel(n)) for n in sales.columns],
            F.coalesce("items", F.array()).alias("items"),
        ), {"ignoreNullFields": "false"}).alias("document"),
    )
    version_doc = version.select(
        F.lit("version").alias("kind"), F.lit("version").alias("id"),
        F.to_json(F.struct(_iso(F.col("updated_at")).alias("updatedAt"), F.col("rows"))).alias("document"),
    )
    return model_docs.unionByName(sale_docs).unionByName(version_doc)


_PACK_DOC = T.StructType([T.StructField(camel(f.name), T.StringType() if f.name.endswith("_at") else f.dataType)
                          for f in schemas.PACKS.fields])
_COLOUR_DOC = T.StructType(
    [T.StructField(camel(f.name), T.StringType() if f.name.endswith("_at") else f.dataType) for f in schemas.MODEL_COLOURS.fields]
    + [T.StructField("packs", T.ArrayType(_PACK_DOC))]
)


def _doc_type(schema, nested: dict) -> T.StructType:
    fields = []
    for f in schema.fields:
        kind = f.dataType
        if isinstance(kind, (T.DecimalType, T.TimestampType, T.TimestampNTZType)):
            kind = T.StringType()
        fields.append(T.StructField(camel(f.name), kind))
    fields += [T.StructField(k, v) for k, v in nested.items()]
    return T.StructType(fields)


MODEL_DOC = _doc_type(schemas.CATALOGUE_MODELS, {"colours": T.ArrayType(_COLOUR_DOC)})
LINE_DOC = _doc_type(schemas.RECEIPT_LINES, {})
SALE_DOC = _doc_type(schemas.RECEIPTS, {"items": T.ArrayType(LINE_DOC)})


def _typed(doc: str, field: T.StructField, money_clean: bool, nullable_money: bool) -> Column:
    src = F.col(f"d.{camel(field.name)}")
    kind = field.dataType
    if isinstance(kind, T.DecimalType):
        if nullable_money:
            return F.when(src.isNull(), F.lit(None)).otherwise(normalize_money(src)).cast(kind)
        return normalize_money(src).cast(kind) if money_clean else src.cast(kind)
    if isinstance(kind, T.TimestampType):
        return F.to_timestamp(src).cast(kind)
    if isinstance(kind, T.TimestampNTZType):
        return F.to_timestamp(src).cast(kind)
    return src.cast(kind)


def ingest_snapshot(docs: DataFrame) -> dict[str, DataFrame]:
    """Flatten snapshot documents into the five tables with the clients' defaults.

    Missing ``isActive`` is true, missing arrays are empty, missing deposit or paid
    is the total, a missing discount is 0 and every row is marked ``synced``.
    Money is cleaned as the browser does, while missing line amounts stay null.
    """
    m = docs.where(F.col("kind") == "model").select(F.from_json("document", MODEL_DOC).alias("d"))
    models = m.select(*[
        (F.coalesce(F.col("d.isActive"), F.lit(True)) if f.name == "is_active"
         else F.lit("synced") if f.name == "sync_status"
         else _typed("d", f, True, False)).alias(f.name)
        for f in schemas.CATALOGUE_MODELS.fields
    ])
    colour_rows = m.select(F.explode(F.coalesce(F.col("d.colours"), F.array())).alias("d"))
    colours = colour_rows.select(*[
        (F.coalesce(F.col("d.isActive"), F.lit(True)) if f.name == "is_active"
         else F.lit("synced") if f.name == "sync_status"
         else _typed("d", f, True, False)).alias(f.name)
        for f in schemas.MODEL_COLOURS.fields
    ])
    pack_rows = colour_rows.select(F.explode(F.coalesce(F.col("d.packs"), F.array())).alias("d"))
    packs = pack_rows.select(*[
        (F.coalesce(F.col("d.isActive"), F.lit(True)) if f.name == "is_active"
         else F.lit("synced") if f.name == "sync_status"
         else _typed("d", f, True, False)).alias(f.name)
        for f in schemas.PACKS.fields
    ])
    s = docs.where(F.col("kind") == "sale").select(F.from_json("document", SALE_DOC).alias("d"))
    total = normalize_money(F.col("d.totalAmount")).cast("decimal(12,2)")
    defaults = {
        "total_amount": total,
        "deposit_amount": normalize_money(F.coalesce(F.col("d.depositAmount"), F.col("d.totalAmount"))).cast("decimal(12,2)"),
        "paid_amount": normalize_money(F.coalesce(F.col("d.paidAmount"), F.col("d.totalAmount"))).cast("decimal(12,2)"),
        "discount_percentage": normalize_money(F.coalesce(F.col("d.discountPercentage"), F.lit("0"))).cast("decimal(5,2)"),
        "sync_status": F.lit("synced"),
    }
    receipts = s.select(*[
        (defaults[f.name] if f.name in defaults else _typed("d", f, True, False)).alias(f.name)
        for f in schemas.RECEIPTS.fields
    ])
    line_rows = s.select(F.explode(F.coalesce(F.col("d.items"), F.array())).alias("d"))
    lines = line_rows.select(*[
        (F.lit("synced") if f.name == "sync_status" else _typed("d", f, True, True)).alias(f.name)
        for f in schemas.RECEIPT_LINES.fields
    ])
    return {"catalogue_models": models, "model_colours": colours, "packs": packs,
            "receipts": receipts, "receipt_lines": lines}
