"""Exporting a snapshot and ingesting it again gives back the rows it carries."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from packledger import schemas
from packledger.plans import snapshots
from packledger.sources import snapshot
from packledger.sources.tables import open_tables


ORDER = {
    tuple(sorted(s.fieldNames())): s.fieldNames()
    for s in (schemas.RECEIPTS, schemas.RECEIPT_LINES, schemas.CATALOGUE_MODELS, schemas.MODEL_COLOURS, schemas.PACKS)
}


def _as_ingested(df):
    """The source rows as the clients keep them: marked synced, negative amounts cleaned to 0.00."""
    cols = []
    for name in ORDER[tuple(sorted(df.columns))]:
        col, kind = F.col(name), df.schema[name].dataType
        if name == "sync_status":
            col = F.lit("synced")
        elif isinstance(kind, T.DecimalType):
            col = F.when(col < 0, F.lit(0)).otherwise(col).cast(kind)
        cols.append(col.alias(name))
    return df.select(*cols)


def test_round_trip(spark, sf001):
    t = open_tables(spark, sf001)
    docs = snapshots.snapshot_docs(t, 50).cache()
    back = snapshot.ingest_snapshot(docs)
    sales = docs.where("kind = 'sale'").select("id")
    models = docs.where("kind = 'model'").select("id")
    want_receipts = _as_ingested(t.receipts.join(sales, "id", "left_semi"))
    assert back["receipts"].exceptAll(want_receipts).count() == 0
    assert want_receipts.exceptAll(back["receipts"]).count() == 0
    want_lines = _as_ingested(t.receipt_lines.join(sales.withColumnRenamed("id", "sale_id"), "sale_id", "left_semi"))
    assert back["receipt_lines"].exceptAll(want_lines).count() == 0
    assert want_lines.exceptAll(back["receipt_lines"]).count() == 0
    want_models = _as_ingested(t.catalogue_models.join(models, "id", "left_semi"))
    assert back["catalogue_models"].exceptAll(want_models).count() == 0
    want_colours = _as_ingested(
        t.model_colours.where("is_active").join(models.withColumnRenamed("id", "model_id"), "model_id", "left_semi")
    )
    assert back["model_colours"].exceptAll(want_colours).count() == 0
    assert want_colours.exceptAll(back["model_colours"]).count() == 0
    want_packs = _as_ingested(t.packs.where("is_active").join(
        want_colours.select(F.col("id").alias("model_colour_id")), "model_colour_id", "left_semi"
    ))
    assert back["packs"].exceptAll(want_packs).count() == 0
    assert want_packs.exceptAll(back["packs"]).count() == 0


def test_ingest_defaults(spark):
    # Made-up snapshot documents with the optional fields left out.
    docs = spark.createDataFrame([
        ("model", "m", '{"id":"m","modelNumber":"M1","price":"12.5","colours":[{"id":"c","modelId":"m",'
                       '"name":"Black","packs":[{"id":"p","modelColourId":"c","sizesPerPack":3,"stockQuantity":4}]}]}'),
        ("sale", "s", '{"id":"s","totalAmount":"100.00","items":[{"id":"l","saleId":"s"}]}'),
    ], "kind string, id string, document string")
    back = snapshot.ingest_snapshot(docs)
    (m,) = back["catalogue_models"].collect()
    assert str(m.price) == "12.50" and m.is_active and m.sync_status == "synced"
    (p,) = back["packs"].collect()
    assert (p.sizes_per_pack, p.stock_quantity, p.is_active) == (3, 4, True)
    (s,) = back["receipts"].collect()
    assert (str(s.deposit_amount), str(s.paid_amount), str(s.discount_percentage)) == ("100.00", "100.00", "0.00")
    (line,) = back["receipt_lines"].collect()
    assert line.line_subtotal is None
