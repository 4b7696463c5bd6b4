"""The model -> colour -> pack catalogue: active scope, trees, stock bands, searches, lookups.

A colour is active when its own flag is set and it belongs to the model; a pack is
active when its flag is set and its colour is an active colour. Searches are
literal, case-insensitive substring tests (``%`` and ``_`` are plain characters)
and are written as semi-joins, so a match on any child keeps its model once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packledger.functions.ordering import global_position
from packledger.functions.text import contains_literal

SEARCH_LIMIT = 100  # the server rejects longer catalogue search text


def active_colours(colours: DataFrame) -> DataFrame:
    return colours.where(F.col("is_active")).select(
        F.col("id").alias("colour_id"), "model_id", "name"
    )


def active_packs(colours: DataFrame, packs: DataFrame) -> DataFrame:
    """Active packs under active colours, with the colour's model id."""
    return (
        packs.where(F.col("is_active"))
        .select(
            F.col("id").alias("pack_id"),
            F.col("model_colour_id").alias("colour_id"),
            "sizes_per_pack",
            "stock_quantity",
        )
        .join(active_colours(colours).select("colour_id", "model_id"), "colour_id")
    )


def catalogue_tree(models: DataFrame, colours: DataFrame, packs: DataFrame) -> DataFrame:
    """One row per model with its active colours by name and their active packs by size.

    Children are gathered per colour, then per model; each list is bounded by what
    one model may hold. A parent without active children gets an empty array.
    """
    pack_lists = (
        packs.where(F.col("is_active"))
        .groupBy(F.col("model_colour_id").alias("colour_id"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("sizes_per_pack", F.col("id").alias("pack_id"), "stock_quantity"))
            ).alias("packs")
        )
    )
    empty_packs = F.array().cast(
        "array<struct<pack_id:string,sizes_per_pack:int,stock_quantity:int>>"
    )
    colour_lists = (
        active_colours(colours)
        .join(pack_lists, "colour_id", "left")
        .select(
            "model_id",
            F.struct(
                "name",
                "colour_id",
                F.coalesce(
                    F.transform(
                        "packs",
                        lambda p: F.struct(
                            p["pack_id"].alias("pack_id"),
                            p["sizes_per_pack"].alias("sizes_per_pack"),
                            p["stock_quantity"].alias("stock_quantity"),
                        ),
                    ),
                    empty_packs,
                ).alias("packs"),
            ).alias("colour"),
        )
        .groupBy("model_id")
        .agg(F.sort_array(F.collect_list("colour")).alias("colours"))
    )
    colour_type = (
        "array<struct<colour_id:string,name:string,packs:array<struct<pack_id:string,"
        "sizes_per_pack:int,stock_quantity:int>>>>"
    )
    ordered = F.transform(
        "colours",
        lambda c: F.struct(
            c["colour_id"].alias("colour_id"), c["name"].alias("name"), c["packs"].alias("packs")
        ),
    )
    return (
        models.select(F.col("id").alias("model_id"), "model_number", "is_active")
        .join(colour_lists, "model_id", "left")
        .select(
            "model_id",
            "model_number",
            "is_active",
            F.coalesce(ordered, F.array().cast(colour_type)).alias("colours"),
        )
    )


def stock_levels(models: DataFrame, colours: DataFrame, packs: DataFrame) -> DataFrame:
    """Every active pack of an active colour of an active model, with pack price and band."""
    live_models = models.where(F.col("is_active")).select(F.col("id").alias("model_id"), "price")
    band = (
        F.when(F.col("stock_quantity") <= 0, "out")
        .when(F.col("stock_quantity") <= 3, "low")
        .otherwise("normal")
    )
    return active_packs(colours, packs).join(live_models, "model_id").select(
        "pack_id",
        "model_id",
        "colour_id",
        "sizes_per_pack",
        "stock_quantity",
        (F.col("price") * F.col("sizes_per_pack")).cast("decimal(18,2)").alias("pack_price"),
        band.alias("band"),
    )


def _matching(models: DataFrame, own_match, child_ids: list[DataFrame]) -> DataFrame:
    """Active models matching on their own fields or named by any child match."""
    live = models.where(F.col("is_active"))
    own = live.where(own_match).select("id")
    ids = own
    for child in child_ids:
        ids = ids.unionByName(child.select(F.col("model_id").alias("id")))
    return live.join(ids.distinct(), "id", "left_semi")


def search_catalogue(models: DataFrame, colours: DataFrame, q: str) -> DataFrame:
    """Server search: number, material or an active colour name contains ``q`` (trimmed).

    Text over 100 characters is rejected (no rows). Matches are ranked newest update
    first, ties by id, with a distributed global position.
    """
    t = q.strip()
    if len(t) > SEARCH_LIMIT:
        return models.where(F.lit(False)).select(
            F.col("id").alias("model_id"), "model_number", "updated_at", F.lit(0).alias("rank")
        )
    needle = F.lit(t)
    if t:
        found = _matching(
            models,
            contains_literal(F.col("model_number"), needle)
            | F.coalesce(contains_literal(F.col("material"), needle), F.lit(False)),
            [active_colours(colours).where(contains_literal(F.col("name"), needle))],
        )
    else:
        found = models.where(F.col("is_active"))
    picked = found.select(F.col("id").alias("model_id"), "model_number", "updated_at")
    return global_position(
        picked, [F.col("updated_at").desc(), F.col("model_id").asc()], "rank"
    ).select("model_id", "model_number", "updated_at", F.col("rank").cast("int").alias("rank"))


def search_inventory(models: DataFrame, colours: DataFrame, packs: DataFrame, q: str) -> DataFrame:
    """Inventory page search: also price text (two decimals) and each active pack's size and stock."""
    t = q.strip()
    needle = F.lower(F.lit(t))
    if not t:
        return models.where(F.col("is_active")).select(
            F.col("id").alias("model_id"), "model_number", "updated_at"
        )

    def has(c):
        return F.contains(F.lower(c), needle)

    colour_hits = active_colours(colours).where(has(F.col("name")))
    pack_hits = active_packs(colours, packs).where(
        has(F.col("sizes_per_pack").cast("string")) | has(F.col("stock_quantity").cast("string"))
    )
    own = (
        has(F.col("model_number"))
        | has(F.col("price").cast("string"))
        | has(F.coalesce(F.col("material"), F.lit("")))
    )
    return _matching(models, own, [colour_hits, pack_hits]).select(
        F.col("id").alias("model_id"), "model_number", "updated_at"
    )


def search_sellable(models: DataFrame, colours: DataFrame, q: str) -> DataFrame:
    """Sell page search: the query is lower-cased but not trimmed; packs play no part."""
    needle = F.lower(F.lit(q))
    hits = active_colours(colours).where(F.contains(F.lower(F.col("name")), needle))
    return _matching(models, F.contains(F.lower(F.col("model_number")), needle), [hits]).select(
        F.col("id").alias("model_id"), "model_number"
    )


def lookup_models(models: DataFrame, colours: DataFrame, packs: DataFrame, ids: DataFrame) -> DataFrame:
    """Per requested id (column ``model_id``): found when active, with active child counts."""
    wanted = ids.select("model_id").distinct()
    live = models.where(F.col("is_active")).select(F.col("id").alias("model_id"))
    colour_counts = active_colours(colours).groupBy("model_id").agg(F.count(F.lit(1)).alias("colours"))
    pack_counts = active_packs(colours, packs).groupBy("model_id").agg(F.count(F.lit(1)).alias("packs"))
    found = (
        live.join(wanted, "model_id", "left_semi")
        .join(colour_counts, "model_id", "left")
        .join(pack_counts, "model_id", "left")
        .select(
            "model_id",
            F.lit(True).alias("found"),
            F.coalesce("colours", F.lit(0)).cast("long").alias("colours"),
            F.coalesce("packs", F.lit(0)).cast("long").alias("packs"),
        )
    )
    return wanted.join(found, "model_id", "left").select(
        "model_id", F.coalesce("found", F.lit(False)).alias("found"), "colours", "packs"
    )


def models_in_scope(models: DataFrame, named_ids: DataFrame) -> DataFrame:
    """Active models plus inactive ones whose id is in ``named_ids`` (column ``model_id``)."""
    named = named_ids.where(F.col("model_id").isNotNull()).select("model_id").distinct().withColumn(
        "referenced", F.lit(True)
    )
    return (
        models.select(F.col("id").alias("model_id"), "is_active")
        .join(named, "model_id", "left")
        .select("model_id", "is_active", F.coalesce("referenced", F.lit(False)).alias("referenced"))
        .where(F.col("is_active") | F.col("referenced"))
    )


# The same results stated in SQL (DuckDB), as independent checks of the catalogue jobs.

CATALOGUE_TREE_SQL = """
WITH p AS (
    SELECT model_colour_id,
           list({'pack_id': id, 'sizes_per_pack': sizes_per_pack, 'stock_quantity': stock_quantity}
                ORDER BY sizes_per_pack, id) AS packs
    FROM packs WHERE is_active GROUP BY 1
), c AS (
    SELECT c.model_id,
           list({'colour_id': c.id, 'name': c.name, 'packs': coalesce(p.packs, [])}
                ORDER BY c.name, c.id) AS colours
    FROM model_colours c LEFT JOIN p ON p.model_colour_id = c.id
    WHERE c.is_active GROUP BY 1
)
SELECT m.id AS model_id, m.model_number, m.is_active, coalesce(c.colours, []) AS colours
FROM catalogue_models m LEFT JOIN c ON c.model_id = m.id
"""

STOCK_LEVELS_SQL = """
SELECT p.id AS pack_id, m.id AS model_id, c.id AS colour_id, p.sizes_per_pack, p.stock_quantity,
       CAST(m.price * p.sizes_per_pack AS DECIMAL(18,2)) AS pack_price,
       CASE WHEN p.stock_quantity <= 0 THEN 'out' WHEN p.stock_quantity <= 3 THEN 'low'
            ELSE 'normal' END AS band
FROM packs p JOIN model_colours c ON c.id = p.model_colour_id
JOIN catalogue_models m ON m.id = c.model_id
WHERE p.is_active AND c.is_active AND m.is_active
"""

SEARCH_CATALOGUE_SQL = """
WITH m AS (SELECT * FROM catalogue_models WHERE is_active),
hit AS (
    SELECT id FROM m
    WHERE contains(lower(model_number), 'black') OR contains(lower(coalesce(material, '')), 'black')
    UNION SELECT model_id FROM model_colours WHERE is_active AND contains(lower(name), 'black')
)
SELECT id AS model_id, model_number, updated_at,
       CAST(row_number() OVER (ORDER BY updated_at DESC, id) AS INTEGER) AS rank
FROM m WHERE id IN (SELECT id FROM hit)
"""

SEARCH_INVENTORY_SQL = """
WITH m AS (SELECT * FROM catalogue_models WHERE is_active),
ac AS (SELECT id, model_id, name FROM model_colours WHERE is_active),
hit AS (
    SELECT id FROM m
    WHERE contains(lower(model_number), 'black') OR contains(CAST(price AS VARCHAR), 'black')
       OR contains(lower(coalesce(material, '')), 'black')
    UNION SELECT model_id FROM ac WHERE contains(lower(name), 'black')
    UNION SELECT ac.model_id FROM packs p JOIN ac ON ac.id = p.model_colour_id
    WHERE p.is_active AND (contains(CAST(p.sizes_per_pack AS VARCHAR), 'black')
                           OR contains(CAST(p.stock_quantity AS VARCHAR), 'black'))
)
SELECT id AS model_id, model_number, updated_at FROM m WHERE id IN (SELECT id FROM hit)
"""

SEARCH_SELLABLE_SQL = """
WITH m AS (SELECT * FROM catalogue_models WHERE is_active)
SELECT id AS model_id, model_number FROM m
WHERE contains(lower(model_number), 'black')
   OR id IN (SELECT model_id FROM model_colours WHERE is_active AND contains(lower(name), 'black'))
"""

LOOKUP_MODELS_SQL = """
WITH ids AS (
    SELECT DISTINCT regexp_extract(path, '^/api/models/([^/]+)$', 1) AS model_id
    FROM api_requests
    WHERE method IN ('PUT', 'DELETE') AND regexp_matches(path, '^/api/models/([^/]+)$')
), ac AS (SELECT id, model_id FROM model_colours WHERE is_active),
cc AS (SELECT model_id, count(*) AS n FROM ac GROUP BY 1),
pc AS (SELECT ac.model_id, count(*) AS n FROM packs p JOIN ac ON ac.id = p.model_colour_id
       WHERE p.is_active GROUP BY 1),
live AS (SELECT DISTINCT id FROM catalogue_models WHERE is_active)
SELECT ids.model_id, live.id IS NOT NULL AS found,
       CASE WHEN live.id IS NOT NULL THEN coalesce(cc.n, 0) END AS colours,
       CASE WHEN live.id IS NOT NULL THEN coalesce(pc.n, 0) END AS packs
FROM ids LEFT JOIN live ON live.id = ids.model_id
LEFT JOIN cc ON cc.model_id = ids.model_id LEFT JOIN pc ON pc.model_id = ids.model_id
"""

MODELS_IN_SCOPE_SQL = """
WITH top AS (SELECT id FROM receipts ORDER BY created_at DESC, id LIMIT 500),
named AS (SELECT DISTINCT model_id_at_sale AS id FROM receipt_lines
          WHERE sale_id IN (SELECT id FROM top) AND model_id_at_sale IS NOT NULL)
SELECT m.id AS model_id, m.is_active, named.id IS NOT NULL AS referenced
FROM catalogue_models m LEFT JOIN named ON named.id = m.id
WHERE m.is_active OR named.id IS NOT NULL
"""
