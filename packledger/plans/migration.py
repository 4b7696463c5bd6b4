"""Piece-to-pack migration jobs over a table folder.

The jobs that change data write their results under a fresh folder of the shared
work directory and return what they wrote, read back.
"""

from __future__ import annotations

import os

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger import schemas
from packledger.functions.ordering import global_position
from packledger.operators import audits, migration
from packledger.session import run_dir
from packledger.sources import backup
from packledger.sources.mapping_csv import read_pack_mapping as parse_mapping
from packledger.sources.tables import Tables, open_tables, table_path

AS_OF = "2026-12-01T00:00:00Z"  # the ledger snapshot the request log follows


def read_pack_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Parse the raw mapping CSV lines into seven string cells per row."""
    return parse_mapping(open_tables(spark, path).pack_mapping_lines)


def validate_pack_mapping(spark: SparkSession, path: str) -> DataFrame:
    """First failing rule per mapping row, then repeated model and colour keys."""
    return migration.validate_pack_mapping(read_pack_mapping(spark, path))


def mapping_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Legacy group keys missing from the mapping, and mapping keys with no live group."""
    t = open_tables(spark, path)
    return migration.mapping_coverage(parse_mapping(t.pack_mapping_lines), t.legacy_items, t.legacy_variants)


def inventory_drift(spark: SparkSession, path: str) -> DataFrame:
    """Actual against expected size-stock signature per mapped live legacy group."""
    t = open_tables(spark, path)
    return migration.inventory_drift(parse_mapping(t.pack_mapping_lines), t.legacy_items, t.legacy_variants)


def propose_pack_mapping(spark: SparkSession, path: str) -> DataFrame:
    """A pack proposal per live legacy group, unapproved."""
    t = open_tables(spark, path)
    return migration.propose_pack_mapping(t.legacy_items, t.legacy_variants)


def allocate_discount(spark: SparkSession, path: str) -> DataFrame:
    """Each sale's legacy discount spread over its legacy lines, exact to the cent."""
    t = open_tables(spark, path)
    return migration.allocate_discount(t.receipt_lines, t.receipts)


def backfill_legacy_snapshots_into(t: Tables, out: str) -> DataFrame:
    """Write receipt lines with frozen legacy values under ``out``; return the updated rows."""
    spark = t.spark
    updates = migration.backfill_legacy_snapshots(t.receipt_lines, t.receipts, t.legacy_variants, t.legacy_items)
    updates_path = os.path.join(out, "legacy_snapshot_updates")
    updates.write.parquet(updates_path)
    frozen = spark.read.parquet(updates_path)
    migration.apply_legacy_snapshots(t.receipt_lines, frozen).write.parquet(os.path.join(out, "receipt_lines"))
    return frozen


def backfill_legacy_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Freeze legacy model, colour, size and price on every legacy line and write the lines."""
    return backfill_legacy_snapshots_into(open_tables(spark, path), run_dir(spark, "legacy-snapshots"))


def backfill_variant_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Each legacy variant's size trimmed, null or blank becoming 'One size'."""
    return migration.backfill_variant_sizes(open_tables(spark, path).legacy_variants)


def domain_frames(t: Tables) -> dict[str, DataFrame]:
    return {name: t.get(name) for name in schemas.DOMAIN_TABLES}


def backup_with_manifest(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    """Copy the seven domain tables and return the manifest written after the copies."""
    t = open_tables(spark, path)
    return backup.backup_with_manifest(spark, domain_frames(t), run_dir(spark, "backup"), as_of)


def publish_tables_version(spark: SparkSession, path: str, label: str = "v1", root: str | None = None) -> DataFrame:
    """Publish the seven domain tables together as one complete version directory."""
    t = open_tables(spark, path)
    return backup.publish_tables_version(spark, domain_frames(t), root or run_dir(spark, "published"), label)


def _expected_groups(t: Tables) -> DataFrame:
    return migration.propose_pack_mapping(t.legacy_items, t.legacy_variants).agg(
        F.count(F.lit(1)).alias("expected_groups")
    )


def _empty_manifest(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "table_name string, rows bigint, created_at timestamp, sale_total decimal(18,2)"
    )


def verdict_for(
    t: Tables, manifests: DataFrame, expected: DataFrame | None = None, discount_aware: bool = False
) -> DataFrame:
    return migration.migration_verdict(
        audits.catalogue_reconciliation(
            t.legacy_items, t.legacy_variants, t.catalogue_models, t.model_colours, t.packs
        ),
        audits.sales_reconciliation(t.receipts, t.receipt_lines),
        audits.integrity_problems(
            t.catalogue_models, t.model_colours, t.packs, t.receipts, t.receipt_lines, discount_aware
        ),
        expected if expected is not None else _expected_groups(t),
        manifests,
    )


def migration_verdict(
    spark: SparkSession, path: str, expected_groups: int | None = None, manifests: DataFrame | None = None,
    discount_aware: bool = False,
) -> DataFrame:
    """Pass or fail the migration from reconciliation figures, problems, group count and backups.

    With ``discount_aware`` undiscounted pack sales do not count as mismatched totals.
    """
    t = open_tables(spark, path)
    expected = None
    if expected_groups is not None:
        expected = spark.range(1).select(F.lit(int(expected_groups)).alias("expected_groups"))
    return verdict_for(t, manifests if manifests is not None else _empty_manifest(spark), expected, discount_aware)


def migrate_with(t: Tables, mapping: DataFrame, target_models: DataFrame, out: str, as_of=AS_OF) -> DataFrame:
    """Gate and convert; write the new catalogue under ``out`` only when no gate fault exists.

    Returns the run's figures: fault counts per gate, or the converted counts and
    the represented pieces against the legacy pieces.
    """
    return convert_with(t, mapping, target_models, out, as_of)[0]


def convert_with(t: Tables, mapping: DataFrame, target_models: DataFrame, out: str, as_of=AS_OF):
    """(report, written catalogue or None): the gated conversion behind ``migrate_with``."""
    spark = t.spark
    gates_path = os.path.join(out, "gate_faults")
    migration.migration_gates(
        mapping, t.legacy_items, t.legacy_variants, t.receipt_lines, target_models
    ).write.parquet(gates_path)
    gates = spark.read.parquet(gates_path)
    if not gates.isEmpty():
        return migration.migration_report(gates, None, t.legacy_items, t.legacy_variants), None
    converted = migration.convert_to_packs(mapping, t.legacy_items, t.legacy_variants, as_of)
    written = {}
    for name, frame in converted.items():
        location = os.path.join(out, "catalogue", name)
        frame.write.parquet(location)
        written[name] = spark.read.parquet(location)
    return migration.migration_report(gates, written, t.legacy_items, t.legacy_variants), written


def migrate_to_packs(spark: SparkSession, path: str) -> DataFrame:
    """Convert the live legacy catalogue with the logged mapping files, or report why not."""
    t = open_tables(spark, path)
    out = run_dir(spark, "migrate-to-packs")
    return migrate_with(t, parse_mapping(t.pack_mapping_lines), t.catalogue_models, out)


def cutover_shop(spark: SparkSession, path: str) -> Tables:
    """The tables of a piece-based shop just before its conversion: no packs yet, and an approved mapping."""
    def stored(name: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(table_path(path, f"cutover_{name}"))

    empty = {name: spark.createDataFrame([], schemas.ALL_TABLES[name]) for name in ("catalogue_models", "model_colours", "packs")}
    return open_tables(spark, path).replace(
        legacy_items=stored("items", schemas.LEGACY_ITEMS), legacy_variants=stored("variants", schemas.LEGACY_VARIANTS),
        receipt_lines=stored("lines", schemas.RECEIPT_LINES), pack_mapping_lines=stored("mapping_lines", schemas.ALL_TABLES["pack_mapping_lines"]), **empty,
    )


def convert_cutover_shop(spark: SparkSession, path: str) -> DataFrame:
    """Convert the shop that is about to change to packs and report its figures."""
    t = cutover_shop(spark, path)
    return migrate_with(t, parse_mapping(t.pack_mapping_lines), t.catalogue_models, run_dir(spark, "convert-cutover-shop"))


def backup_diff(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    """Rollback check: compare the stored tables with their backup by id."""
    t = open_tables(spark, path)
    out = run_dir(spark, "backup-diff")
    backup.backup_with_manifest(spark, domain_frames(t), os.path.join(out, "backup"), as_of)
    saved = backup.read_backup(spark, os.path.join(out, "backup"), schemas.DOMAIN_TABLES)
    return migration.backup_diff(domain_frames(t), saved)


def proposal_as_mapping(proposal: DataFrame) -> DataFrame:
    """Proposed groups in the mapping file's shape, approved for a rehearsal run."""
    numbered = global_position(proposal, [F.col("item_id"), F.col("legacy_colour")], "line_no")
    return numbered.select(
        F.lit("proposal").alias("file_name"),
        "line_no",
        F.col("model_number").alias("modelNumber"),
        F.col("legacy_colour").alias("legacyColour"),
        F.initcap("legacy_colour").alias("newColourName"),
        F.col("sizes_per_pack").cast("string").alias("sizesPerPack"),
        F.col("packs").cast("string").alias("stockQuantity"),
        F.col("expected_size_stocks").alias("expectedSizeStocks"),
        F.lit("true").alias("approved"),
    )


def migration_rehearsal(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    """Rehearse the whole migration on copies and report each step's figures.

    Backs up the tables, backfills legacy snapshots, proposes and gates a mapping
    (the logged mapping files, then the approved proposal into an empty pack
    catalogue), converts when the gates pass, verifies the result and checks
    that the originals still equal their backup.
    """
    t = open_tables(spark, path)
    out = run_dir(spark, "rehearsal")
    steps = []

    def figures(step: str, frame: DataFrame) -> None:
        steps.append(frame.select(F.lit(step).alias("step"), F.col("figure"), F.col("value").cast("long")))

    manifest = backup.backup_with_manifest(spark, domain_frames(t), os.path.join(out, "backup"), as_of)
    figures("backup", manifest.select(F.col("table_name").alias("figure"), F.col("rows").alias("value")))
    frozen = backfill_legacy_snapshots_into(t, os.path.join(out, "backfill"))
    lines = spark.read.parquet(os.path.join(out, "backfill", "receipt_lines"))
    figures("backfill", frozen.agg(F.count(F.lit(1)).alias("value")).select(F.lit("lines_frozen").alias("figure"), "value"))
    proposal = migration.propose_pack_mapping(t.legacy_items, t.legacy_variants)
    figures("propose", proposal.agg(
        F.count(F.lit(1)).alias("groups"), F.count_if("uneven").alias("uneven"),
        F.sum("packs").alias("packs"), F.sum("leftover").alias("leftover"),
    ).select(F.expr("stack(4, 'groups', groups, 'uneven', uneven, 'packs', packs, 'leftover', leftover)")
             .alias("figure", "value")))
    after = t.replace(receipt_lines=lines)
    no_models = spark.createDataFrame([], schemas.CATALOGUE_MODELS)
    figures("gate_logged_mapping", migrate_with(
        after, parse_mapping(t.pack_mapping_lines), no_models, os.path.join(out, "logged"), as_of))
    report, converted = convert_with(
        after, proposal_as_mapping(proposal), no_models, os.path.join(out, "proposal"), as_of)
    figures("convert_proposal", report)
    if converted is not None:
        verdict = verdict_for(after.replace(**converted), manifest)
        figures("verify", verdict.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in verdict.columns]),
            F.array(*[F.col(c).cast("long") for c in verdict.columns]))).alias("figure", "value")))
    diff = migration.backup_diff(domain_frames(t), backup.read_backup(spark, os.path.join(out, "backup"), schemas.DOMAIN_TABLES))
    figures("rollback_check", diff.select(
        F.col("table_name").alias("figure"), (F.col("only_now") + F.col("only_backup")).alias("value")))
    return reduce(DataFrame.unionByName, steps)
