"""Refresh skipping on an unchanged version, backup manifests, and printed receipt rows."""

import datetime as dt
from decimal import Decimal
from pyspark.sql import functions as F
from packledger.plans import migration as migration_jobs
from packledger.sources.tables import open_tables


def test_backup_manifest_counts_every_row(spark, sf0001):
    t = open_tables(spark, sf0001)
    manifest = {r.table_name: r for r in migration_jobs.backup_with_manifest(spark, sf0001).collect()}
    for name, frame in migration_jobs.domain_frames(t).items():
        assert manifest[name].rows == frame.count()
    total = t.receipts.agg(F.sum("total_amount")).first()[0]
    assert {r.sale_total for r in manifest.values()} == {total}


def test_verdict_with_and_without_discount_awareness(spark, sf0001):
    literal = migration_jobs.migration_verdict(spark, sf0001).collect()[0]
    aware = migration_jobs.migration_verdict(spark, sf0001, discount_aware=True).collect()[0]
    assert literal.backed_up is False and literal.passed is False
    assert aware.models_match == literal.models_match


def test_audit_log_matches_job_outcomes(spark, sf0001):
    from packledger.plans import requests as request_jobs

    events = {r.event: r.n for r in request_jobs.request_audit_log(spark, sf0001).groupBy("event").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    created = request_jobs.checkout_requests(spark, sf0001).where("outcome = 'created'").count()
    paid = request_jobs.settle_payments(spark, sf0001).where("outcome != 'not_found'").count()
    purged = request_jobs.purge_receipts(spark, sf0001).where("outcome = 'purged'").count()
    deactivated = request_jobs.deactivate_models(spark, sf0001).where("outcome = 'deactivated'").count()
    assert events.get("sale_created", 0) == created
    assert events.get("sale_paid", 0) == paid
    assert events.get("sale_deleted_permanently", 0) == purged
    assert events.get("model_deactivated", 0) == deactivated
