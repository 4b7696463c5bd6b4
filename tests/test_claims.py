"""Numbers and ids that one model at a time may hold, on made-up requests worked out by hand."""

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F
from packledger.plans import requests as jobs

A, B, C = (f"10000000-0000-4000-8000-00000000000{n}" for n in (1, 2, 3))
COLOUR, PACK = "20000000-0000-4000-8000-000000000009", "30000000-0000-4000-8000-000000000009"


def test_jobs_write_the_events_of_their_outcomes(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "run_dir", lambda spark, name: str(tmp_path / name))
    kinds = set()
    for job, folder, event, logged in (
        (jobs.settle_payments, "settle", "sale_paid", ("paid", "unchanged")),
        (jobs.refund_receipts, "refund", "sale_refunded", ("refunded", "unchanged")),
        (jobs.purge_receipts, "purge", "sale_deleted_permanently", ("purged",)),
        (jobs.deactivate_models, "deactivate", "model_deactivated", ("deactivated",)),
    ):
        outcomes = job(spark, sf001).where(F.col("outcome").isin(*logged))
        events = spark.read.parquet(os.path.join(tmp_path, folder, "events"))
        found = sorted((r.event, r.request_id, r.target_id) for r in events.collect())
        assert found == sorted((event, r.request_id, r.target_id) for r in outcomes.collect())
        kinds |= {kind for kind, *_ in found}
    assert {"sale_paid", "model_deactivated"} <= kinds
