"""The request-log stream applies every request once, across a restart and a replay."""

from pyspark.sql import functions as F

from packledger.sources.tables import open_tables
from packledger.streaming.requests import run_stream_requests


def test_each_request_once_across_restart(spark, sf0001, tmp_path):
    t = open_tables(spark, sf0001)
    log = t.api_requests
    source = tmp_path / "requests"
    cut = "2026-12-15"
    log.where(F.col("requested_at") < cut).coalesce(1).write.parquet(str(source / "part=0"))
    out = str(tmp_path / "run")
    first = run_stream_requests(spark, sf0001, str(source), out, files_per_trigger=1)
    log.where(F.col("requested_at") >= cut).coalesce(1).write.parquet(str(source / "part=1"))
    # The whole log delivered again: nothing may apply twice.
    log.coalesce(1).write.parquet(str(source / "part=2"))
    both = run_stream_requests(spark, sf0001, str(source), out, files_per_trigger=1)
    again = run_stream_requests(spark, sf0001, str(source), out, files_per_trigger=1)
    distinct = log.select("request_id").distinct().count()
    assert first.select("request_id").distinct().count() == first.count()
    assert both.count() == both.select("request_id").distinct().count() == distinct
    assert again.count() == both.count()
    created = both.where("kind = 'checkout' AND outcome = 'created'").count()
    assert created > 0
