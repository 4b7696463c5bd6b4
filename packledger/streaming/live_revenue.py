"""Collected cash per local day, kept current as receipts arrive and are paid or refunded.

Receipts, their lines and the pay and refund requests are read as file streams and unioned into
one stream of sale events. The state holds for each sale its receipt as it came, the times of its
first pay and refund requests, and whether a line restores nothing to stock, which makes a refund
fail. From these the receipt's cash follows whatever the order of arrival. A micro-batch takes the
old cash of the sales it names off their days and adds the new, so a refund removes money from
its original days however old they are, and a failed refund keeps it.

Sales and the ids of requests already seen lie in buckets; a batch rewrites only those it touches.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger import schemas
from packledger.functions.requests import ROUTES, route
from packledger.functions.timeutil import as_wallclock_utc, local_day
from packledger.operators import changes
from packledger.operators.revenue import DEFAULT_TZ, payment_events, revenue_by_day, unrefunded
from packledger.session import shared_dir
from packledger.streaming import versions
from packledger.streaming.buckets import BucketedTables

RECEIPT_STRUCT = "struct<{}>".format(",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schemas.RECEIPTS.fields))
SALES = f"sale_id string, receipt {RECEIPT_STRUCT}, pay_at timestamp, refund_at timestamp, stuck boolean"
SEEN = "request_id string"
DAILY = "day date, amount decimal(18,2), events long"


def _file_stream(spark: SparkSession, location: str, schema, files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if location.endswith(".parquet") and os.path.isfile(location):
        reader = reader.option("pathGlobFilter", os.path.basename(location))
        location = os.path.dirname(location)
    return reader.parquet(location)


def sale_events(spark: SparkSession, receipts_at: str, lines_at: str, requests_at: str, files_per_trigger: int | None = None):
    """One stream of receipts, lines that cannot be restored, and pay and refund requests in a common shape."""
    receipts = _file_stream(spark, receipts_at, schemas.RECEIPTS, files_per_trigger).select(
        F.lit("receipt").alias("kind"), F.lit(None).cast("string").alias("request_id"),
        F.col("updated_at").alias("at"), F.col("id").alias("sale_id"),
        F.struct(*schemas.RECEIPTS.fieldNames()).alias("receipt"),
    )
    requests = _file_stream(spark, requests_at, schemas.API_REQUESTS, files_per_trigger)
    pay_method, pay_path = ROUTES["pay"]
    refund_method, refund_path = ROUTES["refund"]
    kind = F.when((F.col("method") == pay_method) & F.col("path").rlike(pay_path), "pay").when(
        (F.col("method") == refund_method) & F.col("path").rlike(refund_path), "refund"
    )
    target = F.coalesce(
        F.nullif(F.regexp_extract("path", pay_path, 1), F.lit("")),
        F.regexp_extract("path", refund_path, 1),
    )
    asks = requests.select(
        kind.alias("kind"), "request_id", F.col("requested_at").alias("at"), target.alias("sale_id"),
        F.lit(None).cast(RECEIPT_STRUCT).alias("receipt"),
    ).where(F.col("kind").isNotNull())
    stuck = _file_stream(spark, lines_at, schemas.RECEIPT_LINES, files_per_trigger).where(~changes.restorable()).select(
        F.lit("stuck").alias("kind"), F.lit(None).cast("string").alias("request_id"), F.col("updated_at").alias("at"), "sale_id",
        F.lit(None).cast(RECEIPT_STRUCT).alias("receipt"),
    )
    return receipts.unionByName(asks).unionByName(stuck)


def _as_they_stand(sales: DataFrame) -> DataFrame:
    """Receipts after the requests: refunded ones bring in nothing, so the order of pay and refund is all one."""
    refunded = F.when(~F.col("stuck"), F.col("refund_at"))
    settled = F.col("pay_at").isNotNull() & (F.col("receipt.paid_amount") < F.col("receipt.total_amount"))
    return sales.where(F.col("receipt").isNotNull()).select(
        F.col("sale_id").alias("id"), "receipt.created_at", "receipt.deposit_amount",
        F.when(settled, F.col("receipt.total_amount")).otherwise(F.col("receipt.paid_amount")).alias("paid_amount"),
        F.when(settled, as_wallclock_utc(F.col("pay_at"))).otherwise(F.col("receipt.paid_at")).alias("paid_at"),
        F.coalesce("receipt.deleted_at", refunded).alias("deleted_at"),
    )


def _day_events(sales: DataFrame, tz: str, sign: int) -> DataFrame:
    return payment_events(unrefunded(_as_they_stand(sales))).select(
        local_day(F.col("ts"), tz).alias("day"),
        (F.col("amount") * sign).cast("decimal(18,2)").alias("amount"),
        F.lit(sign).cast("long").alias("events"),
    )


def _merged(old: DataFrame, news: DataFrame) -> DataFrame:
    """Sales with what a batch tells about them; a later copy of a receipt replaces an earlier one."""
    def of(kind: str):
        return F.min(F.when(F.col("kind") == kind, F.col("at")))

    told = news.groupBy("sale_id").agg(
        F.max_by("receipt", F.when(F.col("kind") == "receipt", F.col("at"))).alias("new_receipt"),
        of("pay").alias("new_pay"), of("refund").alias("new_refund"), F.bool_or(F.col("kind") == "stuck").alias("new_stuck"),
    )
    return old.join(told, "sale_id", "full").select(
        "sale_id", F.coalesce("new_receipt", "receipt").alias("receipt"), F.least("pay_at", "new_pay").alias("pay_at"),
        F.least("refund_at", "new_refund").alias("refund_at"), (F.coalesce("stuck", F.lit(False)) | F.coalesce("new_stuck", F.lit(False))).alias("stuck"),
    )


def apply_batch(batch: DataFrame, state: BucketedTables, daily: DataFrame, tz: str) -> DataFrame:
    """Bring the buckets up to date with one micro-batch of sale events and return the new daily figures."""
    asked = batch.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(F.min_by(F.struct(*batch.columns), "at").alias("q")).select("q.*")
    seen = state.read("seen", SEEN, state.touched(asked, "request_id"))
    fresh = asked.join(seen, "request_id", "left_anti")
    news = batch.where(F.col("request_id").isNull()).unionByName(fresh).where(F.col("sale_id").isNotNull()).checkpoint()
    old = state.read("sales", SALES, state.touched(news, "sale_id"))
    new = _merged(old, news).checkpoint()
    delta = _day_events(new, tz, 1).unionByName(_day_events(old, tz, -1))
    state.write("sales", new, "sale_id")
    state.write("seen", seen.unionByName(fresh.select("request_id")), "request_id")
    return (
        daily.unionByName(delta).groupBy("day")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"), F.sum("events").alias("events")).where(F.col("events") > 0)
    )


def run_live_revenue(
    spark: SparkSession, receipts_at: str, lines_at: str, requests_at: str, out: str, tz: str = DEFAULT_TZ,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over everything available and return the current cash per local day.

    ``out`` holds the stream checkpoint and the state versions; running again with
    the same ``out`` resumes where the last run stopped.
    """
    shared_dir(spark)
    root = os.path.join(out, "state")

    def each(batch: DataFrame, batch_id: int) -> None:
        if versions.is_done(spark, root, batch_id):
            return
        previous = versions.latest_before(spark, root, batch_id)
        before = {} if previous is None else versions.read(spark, root, previous, ["daily", "places"])
        state = BucketedTables(spark, root, before.get("places"))
        daily = apply_batch(batch.checkpoint(), state, before.get("daily", spark.createDataFrame([], DAILY)), tz)
        versions.publish(spark, root, batch_id, {"daily": daily, "places": state.list()})

    query = (
        sale_events(spark, receipts_at, lines_at, requests_at, files_per_trigger)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    newest = versions.latest(spark, root)
    daily = spark.createDataFrame([], DAILY) if newest is None else versions.read(spark, root, newest, ["daily"])["daily"]
    return daily.select("day", "amount")


def live_revenue_batch(receipts: DataFrame, lines: DataFrame, requests: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The same figures from the whole tables at once: pays settled, refunds marked, then revenue."""
    _, settled = changes.settle_payments(route(requests, "pay"), receipts)
    stuck = lines.where(~changes.restorable()).select(F.col("sale_id").alias("id"))
    refunds = route(requests, "refund").groupBy(F.col("target_id").alias("id")).agg(F.min("requested_at").alias("_at"))
    done = refunds.join(stuck, "id", "left_anti")
    refunded = settled.join(done, "id", "left").withColumn("deleted_at", F.coalesce("deleted_at", "_at")).drop("_at")
    return revenue_by_day(refunded, tz)
