"""Attacks on the sign-in form: runs of failures against one account or from one address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packledger.functions.text import js_trim
from packledger.operators.throttle import THRESHOLDS, WINDOW_US


def signin_attacks(attempts: DataFrame) -> DataFrame:
    """Each run of at least 5 failures of an account, or 20 from an address, with its span and outcome.

    A failure more than 15 minutes after the one before starts a new run. ``sources`` counts the
    addresses behind an account's run, or the accounts tried from an address. ``got_in`` tells
    whether the account or address had a success during the run or up to 15 minutes after it. Of
    attempts that repeat an event id, the earliest counts.

    Attempts are first added up by quarter of an hour. No run breaks inside one, so runs are found
    from its first and last failure, and a busy address is at most 96 rows a day.
    """
    once = attempts.groupBy("event_id").agg(F.min(F.struct("ts", "username", "ip", "success")).alias("one")).select("one.*")
    account = F.lower(js_trim(F.col("username")))
    sides = F.array(
        F.struct(F.lit("account").alias("scope"), account.alias("value"), F.col("ip").alias("source")),
        F.struct(F.lit("ip").alias("scope"), F.col("ip").alias("value"), account.alias("source")),
    )
    at, failed = F.unix_micros("ts"), ~F.col("success")
    key = ["scope", "value"]
    tried = (
        once.select(F.inline(sides), "success", at.alias("at")).withColumn("quarter", F.expr(f"at div {WINDOW_US}"))
        .groupBy(*key, "quarter", "source").agg(
            F.count_if(failed).alias("failures"), F.min(F.when(failed, F.col("at"))).alias("first"), F.max(F.when(failed, F.col("at"))).alias("last"),
            F.min(F.when(F.col("success"), F.col("at"))).alias("first_in"), F.max(F.when(F.col("success"), F.col("at"))).alias("last_in"),
        ).checkpoint()
    )
    quarters = tried.groupBy(*key, "quarter").agg(
        F.sum("failures").alias("failures"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("first_in").alias("first_in"), F.max("last_in").alias("last_in"),
    )
    in_time = Window.partitionBy(*key).orderBy("quarter")
    before = F.lag("last").over(in_time)
    opens = F.when(before.isNull() | (F.col("first") - before > WINDOW_US), F.col("first"))
    in_runs = quarters.where("failures > 0").withColumn("opens", opens).withColumn("start", F.last("opens", ignorenulls=True).over(in_time))
    least = F.when(F.col("scope") == "account", THRESHOLDS["account"]).otherwise(THRESHOLDS["ip"])
    runs = (
        in_runs.groupBy(*key, "start").agg(F.sum("failures").alias("failures"), F.max("last").alias("end")).where(F.col("failures") >= least).checkpoint()
    )
    # Runs of one value lie more than a quarter apart, so each quarter's failures belong to the runs that overlap it.
    spans = runs.select(*key, "start", "end", F.explode(F.expr(f"sequence(start div {WINDOW_US}, (end + {WINDOW_US}) div {WINDOW_US})")).alias("quarter"))
    met = spans.join(tried, [*key, "quarter"])
    hit = (F.col("first") <= F.col("end")) & (F.col("last") >= F.col("start"))
    got_in = (F.col("first_in") <= F.col("end") + WINDOW_US) & (F.col("last_in") >= F.col("start"))
    found = (
        met.groupBy(*key, "start", "source").agg(F.max(hit).alias("hit"), F.max(got_in).alias("got_in"))
        .groupBy(*key, "start").agg(F.count_if("hit").alias("sources"), F.coalesce(F.max("got_in"), F.lit(False)).alias("got_in"))
    )
    return runs.join(found, [*key, "start"]).select(
        *key, F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"), "failures", "sources", "got_in"
    )


SIGNIN_ATTACKS_SQL = r"""
WITH once AS (
  SELECT * FROM login_attempts QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, username, ip, success) = 1
), named AS (
  SELECT *, lower(regexp_replace(username, '^[\s\x{0B}\x{A0}\x{FEFF}\p{Z}]+|[\s\x{0B}\x{A0}\x{FEFF}\p{Z}]+$', '', 'g')) AS account FROM once
), tried AS (
  SELECT 'account' AS scope, account AS value, ip AS source, ts, success FROM named
  UNION ALL SELECT 'ip', ip, account, ts, success FROM named
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 15 MINUTE, true) AS opens FROM tried WHERE NOT success WINDOW w AS (PARTITION BY scope, value ORDER BY ts)
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY scope, value ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM marked
), runs AS (
  SELECT scope, value, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failures, count(DISTINCT source) AS sources
  FROM numbered GROUP BY scope, value, run HAVING count(*) >= CASE scope WHEN 'account' THEN 5 ELSE 20 END
)
SELECT r.*, EXISTS (
  SELECT 1 FROM tried t WHERE t.success AND t.scope = r.scope AND t.value = r.value AND t.ts BETWEEN r.started_at AND r.ended_at + INTERVAL 15 MINUTE
) AS got_in
FROM runs r
"""
