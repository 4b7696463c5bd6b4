"""Global positions over a sorted DataFrame without funnelling rows into one task.

A window with an ORDER BY and no PARTITION BY moves every row to a single
partition. Instead we range-partition and sort, let
``monotonically_increasing_id`` number rows inside each partition, and add the
row count of all earlier partitions. The offset table has one row per partition,
so broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packledger.session import shared_dir

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``long`` position following ``order`` (which must break all ties).

    The sorted frame is written once to the checkpoint folder and both the counts and the
    positions are read from there: partitioning it twice could choose other boundaries.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOW_BITS)).checkpoint()
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_mid", "_part", "_offset")
    )
