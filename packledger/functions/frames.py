"""Combine one-row aggregates into one row without a join.

Each frame's columns are stacked into a union (other frames' columns null) and a
single global aggregate keeps the one non-null value per column. The union holds
one row per frame, so the combining step is bounded whatever the data size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames."""
    fields = [f for frame in frames for f in frame.schema.fields]
    parts = []
    for frame in frames:
        own = set(frame.columns)
        parts.append(frame.select(*[
            F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name) for f in fields
        ]))
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.agg(*[F.any_value(f.name, True).alias(f.name) for f in fields])
