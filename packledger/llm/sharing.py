"""Objects sent once to every executor, which needs no installed copy of this package."""

from __future__ import annotations

from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """A broadcast object whose classes travel with it; unpacked once in each Python worker.

    Only objects of bounded size belong here.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self.packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self) -> Any:
        if not hasattr(self.packed, "unpacked"):
            self.packed.unpacked = cloudpickle.loads(self.packed.value)
        return self.packed.unpacked
