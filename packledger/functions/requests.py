"""The admin request log: deduplication, routing and path targets.

Client retries repeat a request whole, so each ``request_id`` counts once, the copy
with the earliest ``requested_at``. Deduplication is an aggregate with a map-side
partial ``min_by``, not a window, so no request id is sorted as a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTES = {
    "checkout": ("POST", r"^/api/sales$"),
    "pay": ("PATCH", r"^/api/sales/([^/]+)/pay$"),
    "refund": ("DELETE", r"^/api/sales/([^/]+)$"),
    "purge": ("DELETE", r"^/api/sales/([^/]+)/permanent$"),
    "create_model": ("POST", r"^/api/models$"),
    "update_model": ("PUT", r"^/api/models/([^/]+)$"),
    "deactivate_model": ("DELETE", r"^/api/models/([^/]+)$"),
}


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: the copy requested first (ties broken by the whole row)."""
    cols = requests.columns
    first = F.min_by(F.struct(*cols), F.struct("requested_at", "method", "path", "body"))
    return requests.groupBy("request_id").agg(first.alias("_r")).select("_r.*")


def route_filter(kind: str) -> Column:
    method, pattern = ROUTES[kind]
    return (F.col("method") == method) & F.col("path").rlike(pattern)


def route(requests: DataFrame, kind: str, dedupe: bool = True) -> DataFrame:
    """Requests of one route, deduplicated, with ``target_id`` for routes that name one."""
    method, pattern = ROUTES[kind]
    picked = requests.where(route_filter(kind))
    if dedupe:
        picked = distinct_requests(picked)
    if "(" in pattern:
        picked = picked.withColumn("target_id", F.regexp_extract("path", pattern, 1))
    return picked


def sale_targets(requests: DataFrame) -> DataFrame:
    """Distinct receipt ids named by sale paths (refund, pay or purge)."""
    pattern = r"^/api/sales/([^/]+)(/pay|/permanent)?$"
    return (
        requests.where(F.col("path").rlike(pattern))
        .select(F.regexp_extract("path", pattern, 1).alias("sale_id"))
        .distinct()
    )


def model_targets(requests: DataFrame) -> DataFrame:
    """Distinct model ids named by model edit and delete paths."""
    pattern = r"^/api/models/([^/]+)$"
    return (
        requests.where(F.col("method").isin("PUT", "DELETE") & F.col("path").rlike(pattern))
        .select(F.regexp_extract("path", pattern, 1).alias("model_id"))
        .distinct()
    )
