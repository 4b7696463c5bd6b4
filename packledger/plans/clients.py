"""Jobs about clients and their debts over a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from packledger.operators import clients
from packledger.plans.requests import checkpointer
from packledger.session import run_dir, use_utc
from packledger.sources.tables import open_tables


def client_directory(spark: SparkSession, path: str) -> DataFrame:
    """The shop's clients, drawn from the contacts on its receipts, with turnover and debt."""
    use_utc(spark)
    return clients.client_directory(open_tables(spark, path).receipts, checkpointer(spark))


def receivables_close(spark: SparkSession, path: str) -> DataFrame:
    """What clients owed month by month; writes the receipts set aside, each with its reason."""
    use_utc(spark)
    receipts = open_tables(spark, path).receipts
    aside = clients.unbookable_reason(receipts).where("reason IS NOT NULL")
    aside.write.parquet(os.path.join(run_dir(spark, "receivables-close"), "set_aside"))
    return clients.receivables_close(receipts)
