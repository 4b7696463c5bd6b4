"""Typed scans of the domain tables stored as one Parquet folder or file per table."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packledger import schemas
from packledger.session import use_utc


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(path: str, name: str) -> str:
    """Location of table ``name`` under ``path``: ``name.parquet`` or a folder ``name``."""
    candidate = os.path.join(path, f"{name}.parquet")
    if "://" in path or os.path.exists(candidate):
        return candidate
    return os.path.join(path, name)


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise unless every declared column is stored with exactly the declared type."""
    found = {field.name: field.dataType for field in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str, verify: bool = True) -> DataFrame:
    """Scan one table with its declared schema.

    With ``verify`` the Parquet footer schema is compared with the declared one
    first, so a missing column or a changed type fails the job instead of turning
    into nulls.
    """
    declared = schemas.ALL_TABLES[name]
    location = table_path(path, name)
    if verify:
        check_schema(name, spark.read.parquet(location).schema, declared)
    return spark.read.schema(declared).parquet(location)


class Tables:
    """The bundle of tables under one folder, each read lazily with its declared schema."""

    def __init__(self, spark: SparkSession, path: str, verify: bool = False):
        use_utc(spark)
        self.spark = spark
        self.path = path
        self.verify = verify
        self._overrides: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.path, name, self.verify)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of the bundle with some tables swapped for the given DataFrames."""
        other = Tables(self.spark, self.path, self.verify)
        other._overrides = {**self._overrides, **frames}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.ALL_TABLES:
            return self.get(name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(schemas.ALL_TABLES)


def open_tables(spark: SparkSession, path: str, verify: bool = False) -> Tables:
    return Tables(spark, path, verify)


def load_tables(spark: SparkSession, path: str, names=tuple(schemas.DOMAIN_TABLES)) -> DataFrame:
    """Read every domain table with its declared schema and count the rows read.

    Fails with :class:`SchemaMismatch` before any data is read when a declared
    column is missing or has another type. Repeated rows are counted.
    """
    use_utc(spark)
    counts = None
    for name in names:
        frame = read_table(spark, path, name, verify=True)
        one = frame.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


LOAD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in schemas.DOMAIN_TABLES
)
