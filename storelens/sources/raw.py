"""Readers of the raw tables under a data root.

A data root is a folder (local, HDFS, S3 ...) holding one Parquet dataset per
table, named ``<table>.parquet``. Each dataset may be a single file or a
folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.schemas import RAW_SCHEMAS, SPECIAL_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw feed with its declared schema (unknown names: file schema)."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name, SPECIAL_SCHEMAS.get(name))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema=None, **options) -> DataFrame:
    """Read any table in Parquet, CSV or JSON; malformed records fail the read."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.options(**options).load(path)


class Tables:
    """Lazy accessor for the raw tables of one data root: ``Tables(spark, root).receipts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_raw(self.spark, self.root, name)
