"""Scan the input tables with their declared schemas.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Reading
with a declared schema skips inference and lets Catalyst push filters and
column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intentarena.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
