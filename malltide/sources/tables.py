"""Readers for the operational tables the jobs consume.

Every table is a Parquet dataset named ``<root>/<name>.parquet``. Reading is
lazy; projections and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RENT_ROLL_TABLES = (
    "mall_units",
    "lease_contracts",
    "unit_occupancy",
    "tenant_sales",
    "billing_lines",
    "rate_card",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` stored under folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Named access to the tables of one data folder: ``Tables(spark, root).tenant_sales``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
