"""Parallel reads from operational relational databases over JDBC.

A table (or a query, pushed down as a subquery so that filters and DISTINCT
run in the database) is split into ``num_partitions`` ranges of a numeric or
date column; each range is read by its own task with a bounded fetch size, so
no single connection streams the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    url: str
    table: str | None = None
    query: str | None = None
    properties: dict[str, str] = field(default_factory=dict)


def column_bounds(spark: SparkSession, source: JdbcSource, column: str) -> tuple:
    """(min, max) of ``column``, computed inside the database in one round trip."""
    inner = source.table if source.table else f"({source.query}) q"
    bounds = (spark.read.format("jdbc").option("url", source.url)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {inner}")
              .options(**source.properties).load().collect()[0])
    return bounds["lo"], bounds["hi"]


def jdbc_scan(spark: SparkSession, source: JdbcSource, column: str | None = None,
              num_partitions: int = 8, fetch_size: int = 10_000,
              bounds: tuple | None = None) -> DataFrame:
    """Read ``source`` in ``num_partitions`` parallel ranges of ``column``.

    Without a partition column the read is a single task (fine for small
    dimension tables). Bounds only shape the ranges; rows outside them are
    still read by the first and last range.
    """
    reader = (spark.read.format("jdbc").option("url", source.url)
              .option("fetchsize", fetch_size).options(**source.properties))
    relation = source.table if source.table else f"({source.query}) q"
    reader = reader.option("dbtable", relation)
    if column is None:
        return reader.load()
    lo, hi = bounds if bounds is not None else column_bounds(spark, source, column)
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", column).option("lowerBound", str(lo))
            .option("upperBound", str(hi)).option("numPartitions", num_partitions).load())
