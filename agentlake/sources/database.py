"""Read a business table straight from the company database over JDBC, in parallel ranges.

This replaces the tool-server hop: instead of a model asking a server to run
SQL, Spark reads the table itself.  The partition column's bounds are
fetched with one pushed-down ``MIN``/``MAX`` query, then ``num_partitions``
range reads run in parallel.  Spark's JDBC reader puts rows below the lower
bound in the first range and rows above the upper bound in the last one,
and rows whose partition column is null in the first, so every row is read
exactly once whatever the number of partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: Mapping[str, str] | None = None) -> tuple[int, int] | None:
    """(min, max) of an integer column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    if row is None or row.lo is None:
        return None
    return int(row.lo), int(row.hi)


def read_database(spark: SparkSession, url: str, table: str, column: str = "employee_id",
                  num_partitions: int = 8, properties: Mapping[str, str] | None = None,
                  fetch_size: int = 10_000) -> DataFrame:
    """All rows of ``table`` read in ``num_partitions`` parallel ranges of ``column``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    bounds = column_bounds(spark, url, table, column, props)
    if bounds is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, min(num_partitions, hi - lo + 1)), properties=props)


def extract_table(spark: SparkSession, url: str, table: str, out: str, column: str = "employee_id",
                  num_partitions: int = 8, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table in parallel ranges and write it as Parquet at ``out``; return the written table."""
    read_database(spark, url, table, column, num_partitions, properties).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
