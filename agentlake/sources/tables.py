"""Parquet loaders for the data set.

A data set is a folder holding one ``<table>.parquet`` (file or folder) per
table.  Known tables are read with their declared schema so that column
pruning and filter pushdown reach the scan and types never depend on
inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agentlake.sources.schemas import OTHER_TABLES, TABLES


def table_path(base_dir: str, name: str) -> str:
    """Path of one table of a data set folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the data set, with its declared schema when it has one."""
    reader = spark.read
    schema = TABLES.get(name) or OTHER_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Several tables of a data set, in the order named."""
    return [read_table(spark, base_dir, n) for n in names]


def register_views(spark: SparkSession, base_dir: str, names=None) -> list[str]:
    """Register each table as a temporary view under its own name."""
    names = list(names or TABLES)
    for n in names:
        read_table(spark, base_dir, n).createOrReplaceTempView(n)
    return names
