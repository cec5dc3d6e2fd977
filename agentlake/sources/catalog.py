"""Catalog views the assistant reads before it writes a query.

These replace the tool server's ``get_database_context`` and
``preview_table`` tools: table row counts, column types, checks of declared
relationships (Parquet files carry no constraints) and sample rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Relationship:
    """A declared foreign key: ``child_table.child_column -> parent_table.parent_column``."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# Relationships the business tables are meant to satisfy.
DEFAULT_RELATIONSHIPS = (
    Relationship("projects", "employee_id", "employees", "employee_id"),
    Relationship("hr_records", "employee_id", "employees", "employee_id"),
    Relationship("service_cases", "assigned_to", "employees", "employee_id"),
    Relationship("employees", "manager_id", "employees", "employee_id"),
    Relationship("completions", "request_id", "chat_requests", "request_id"),
)


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count (all rows, duplicates and nulls included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def schema_rows(tables: Mapping[str, DataFrame]) -> list[tuple[str, int, str, str]]:
    """(table, position, column, SQL type text) for every column of every table."""
    rows = []
    for name, df in tables.items():
        for i, field in enumerate(df.schema.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString()))
    return rows


SCHEMA_CONTEXT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])


def schema_context(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns and types of every table, from the schemas (metadata only, no data scan)."""
    return spark.createDataFrame(schema_rows(tables), SCHEMA_CONTEXT)


def relationship_violations(tables: Mapping[str, DataFrame],
                            relationships: Iterable[Relationship] = DEFAULT_RELATIONSHIPS) -> DataFrame:
    """Per relationship: child rows, null keys and rows whose key has no parent.

    The child side is first reduced to one row per key value with its row
    count, so a hot key costs one partial aggregate, and only distinct keys
    take part in the join against the parent keys.
    """
    parts = []
    for rel in relationships:
        child = tables[rel.child_table]
        parent = tables[rel.parent_table]
        key = F.col(rel.child_column)
        per_key = child.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parents = (parent.select(F.col(rel.parent_column).alias("k")).filter(F.col("k").isNotNull())
                   .distinct().withColumn("has_parent", F.lit(True)))
        flagged = per_key.join(parents, "k", "left")
        orphan = F.col("k").isNotNull() & F.col("has_parent").isNull()
        parts.append(flagged.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        ).select(
            F.lit(rel.child_table).alias("child_table"), F.lit(rel.child_column).alias("child_column"),
            F.lit(rel.parent_table).alias("parent_table"), F.lit(rel.parent_column).alias("parent_column"),
            "child_rows", "null_keys", "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


def preview_table(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (default: the first column), all columns as stored."""
    order = list(order_by or [df.columns[0]])
    return df.orderBy(*order).limit(n)
