"""Jobs for the workforce, service-case and catalog questions.

Each job takes a session and the folder of the data set, reads only the
tables it needs (with declared schemas, so pruning and pushdown reach the
scan) and returns the result DataFrame without running it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from agentlake.operators import business as ops
from agentlake.sources import catalog
from agentlake.sources.schemas import TABLES
from agentlake.sources.tables import read_table


def employee_roster(spark: SparkSession, base_dir: str, department: str | None = None,
                    position: str | None = None, status: str | None = ops.ACTIVE_STATUS) -> DataFrame:
    """Employees whose stored values equal every given filter exactly."""
    return ops.employee_roster(read_table(spark, base_dir, "employees"), department, position, status)


def workforce_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: all employees, active employees, distinct non-null departments."""
    return ops.workforce_totals(read_table(spark, base_dir, "employees"))


def headcount_by_department(spark: SparkSession, base_dir: str, active_only: bool = True) -> DataFrame:
    """Headcount per stored department, ranked largest first, ties by code point, null last."""
    return ops.headcount_by_department(read_table(spark, base_dir, "employees"), active_only)


def headcount_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount by each of department, position and status; null is a value."""
    return ops.headcount_breakdown(read_table(spark, base_dir, "employees"))


def top_employees_by_project_value(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The n employees with the largest summed project value (ties by employee_id)."""
    return ops.top_employees_by_project_value(
        read_table(spark, base_dir, "employees"), read_table(spark, base_dir, "projects"), n)


def largest_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """The non-null department with the most active employees (ties: smallest name)."""
    return ops.largest_department(read_table(spark, base_dir, "employees"))


def largest_department_members(spark: SparkSession, base_dir: str, active_only: bool = True) -> DataFrame:
    """Employees of the largest department (one row, so broadcast is size-bounded)."""
    return ops.largest_department_members(read_table(spark, base_dir, "employees"), active_only)


def employee_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee: record counts by kind, mean review score, project count and value."""
    return ops.employee_rollup(read_table(spark, base_dir, "employees"),
                               read_table(spark, base_dir, "hr_records"),
                               read_table(spark, base_dir, "projects"))


def case_history(spark: SparkSession, base_dir: str, customers: Sequence[int] | None = None) -> DataFrame:
    """Cases of the given customers numbered by opening time, then case id."""
    return ops.case_history(read_table(spark, base_dir, "service_cases"), customers)


def hr_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active headcount by department, then the top employees by project value."""
    return ops.hr_report(read_table(spark, base_dir, "employees"), read_table(spark, base_dir, "projects"))


def review_scores_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean performance-review score per stored department (null is one group)."""
    return ops.review_scores_by_department(read_table(spark, base_dir, "employees"),
                                           read_table(spark, base_dir, "hr_records"))


def table_inventory(spark: SparkSession, base_dir: str, tables: Sequence[str] | None = None) -> DataFrame:
    """One row per table with its row count (all rows, duplicates and nulls included)."""
    names = list(tables or TABLES)
    return catalog.table_inventory({n: read_table(spark, base_dir, n) for n in names})


def schema_context(spark: SparkSession, base_dir: str, tables: Sequence[str] | None = None) -> DataFrame:
    """Column types as the files declare them (read from the Parquet footers)."""
    names = list(tables or TABLES)
    return catalog.schema_context(spark, {n: spark.read.parquet(f"{base_dir.rstrip('/')}/{n}.parquet")
                                          for n in names})


def relationship_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per relationship: child rows, null keys and rows whose key has no parent."""
    needed = {r.child_table for r in catalog.DEFAULT_RELATIONSHIPS} | {
        r.parent_table for r in catalog.DEFAULT_RELATIONSHIPS}
    return catalog.relationship_violations({n: read_table(spark, base_dir, n) for n in needed})


def preview_table(spark: SparkSession, base_dir: str, table: str = "employees", n: int = 10,
                  order_by: Sequence[str] | None = ("employee_id",)) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (default: the first column), all columns as stored."""
    return catalog.preview_table(read_table(spark, base_dir, table), n, order_by)
