"""Workforce and customer-service questions over the business tables.

Every operator takes DataFrames and returns a DataFrame.  Values compare
exactly as stored: department names, statuses and Thai text are never
trimmed or case-folded, because the source system treats ``'IT'`` and
``'IT '`` as different values.  Heavy inputs (projects, HR records) are
aggregated per employee before they are joined, so a few owners with many
rows cost a map-side combine instead of a skewed join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlake.operators.ordered import rank_all, row_numbers, time_bucket

# Status value of active staff in the HR system ("on duty").
ACTIVE_STATUS = "ปฏิบัติงาน"

# HR child-record kinds and the rollup column each one is counted in.
RECORD_KINDS = {
    "performance_review": "reviews",
    "skill": "skills",
    "training": "trainings",
    "certification": "certifications",
    "education": "educations",
    "position_history": "position_changes",
}


def employee_roster(employees: DataFrame, department: str | None = None,
                    position: str | None = None, status: str | None = ACTIVE_STATUS) -> DataFrame:
    """Employees whose stored values equal every given filter exactly."""
    cond = F.lit(True)
    for col, value in (("department", department), ("position", position), ("status", status)):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    return employees.filter(cond).select("employee_id", "name", "department", "position", "status")


def workforce_totals(employees: DataFrame) -> DataFrame:
    """One row: all employees, active employees, distinct non-null departments."""
    return employees.agg(
        F.count(F.lit(1)).alias("employees"),
        F.count(F.when(F.col("status") == ACTIVE_STATUS, 1)).alias("active"),
        F.count_distinct("department").alias("departments"),
    )


def headcount_by_department(employees: DataFrame, active_only: bool = True) -> DataFrame:
    """Headcount per stored department, ranked largest first, ties by code point, null last."""
    src = employees.filter(F.col("status") == ACTIVE_STATUS) if active_only else employees
    counts = src.groupBy("department").agg(F.count(F.lit(1)).alias("headcount"))
    ranked = rank_all(counts, [F.desc("headcount"), F.asc_nulls_last("department")], "rank")
    return ranked.select("department", "headcount", F.col("rank").cast("int").alias("rank"))


def headcount_breakdown(employees: DataFrame) -> DataFrame:
    """Headcount by each of department, position and status; null is a value."""
    long = employees.select("department", "position", "status").unpivot(
        [], ["department", "position", "status"], "dimension", "value")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("headcount"))


def project_totals(projects: DataFrame) -> DataFrame:
    """Exact decimal sum of non-null project values per non-null owner."""
    return (projects
            .filter(F.col("employee_id").isNotNull() & F.col("project_value").isNotNull())
            .groupBy("employee_id")
            .agg(F.sum("project_value").cast("decimal(28,2)").alias("total_value")))


def top_employees_by_project_value(employees: DataFrame, projects: DataFrame, n: int = 5) -> DataFrame:
    """The n employees with the largest summed project value (ties by employee_id)."""
    totals = project_totals(projects)
    known = totals.join(employees.select("employee_id", "name", "department"), "employee_id", "inner")
    top = known.orderBy(F.desc("total_value"), F.asc("employee_id")).limit(n)
    w = Window.orderBy(F.desc("total_value"), F.asc("employee_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "employee_id", "name", "department", "total_value")


def largest_department(employees: DataFrame) -> DataFrame:
    """The non-null department with the most active employees (ties: smallest name)."""
    counts = (employees
              .filter((F.col("status") == ACTIVE_STATUS) & F.col("department").isNotNull())
              .groupBy("department").agg(F.count(F.lit(1)).alias("headcount")))
    return counts.orderBy(F.desc("headcount"), F.asc("department")).limit(1)


def largest_department_members(employees: DataFrame, active_only: bool = True) -> DataFrame:
    """Employees of the largest department (one row, so broadcast is size-bounded)."""
    target = F.broadcast(largest_department(employees).select("department"))
    src = employees.filter(F.col("status") == ACTIVE_STATUS) if active_only else employees
    return (src.join(target, "department", "left_semi")
            .select("employee_id", "name", "position", "status"))


def employee_rollup(employees: DataFrame, hr_records: DataFrame, projects: DataFrame) -> DataFrame:
    """Per employee: record counts by kind, mean review score, project count and value."""
    is_review = F.col("kind") == "performance_review"
    records = hr_records.filter(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(col) for kind, col in RECORD_KINDS.items()],
        F.sum(F.when(is_review, F.col("score"))).alias("_score_sum"),
        F.count(F.when(is_review, F.col("score"))).alias("_score_n"),
    )
    owned = projects.filter(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("project_value").alias("project_value"),
    )
    out = (employees.select("employee_id", "department")
           .join(records, "employee_id", "left")
           .join(owned, "employee_id", "left"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in RECORD_KINDS.values()]
    avg = F.when(F.col("_score_n") > 0,
                 F.col("_score_sum").cast("double") / F.col("_score_n").cast("double"))
    return out.select(
        "employee_id", "department", *counts,
        avg.alias("avg_review_score"),
        F.coalesce(F.col("projects"), F.lit(0)).cast("long").alias("projects"),
        F.coalesce(F.col("project_value"), F.lit(0)).cast("decimal(28,2)").alias("project_value"),
    )


def case_history(service_cases: DataFrame, customers: Sequence[int] | DataFrame | None = None) -> DataFrame:
    """Cases of the given customers numbered by opening time, then case id.

    ``customers`` is a list of ids, a DataFrame with a ``customer_id`` column,
    or None for every customer.  Numbering splits each customer's cases into
    hourly buckets, so a customer holding a large share of all cases does not
    end up in one task.
    """
    cases = service_cases
    if isinstance(customers, DataFrame):
        cases = cases.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    elif customers is not None:
        cases = cases.filter(F.col("customer_id").isin(list(customers)))
    numbered = row_numbers(cases, ["customer_id"], ["opened_at", "case_id"],
                           time_bucket("opened_at", 3600), "case_no")
    return numbered.select("customer_id", "case_no", "case_id", "opened_at", "closed_at", "channel",
                           "category", "priority", "status", "subject")


def hr_report(employees: DataFrame, projects: DataFrame, top_n: int = 3) -> DataFrame:
    """Active headcount by department, then the top employees by project value."""
    head = headcount_by_department(employees, True).select(
        F.lit("headcount").alias("section"), "rank", "department", "headcount",
        F.lit(None).cast("long").alias("employee_id"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("decimal(28,2)").alias("total_value"))
    top = top_employees_by_project_value(employees, projects, top_n).select(
        F.lit("top_value").alias("section"), "rank", "department",
        F.lit(None).cast("long").alias("headcount"), "employee_id", "name", "total_value")
    return head.unionByName(top)


def review_scores_by_department(employees: DataFrame, hr_records: DataFrame) -> DataFrame:
    """Mean performance-review score per stored department (null is one group)."""
    per_emp = (hr_records
               .filter((F.col("kind") == "performance_review") & F.col("score").isNotNull())
               .groupBy("employee_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")))
    joined = per_emp.join(employees.select("employee_id", "department"), "employee_id", "inner")
    agg = joined.groupBy("department").agg(
        F.sum("n").alias("reviews"), F.count(F.lit(1)).alias("employees"), F.sum("s").alias("s"))
    return agg.select("department", F.col("reviews").cast("long").alias("reviews"),
                      F.col("employees").cast("long").alias("employees"),
                      (F.col("s").cast("double") / F.col("reviews").cast("double")).alias("avg_score"))
