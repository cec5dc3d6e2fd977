"""Test questions with known answers, made from the business tables, and the scoring of replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlake.operators.business import headcount_by_department, largest_department, top_employees_by_project_value


def known_questions(employees: DataFrame, projects: DataFrame) -> DataFrame:
    """(request_id, kind, subject, question, expected): headcounts, the largest department and the top project owners."""
    departments = headcount_by_department(employees).where("department is not null").select(
        F.lit("headcount").alias("kind"), F.col("department").alias("subject"),
        F.concat(F.lit("How many active employees does the department '"), F.col("department"), F.lit("' have?")).alias("question"),
        F.col("headcount").cast("string").alias("expected"))
    largest = largest_department(employees).select(
        F.lit("largest_department"), F.lit(""), F.lit("Which department has the most active employees?"), "department")
    top = top_employees_by_project_value(employees, projects).select(
        F.lit("top_employee"), F.col("rank").cast("string"),
        F.concat(F.lit("Which employee_id has rank "), F.col("rank"), F.lit(" by the summed value of the projects they own?")),
        F.col("employee_id").cast("string"))
    return departments.unionAll(largest).unionAll(top).select(F.xxhash64("kind", "subject").alias("request_id"), "*")


def without_thousands_commas(text: Column) -> Column:
    """The text with commas taken out of numbers such as 1,234,567."""
    return F.regexp_replace(text, r"(?<=(?<![0-9])[0-9]{1,3}),(?=[0-9]{3}(?![0-9]))", "")


def holds_answer(answer: Column, expected: Column) -> Column:
    """Whether ``answer`` holds ``expected``, not as part of a longer word or number; false for a null answer."""
    quoted = F.replace(without_thousands_commas(expected), F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    pattern = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), quoted, F.lit(r"\E(?![A-Za-z0-9])"))
    return F.coalesce(F.regexp_like(without_thousands_commas(answer), pattern), F.lit(False))


def model_shares(scored: DataFrame) -> DataFrame:
    """Per model: questions, correct answers, failures, and the share of correct answers."""
    correct = F.count(F.when(F.col("correct"), 1))
    return scored.groupBy("model").agg(F.count(F.lit(1)).alias("questions"), correct.alias("correct"), F.count("error").alias("failed"),
                                       (correct / F.count(F.lit(1))).alias("share"))
