"""Continued conversations and scored models; messages, requests and staff are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from agentlake.operators import evaluation
from agentlake.operators.continuation import added_messages, continue_threads
from tests.helpers import  messages


def _echo(_name):
    """Looks once, then says how many messages it was sent; fails on the question 'fail'."""
    def model(log, tools=None, **options):
        if log[-1]["content"] == "fail":
            raise RuntimeError("no answer")
        if log[-1]["content"] == "look":
            return {"content": "", "tool_calls": [{"id": "c", "name": "look", "arguments": "{}"}]}
        shown = [c["name"] for m in log for c in m.get("tool_calls", [])]
        return {"content": f"{log[0]['role']} {len(log)} {','.join(shown)}"}
    return model


def test_replies_are_scored(spark):
    cases = [("there are 1,234 people", "1234", True), ("there are 1,234,567", "1234567", True), ("12,34", "1234", False), ("41234", "1234", False),
             ("1234a", "1234", False), ("n=1234.", "1234", True), ("1,2345", "1", True), ("1,234", "1", False), (None, "1", False), ("it", "IT", False), ("IT!", "IT", True), ("ITS", "IT", False),
             ("แผนกITมี", "IT", True), ("a.c", "a.c", True), ("abc", "a.c", False), (r"x \E y", r"\E", True), ("R&D, 5,000", "R&D, 5,000", True)]
    rows = spark.createDataFrame([(i, *c[:2]) for i, c in enumerate(cases)], "i int, answer string, expected string")
    got = rows.select("i", evaluation.holds_answer(F.col("answer"), F.col("expected"))).collect()
    assert [(cases[i][:2], correct) for i, correct in sorted(got)] == [(c[:2], c[2]) for c in cases]


def test_known_questions(spark):
    active = "ปฏิบัติงาน"
    staff = [(1, "A", "IT", active), (2, "B", "IT", active), (3, "C", "HR", active), (4, "D", "HR", None), (5, "E", None, active)]
    staff = spark.createDataFrame(staff, "employee_id long, name string, department string, status string")
    projects = spark.createDataFrame([(3, 5), (1, 7), (9, 99)], "employee_id long, project_value int")
    got = {(r.kind, r.subject, r.expected) for r in evaluation.known_questions(staff, projects).collect()}
    assert got == {("headcount", "IT", "2"), ("headcount", "HR", "1"), ("largest_department", "", "IT"), ("top_employee", "1", "1"), ("top_employee", "2", "3")}
    scored = spark.createDataFrame([("m", True, None), ("m", False, "x"), ("n", False, None)], "model string, correct boolean, error string")
    assert {tuple(r) for r in evaluation.model_shares(scored).collect()} == {("m", 2, 1, 1, 0.5), ("n", 1, 0, 0, 0.0)}
