"""Results worked out by hand on small tables; every row, name and model reply here is made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pytest

from agentlake.operators import agent_rounds, business, model_calls, plan_log, tools
from agentlake.sources import catalog
from tests.helpers import messages, plan_events

ON_DUTY = business.ACTIVE_STATUS


def rows(df):
    return Counter(map(tuple, df.collect()))


def listed(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def employees(spark):
    """Equal headcounts, a department with a trailing space, a null department, and people off duty."""
    return spark.createDataFrame([
        (1, "Ann", "IT", "dev", ON_DUTY), (2, "Bo", "IT", "dev", ON_DUTY), (3, "Cy", "IT ", "dev", ON_DUTY),
        (4, "Di", "HR", "lead", ON_DUTY), (5, "Ed", "HR", None, ON_DUTY), (6, "Flo", "HR", "lead", "left"),
        (7, "Gus", None, "dev", ON_DUTY), (8, None, "Ops", "dev", None),
    ], "employee_id long, name string, department string, position string, status string")


@pytest.fixture(scope="module")
def projects(spark):
    """Tied owners, an owner who is no employee, a project without an owner and one without a value."""
    values = [(10, 1, "5.10"), (11, 1, "4.90"), (12, 4, "10.00"), (13, 3, "0.01"), (14, 99, "500.00"), (15, None, "900.00"), (16, 2, None)]
    return spark.createDataFrame([(p, e, v and Decimal(v)) for p, e, v in values], "project_id long, employee_id long, project_value decimal(18,2)")


@pytest.fixture(scope="module")
def hr_records(spark):
    return spark.createDataFrame([
        (1, "performance_review", Decimal("4.0")), (1, "performance_review", Decimal("3.0")), (1, "performance_review", None), (1, "skill", Decimal("9.0")),
        (4, "training", None), (4, "unknown kind", None), (3, "performance_review", Decimal("5.0")),
        (99, "performance_review", Decimal("1.0")), (None, "skill", None), (7, "performance_review", Decimal("2.0")),
    ], "employee_id long, kind string, score decimal(4,1)")


def test_roster_compares_stored_values(employees):
    ids = lambda **by: {r.employee_id for r in business.employee_roster(employees, **by).collect()}
    assert ids() == {1, 2, 3, 4, 5, 7}
    assert ids(department="IT") == {1, 2} and ids(department="IT ") == {3} and ids(department="it") == set()
    assert ids(department="HR", position="lead", status=None) == {4, 6}


def test_headcounts_with_ties_and_nulls(employees):
    assert listed(business.workforce_totals(employees)) == [(8, 6, 4)]
    ranked = business.headcount_by_department(employees).orderBy("rank")
    assert listed(ranked) == [("HR", 2, 1), ("IT", 2, 2), ("IT ", 1, 3), (None, 1, 4)]
    ranked = business.headcount_by_department(employees, active_only=False).orderBy("rank")
    assert listed(ranked) == [("HR", 3, 1), ("IT", 2, 2), ("IT ", 1, 3), ("Ops", 1, 4), (None, 1, 5)]
    assert rows(business.headcount_breakdown(employees)) == Counter([
        ("department", "IT", 2), ("department", "IT ", 1), ("department", "HR", 3), ("department", "Ops", 1), ("department", None, 1),
        ("position", "dev", 5), ("position", "lead", 2), ("position", None, 1), ("status", ON_DUTY, 6), ("status", "left", 1), ("status", None, 1)])


def test_largest_department_breaks_ties_by_name(employees):
    assert listed(business.largest_department(employees)) == [("HR", 2)]
    assert rows(business.largest_department_members(employees)) == Counter([(4, "Di", "lead", ON_DUTY), (5, "Ed", None, ON_DUTY)])
    assert business.largest_department_members(employees, active_only=False).count() == 3
    assert business.largest_department_members(employees.limit(0)).isEmpty()


def test_project_values_by_owner(employees, projects):
    top = business.top_employees_by_project_value(employees, projects, 2).orderBy("rank")
    assert listed(top) == [(1, 1, "Ann", "IT", Decimal("10.00")), (2, 4, "Di", "HR", Decimal("10.00"))]
    assert business.top_employees_by_project_value(employees, projects, 9).count() == 3
    report = rows(business.hr_report(employees, projects, 1))
    assert report == Counter([
        ("headcount", 1, "HR", 2, None, None, None), ("headcount", 2, "IT", 2, None, None, None), ("headcount", 3, "IT ", 1, None, None, None),
        ("headcount", 4, None, 1, None, None, None), ("top_value", 1, "IT", None, 1, "Ann", Decimal("10.00"))])


def test_rollup_counts_records_of_every_employee(employees, projects, hr_records):
    found = {r[0]: tuple(r)[1:] for r in business.employee_rollup(employees, hr_records, projects).collect()}
    assert found == {
        1: ("IT", 3, 1, 0, 0, 0, 0, 3.5, 2, Decimal("10.00")), 2: ("IT", 0, 0, 0, 0, 0, 0, None, 1, Decimal("0.00")),
        3: ("IT ", 1, 0, 0, 0, 0, 0, 5.0, 1, Decimal("0.01")), 4: ("HR", 0, 0, 1, 0, 0, 0, None, 1, Decimal("10.00")),
        5: ("HR", 0, 0, 0, 0, 0, 0, None, 0, Decimal("0.00")), 6: ("HR", 0, 0, 0, 0, 0, 0, None, 0, Decimal("0.00")),
        7: (None, 1, 0, 0, 0, 0, 0, 2.0, 0, Decimal("0.00")), 8: ("Ops", 0, 0, 0, 0, 0, 0, None, 0, Decimal("0.00"))}
    scores = business.review_scores_by_department(employees, hr_records)
    assert rows(scores) == Counter([("IT", 2, 1, 3.5), ("IT ", 1, 1, 5.0), (None, 1, 1, 2.0)])


def test_cases_are_numbered_by_opening_time(spark):
    at = lambda hour, minute=0: dt.datetime(2026, 1, 1, hour, minute)
    cases = [(31, 1, at(9)), (30, 1, at(9)), (32, 1, at(7, 59)), (33, 1, at(20)), (40, 2, at(1)), (50, 3, at(1))]
    df = spark.createDataFrame([(case, customer, opened, None, "web", "c", "p", "s", f"case {case}") for case, customer, opened in cases],
                               "case_id long, customer_id long, opened_at timestamp, closed_at timestamp, channel string, category string, "
                               "priority string, status string, subject string")
    numbers = lambda found: {(r.customer_id, r.case_no): r.case_id for r in found.collect()}
    assert numbers(business.case_history(df, [1, 2])) == {(1, 1): 32, (1, 2): 30, (1, 3): 31, (1, 4): 33, (2, 1): 40}
    asked = spark.createDataFrame([(3,), (3,), (None,)], "customer_id long")
    assert numbers(business.case_history(df, asked)) == {(3, 1): 50}
    assert business.case_history(df).count() == 6


def test_catalog_counts_every_row(employees, projects):
    tables = {"employees": employees, "projects": projects, "none": projects.limit(0)}
    assert rows(catalog.table_inventory(tables)) == Counter([("employees", 8), ("projects", 7), ("none", 0)])
    assert [r[0] for r in catalog.preview_table(projects, 2).collect()] == [10, 11]
    assert [r[0] for r in catalog.preview_table(projects, 2, ["employee_id", "project_id"]).collect()] == [15, 10]


def test_tool_specs_fill_in_what_a_server_leaves_out(spark):
    listing = ('{"result":{"tools":[{"name":"a","description":"d","inputSchema":{"type":"object","properties":{"x":{"type":"string"}}}},'
               '{"name":"b"}]}}')
    decoded = spark.createDataFrame([(1, "s", listing, True), (2, "s", "no JSON", False), (3, "s", '{"result":{}}', True)],
                                    "payload_id long, server string, payload string, valid boolean")
    assert listed(tools.convert_tool_schemas(decoded).orderBy("pos")) == [
        (1, "s", 1, "a", "d", '{"type":"object","properties":{"x":{"type":"string"}}}'), (1, "s", 2, "b", "", '{"type":"object","properties":{}}')]


def test_plans_are_expanded_from_writes_only(spark):
    events = plan_events(spark, [("r", 1, "write", ["a", "b"], None, None), ("r", 1, "write", ["a", "b"], None, None), ("r", 2, "update", None, 1, "done"),
                                 ("r", 3, "write", [], None, None), ("r", 4, "write", ["c"], None, None)])
    assert rows(plan_log.expand_plans(events)) == Counter([("r", 1, 1, "a", "todo"), ("r", 1, 2, "b", "todo"), ("r", 4, 1, "c", "todo")])


def test_token_sums_keep_reported_totals(spark):
    calls = spark.createDataFrame([("m", "chat", None, 1, 2, 4), ("m", "chat", "down", None, None, None), ("m", None, None, 5, None, None)],
                                  "model string, purpose string, error string, prompt_tokens long, completion_tokens long, total_tokens long")
    assert rows(model_calls.token_usage(calls)) == Counter([("m", "chat", 2, 1, 1, 1, 2, 4), ("m", None, 1, 0, 0, 5, 0, 0)])


@pytest.fixture(scope="module")
def skill_names(spark):
    return spark.createDataFrame([("sales", "# Sales\nAdd up."), ("empty", "")], "name string, body string")


def router(messages, tools=None, **options):
    """Made up for the test: routes in a short call without tools, then repeats the system prompt it was given."""
    question = messages[-1]["content"]
    if tools is None:
        assert options["max_tokens"] == 30 and "the index" in messages[0]["content"]
        if question == "broken":
            raise RuntimeError("down")
        return {"content": {"sum": "SKILL: sales\nbecause", "odd": "SKILL: unheard"}.get(question, "no skill"), "tool_calls": []}
    return {"content": f"{messages[0]['content']}|{question}", "tool_calls": []}


def planner(messages, tools=None, **options):
    """Made up for the test: writes a plan, finishes its tasks one by one, then answers."""
    done = sum(m["role"] == "tool" for m in messages)
    steps = [("todo_write", '{"items": ["look", "tell"]}'), ("todo_update", '{"index": 1, "status": "done"}'),
             ("todo_update", '{"index": 2, "status": "%s"}' % ("done" if messages[1]["content"] == "all" else "doing"))]
    if done < len(steps):
        name, arguments = steps[done]
        return {"content": "", "tool_calls": [{"id": f"c{done}", "name": name, "arguments": arguments}]}
    return {"content": messages[-1]["content"], "tool_calls": []}


def test_run_state_is_changed_a_few_rows_at_a_time():
    row = {"log": "[]", "steps": 0, "tool_calls": [], "answer": None, "finished": False, "error": None, "open": True, "pending": []}
    batch = pa.RecordBatch.from_pylist([{"request_id": i, **row} for i in range(450)], schema=agent_rounds.STATE)
    parts = list(agent_rounds.by_slices(lambda r: r | {"steps": r["request_id"]}, [batch]))
    assert [p.num_rows for p in parts] == [200, 200, 50] and [s for p in parts for s in p["steps"].to_pylist()] == list(range(450))
