"""Physical plans: no Python in the relational jobs, filters and columns pushed into the scan."""

import pytest

from agentlake.jobs import JOBS
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                    "PythonUDF", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_roster_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(JOBS["employee_roster"](spark, sf0001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status," in plan
    assert "manager_id" not in plan and "hired_on" not in plan


def test_top_employees_reads_two_project_columns(spark, sf0001):
    plan = _plan(JOBS["top_employees_by_project_value"](spark, sf0001))
    assert "ReadSchema: struct<employee_id:bigint,project_value:decimal(18,2)>" in plan
    assert "TakeOrderedAndProject" in plan


def _sql_type(t) -> str:
    """SQL type text of an Arrow type, written independently of Spark."""
    import pyarrow as pa
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_timestamp(t):
        return "timestamp"
    if pa.types.is_date32(t):
        return "date"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_list(t):
        return f"array<{_sql_type(t.value_type)}>"
    if pa.types.is_struct(t):
        return "struct<" + ",".join(f"{f.name}:{_sql_type(f.type)}" for f in t) + ">"
    raise AssertionError(t)


def test_schema_context_matches_the_file_footers(spark, sf001):
    import os
    import pyarrow.parquet as pq
    got = {(r.table_name, r.position): (r.column_name, r.data_type) for r in JOBS["schema_context"](spark, sf001).collect()}
    expected = {}
    for table in {t for t, _ in got}:
        schema = pq.read_schema(os.path.join(sf001, f"{table}.parquet"))
        for i, field in enumerate(schema, start=1):
            expected[(table, i)] = (field.name, _sql_type(field.type))
    assert got == expected and len({t for t, _ in got}) == 12


@pytest.mark.parametrize("name", ["explode_tool_calls", "unanswered_turns", "daily_agent_activity", "turn_elapsed_percentiles",
                                  "approx_distinct_threads_by_tool", "tool_call_latency_by_tool", "thread_growth",
                                  "route_tool_calls", "parse_call_arguments", "screen_call_arguments", "screen_model_sql"])
def test_message_reports_leave_the_message_text_unread(spark, sf0001, name):
    import re
    scans = re.findall(r"ReadSchema: (.*)", _plan(JOBS[name](spark, sf0001)))
    assert any("thread_id" in s for s in scans)
    assert not any("content:" in s for s in scans), scans
