"""Edge cases of the tool, skill and plan operators, on rows built here.

The response bodies, catalogs, call arguments, skill files, routing replies and
SQL texts below are made up for the tests.
"""

from pyspark.sql import functions as F

from agentlake.operators import plan_log, tools
from tests.helpers import call, messages, plan_events


def _payloads(spark, bodies):
    return spark.createDataFrame([(i, "s", "tools/call", b) for i, b in enumerate(bodies)],
                                 "payload_id long, server string, method string, body string")


def test_decode_payloads(spark):
    bodies = ["", None, "data: [DONE]\n", ' [{"a": 1}] ', "  \n{\"result\": {}}\n",
              "event: message\r\ndata:\r\ndata: [DONE]\r\ndata:  {\"id\": 1}  \r\ndata: {\"id\": 2}",
              "data: {broken", "　data: {\"x\": 1}"]
    got = {r.payload_id: (r.payload, r.valid) for r in tools.decode_rpc_payloads(_payloads(spark, bodies)).collect()}
    assert got[0] == (None, None) and got[1] == (None, None) and got[2] == (None, None)
    assert got[3] == (None, None)
    assert got[4] == ('{"result": {}}', True)
    assert got[5] == ('{"id": 1}', True)
    assert got[6] == ("{broken", False)
    assert got[7] == ('{"x": 1}', True)


def test_extract_tool_text(spark):
    bodies = ['{"result": {"content": [{"type": "text", "text": "a"}, {"type": "image"}, '
              '{"type": "text", "text": "\\u0e01b"}, {"type": "text"}]}}',
              '{"error": {"code": -32601, "message": "not found"}}', "", "data: {bad"]
    decoded = tools.decode_rpc_payloads(_payloads(spark, bodies))
    got = {r.payload_id: (r.text, r.text_parts, r.error) for r in tools.extract_tool_text(decoded).collect()}
    assert got[0] == ("a\nกb\n", 3, False)
    assert got[1] == (bodies[1], 0, False)
    assert got[2] == ("null", 0, False)
    assert got[3] == (None, None, True)


def _catalog(spark, rows):
    return spark.createDataFrame(rows, "server_seq int, server string, pos long, name string, description string, "
                                       "input_schema string")


def test_merge_tool_catalogs_last_server_owns_and_locals_win(spark):
    cat = _catalog(spark, [(1, "s1", 1, "x", None, None), (1, "s1", 2, "y", None, None),
                           (2, "s2", 1, "x", None, None), (2, "s2", 2, "todo_write", None, None),
                           (2, "s2", 3, "x", None, None)])
    merged = {r.name: r for r in tools.merge_tool_catalogs(cat).collect()}
    assert merged["x"].owner == "s2" and merged["x"].listings == 3
    assert merged["todo_write"].owner == "local" and merged["todo_write"].first_pos == 1
    assert merged["todo_update"].listings == 0 and merged["todo_update"].first_pos == 2
    assert merged["x"].first_pos == 3 and merged["y"].first_pos == 4
    per_server = {r.server: (r.listed, r.distinct_names, r.owned) for r in tools.tools_per_server(cat).collect()}
    assert per_server == {"s1": (2, 2, 1), "s2": (3, 2, 1)}
    conflicts = tools.tool_name_conflicts(cat).collect()
    assert [(r.name, r.servers, r.owner) for r in conflicts] == [("x", ["s1", "s2"], "s2")]
    missing = {r.server: (r.missing, r.ok) for r in tools.missing_required_tools(cat).collect()}
    assert missing["s1"] == (["execute_query_tool", "get_database_context"], False)


def test_call_arguments(spark):
    long_args = '{"expression": "' + "1+" * 40 + '1"}'
    df = messages(spark, [("t", 1, "assistant", "", None, [
        call("a", "calculate", '{"expression": "15*4"}'), call("b", "calculate", '{"expression": "2**8"}'),
        call("c", "calculate", '{"expression": "abs(1)"}'), call("d", "calculate", '{"expression": "1e3"}'),
        call("e", "calculate", '{"expression": "5%2"}'), call("f", "calculate", ""),
        call("g", "calculate", None), call("h", "calculate", '{"expression": 5}'),
        call("i", "calculate", long_args), call("j", "calculate", '{"expression": "1"} trailing'),
        call("k", "calculate", '{"expression": "๑"}')])])
    from agentlake.operators.messages import explode_tool_calls
    calls = explode_tool_calls(df)
    screened = {r.call_pos: (r.expression, r.allowed) for r in tools.screen_call_arguments(calls).collect()}
    assert screened[1] == ("15*4", True) and screened[2] == ("2**8", True)
    assert [screened[i][1] for i in (3, 4, 5)] == [False, False, False]
    assert screened[6] == (None, None) and screened[7] == (None, None) and screened[8] == (None, None)
    assert screened[10] == (None, None) and screened[11] == ("๑", False)
    parsed = {r.call_pos: r for r in tools.parse_call_arguments(calls).collect()}
    assert parsed[6].args_text == "{}" and parsed[7].args_text == "{}" and parsed[6].valid
    assert parsed[9].preview == long_args[:80] + "..." and len(long_args) > 80
    assert parsed[10].valid is False


def test_route_tool_calls_not_found_note(spark):
    cat = _catalog(spark, [(1, "s1", 1, "known", None, None)])
    df = messages(spark, [("t", 1, "assistant", "", None, [call("a", "known"), call("b", "Known")])])
    from agentlake.operators.messages import explode_tool_calls
    routed = {r.call_pos: r for r in tools.route_tool_calls(explode_tool_calls(df),
                                                            tools.merge_tool_catalogs(cat)).collect()}
    assert routed[1].owner == "s1" and routed[1].found and routed[1].note is None
    assert routed[2].note == "[registry] no tool named 'Known'" and not routed[2].found


def test_plan_replay_rules(spark):
    ev = plan_events(spark, [
        ("r", 1, "write", ["t1", "t2", "t3"], None, None),
        ("r", 2, "update", None, 0, "doing"), ("r", 3, "update", None, 1, "done"),
        ("r", 4, "update", None, 3, "blocked"), ("r", 5, "update", None, 4, "done"),
        ("r", 6, "update", None, -1, "done"), ("r", 7, "update", None, None, "done"),
        ("q", 1, "update", None, 1, "done"), ("q", 2, "write", ["a", None], None, None),
        ("q", 3, "update", None, 2, None),
        ("z", 1, "write", ["a"], None, None), ("z", 2, "update", None, 1, "done"), ("z", 3, "write", ["b"], None, None),
        ("e", 1, "write", [], None, None),
    ])
    items = {(r.run_id, r.idx): (r.task, r.status) for r in plan_log.replay_plan_updates(ev).collect()}
    assert items[("r", 1)] == ("t1", "done") and items[("r", 2)] == ("t2", "todo")
    assert items[("r", 3)] == ("t3", "blocked")
    assert items[("q", 1)] == ("a", "todo") and items[("q", 2)] == (None, None)
    assert items[("z", 1)] == ("b", "todo")
    assert not any(k[0] == "e" for k in items)
    rendered = {r.run_id: r.checklist for r in plan_log.render_plans(plan_log.replay_plan_updates(ev)).collect()}
    assert rendered["r"] == "[x] 1. t1\n[ ] 2. t2\n[ ] 3. t3"
    assert rendered["q"] == "[ ] 1. a\n[ ] 2. None"


def test_screen_and_execute_ad_hoc_sql(spark):
    from agentlake.operators import model_sql
    rows = spark.createDataFrame([(s,) for s in [
        "SELECT 1", "with x as (select 1 a) select * from x;", "SELECT 1; DROP TABLE t", "DELETE FROM t",
        "SELECT * INTO t2 FROM t", "SELECT 'drop table t' AS s", "  ", None, "-- note\nSELECT 2"]], "sql string")
    safe, reason = model_sql.screen_sql(F.col("sql"))
    got = [(r.safe, r.reason) for r in rows.select(safe.alias("safe"), reason.alias("reason")).collect()]
    assert [g[0] for g in got] == [True, True, False, False, False, True, False, False, True]
    assert got[2][1] == "more than one statement" and got[4][1] == "forbidden keyword into"
    spark.range(5).createOrReplaceTempView("numbers")
    assert model_sql.execute_query(spark, "SELECT id FROM numbers WHERE id > :lo", {"lo": 2}).count() == 2
    try:
        model_sql.execute_query(spark, "DROP VIEW numbers")
        raise AssertionError("a command was accepted")
    except ValueError:
        pass
    sql = spark.createDataFrame([("SELECT TOP 5 name FROM [employees] WHERE status = N'x' AND d < GETDATE()",)],
                                "sql string")
    assert sql.select(model_sql.to_spark_sql(F.col("sql"))).first()[0] == \
        "SELECT name FROM `employees` WHERE status = 'x' AND d < current_timestamp() LIMIT 5"
