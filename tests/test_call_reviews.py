"""Cost of model calls, argument schemas and the query procedure, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from agentlake.operators.argument_schemas import call_schema_faults
from agentlake.operators.messages import explode_tool_calls, merge_messages, tool_outcomes_by_tool
from agentlake.operators.model_calls import model_spend
from agentlake.operators.query_procedure import check_query_procedure, uses_other_dialect
from agentlake.plans import conversations, tools
from agentlake.sources.schemas import COMPLETIONS, MODEL_PRICES
from tests.helpers import call, messages


def _time(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_calls_cost_what_was_in_force_at_their_start(spark):
    prices = [("a", "2026-01-10T00:00", "0.000000001", "1"), ("a", "2026-01-10T00:00", "0.000000001", "1"), ("a", "2026-01-20T00:00", "2", "0"),
              ("a", "2026-02-01T00:00", None, "1"), ("A", "2025-01-01T00:00", "9", "9")]
    calls = [("a", "2026-01-09T23:59", 1, 1), ("a", "2026-01-10T00:00", 3, 2), ("a", "2026-01-19T23:59", 1, 0), ("a", "2026-01-31T23:59", 2_000_000_000, 7),
             ("a", "2026-01-15T00:00", None, 5), ("a", "2026-02-01T00:00", 1, 1), ("b", "2026-02-01T00:00", 1, 1), ("b", "2026-02-01T00:00", None, None)]
    price = lambda text: None if text is None else Decimal(text)
    prices = spark.createDataFrame([(m, _time(t), price(p), price(c)) for m, t, p, c in prices], MODEL_PRICES)
    rows = [{"call_id": i, "purpose": "answer", "model": m, "started_at": _time(t), "prompt_tokens": p, "completion_tokens": c}
            for i, (m, t, p, c) in enumerate(calls)]
    got = model_spend(spark.createDataFrame([tuple(r.get(f.name) for f in COMPLETIONS) for r in rows], COMPLETIONS), prices)
    assert got.schema["cost"].dataType.simpleString() == "decimal(38,9)"
    assert {tuple(r) for r in got.collect()} == {
        (dt.date(2026, 1, 1), "a", "answer", 5, 3, 1, 1, Decimal("4000000002.000000004")),
        (dt.date(2026, 2, 1), "a", "answer", 1, 0, 1, 0, Decimal(0)), (dt.date(2026, 2, 1), "b", "answer", 2, 0, 1, 1, Decimal(0))}


SCHEMA = """{"type": "object", "required": ["s", "i", "s"], "properties": {
  "s": {"type": "string", "enum": ["x", "2"]}, "i": {"type": "integer"}, "n": {"type": ["number", "null"]}, "o": {"type": "object"},
  "l": {"type": "array"}, "b": {"type": "boolean", "enum": [true]}, "e": {"enum": [1, null, {"k": [1]}]}, "free": {}, "odd": true}}"""
FINE = '"s": "x", "i": 1'


CASES = [
    ("{" + FINE + "}", []),
    (None, ["i missing", "s missing"]),
    ("", ["i missing", "s missing"]),
    ("[1]", [" invalid_json"]),
    ('{"s": "x"', [" invalid_json"]),
    ('{"s": null, "i": "1"}', ["i wrong_type", "s not_allowed", "s wrong_type"]),
    ('{"s": "X", "i": 2.0}', ["s not_allowed"]),
    ('{"s": 2, "i": 2.5}', ["i wrong_type", "s not_allowed", "s wrong_type"]),
    ('{"s": "2", "i": 1e3}', []),
    ('{"s": "2", "i": true}', ["i wrong_type"]),
    ('{"i": "no", ' + FINE + "}", []),
    ("{" + FINE + ', "i": null}', ["i wrong_type"]),
    ("{" + FINE + ', "n": null, "o": {}, "l": [], "b": true, "e": null, "free": 1, "odd": 2, "new": 3}', []),
    ("{" + FINE + ', "n": 1, "o": [], "l": {}, "b": false, "e": 2}', ["b not_allowed", "e not_allowed", "l wrong_type", "o wrong_type"]),
    ("{" + FINE + ', "n": "1", "e": {"k": [1]}}', ["n wrong_type"]),
]


def test_schema_faults(spark):
    catalog = spark.createDataFrame([(1, "s", 1, "t", "", "{}"), (2, "s", 1, "t", "", "null"), (2, "s", 2, "t", "", SCHEMA)],
                                    "server_seq int, server string, pos long, name string, description string, input_schema string")
    log = messages(spark, [("a", i, "assistant", None, None, [call("1", "t", arguments)]) for i, (arguments, _) in enumerate(CASES)])
    found = [[] for _ in CASES]
    for r in call_schema_faults(explode_tool_calls(merge_messages(log)), catalog).collect():
        found[r.seq].append(f"{r.argument} {r.fault}")
    assert [(arguments, sorted(got)) for (arguments, _), got in zip(CASES, found)] == CASES


def test_schema_faults_of_local_and_unlisted_tools(spark):
    catalog = spark.createDataFrame([(1, "s", 1, "todo_update", "", "{}"), (1, "s", 2, "none", "", None), (1, "s", 3, "broken", "", "{"), (1, "s", 4, "open", "", "{}")],
                                    "server_seq int, server string, pos long, name string, description string, input_schema string")
    calls = [call("1", "todo_update", '{"index": "1", "status": "Done"}'), call("2", "todo_write", '{"items": "a"}'), call("3", "none", "["),
             call("4", "broken", "["), call("5", "open", "["), call("6", "Unlisted", "[")]
    got = call_schema_faults(explode_tool_calls(merge_messages(messages(spark, [("a", 1, "assistant", None, None, calls)]))), catalog)
    assert {tuple(r)[2:] for r in got.collect()} == {
        (1, "todo_update", "index", "wrong_type"), (1, "todo_update", "status", "not_allowed"), (2, "todo_write", "items", "wrong_type"), (5, "open", "", "invalid_json")}


def test_dialect(spark):
    queries = {"select 1 limit 5": True, "SELECT [limit], 'x limit 1', \"limit\" FROM t": False, "select limit_x, xlimit": False, "select now()": True,
               "select Now ( )": True, "select now": False, "select 'it''s' LIMIT": True, "select snow()": False, None: None}
    rows = spark.createDataFrame([(q,) for q in queries], "q string")
    assert {r[0]: r[1] for r in rows.select("q", uses_other_dialect(rows.q)).collect()} == queries


def test_query_procedure_on_a_made_up_thread(spark):
    look, ask = lambda i: call(i, "get_database_context"), lambda i, q="{}": call(i, "execute_query_tool", q)
    log = messages(spark, [
        ("a", 1, "assistant", None, None, [ask("0", '{"query": "SELECT 1"}')]),
        ("a", 2, "user", "q"), ("a", 3, "assistant", None, None, [look("1"), ask("2", '{"query": 1}')]), ("a", 4, "tool", " Error: x", "2"),
        ("a", 5, "assistant", None, None, [ask("3", '{"query": "SELECT 1 LIMIT 1"}'), ask("4")]), ("a", 6, "tool", "[registry] y", "3"), ("a", 7, "tool", "fine", "4"),
        ("a", 8, "assistant", None, None, [look("5")]), ("a", 9, "assistant", None, None, [ask("6")]), ("a", 10, "tool", "error", "6"),
        ("a", 11, "user", "q"), ("a", 12, "assistant", None, None, [look("7")]), ("a", 13, "assistant", None, None, [ask("8")])])
    got = check_query_procedure(merge_messages(log)).orderBy("seq", "call_pos").collect()
    assert [tuple(r)[1:] for r in got] == [
        (1, 1, 0, "SELECT 1", False, False, False, None), (3, 2, 1, None, False, None, True, True), (5, 1, 1, "SELECT 1 LIMIT 1", True, True, True, True),
        (5, 2, 1, None, True, None, False, None), (9, 1, 1, None, True, None, True, False), (13, 1, 2, None, True, None, False, None)]


def test_query_procedure_matches_a_replay(spark, odd):
    """All columns that depend on order, against a walk through each thread."""
    merged = conversations.merged_messages(spark, odd)
    names = lambda r: [c.function.name for c in r.tool_calls or [] if c.function and c.function.name]
    threads, expected = {}, {}
    for r in merged.select("thread_id", "seq", "role", "tool_calls").collect():
        threads.setdefault(r.thread_id, []).append(r)
    for thread, rows in threads.items():
        turn, turns = 0, {}
        for r in sorted(rows, key=lambda r: r.seq):
            turn += r.role == "user"
            turns.setdefault(turn, []).append((r.seq, names(r)))
        for turn, steps in turns.items():
            for i, (seq, used) in enumerate(steps):
                looks = [j for j, (_, n) in enumerate(steps) if "get_database_context" in n]
                again = any(j > i and any("execute_query_tool" in n for _, n in steps[j + 1:]) for j in looks)
                if "execute_query_tool" in used:
                    expected[thread, seq] = turn, any(j < i for j in looks), again
    got = conversations.check_query_procedure(spark, odd).collect()
    assert {(r.thread_id, r.seq) for r in got} == set(expected) and expected
    for r in got:
        assert (r.turn_no, r.schema_first) == expected[r.thread_id, r.seq][:2]
        assert r.rechecked == (expected[r.thread_id, r.seq][2] if r.failed else None)
    calls = {r.tool_name: r.calls for r in tool_outcomes_by_tool(merged).collect()}
    assert len(got) == calls["execute_query_tool"]


def test_schema_faults_of_logged_calls(spark, odd):
    assert {r.fault for r in tools.call_schema_faults(spark, odd).select("fault").distinct().collect()} >= {"missing"}
