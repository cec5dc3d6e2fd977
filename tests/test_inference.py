"""Model-driven operators with small made-up models (made up for these tests; no provider is called)."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from agentlake.streaming import chat
from tests.helpers import messages


def _prompts(spark, questions):
    return spark.createDataFrame(
        [(i, [{"role": "user", "content": q}]) for i, q in enumerate(questions)],
        "request_id long, messages array<struct<role:string,content:string>>")


class Flaky:
    """Made up for the test: fails a number of times per question before answering."""

    def __init__(self, failures):
        self.failures = failures
        self.seen = {}

    def __call__(self, messages, tools=None, **options):
        q = messages[-1]["content"]
        self.seen[q] = self.seen.get(q, 0) + 1
        if self.seen[q] <= self.failures.get(q, 0):
            raise RuntimeError("temporarily unavailable")
        return {"content": f"A:{q}:{'tools' if tools else 'none'}", "tool_calls": [],
                "prompt_tokens": 3, "completion_tokens": 2, "total_tokens": 5}


class AlwaysCalls:
    """Made up for the test: calls a tool whenever tools are offered."""

    def __init__(self):
        self.calls = 0

    def __call__(self, messages, tools=None, **options):
        self.calls += 1
        if tools:
            return {"content": "", "tool_calls": [{"id": f"c{self.calls}", "name": "lookup", "arguments": "{}"}]}
        return {"content": "forced answer", "tool_calls": []}


def _questions(spark, n=1):
    return spark.createDataFrame([(i, "sys", f"q{i}") for i in range(n)], "request_id long, system string, question string")


class Summariser:
    """Made up for the test: reports how many transcript lines it was given."""

    def __call__(self, messages, tools=None, max_tokens=None, **options):
        assert max_tokens == 300
        return {"content": f"{len(messages[-1]['content'].splitlines())} lines"}


class Echo:
    """Made up for the test: answers with the number of user messages it can see."""

    def __call__(self, messages, tools=None, **options):
        users = sum(1 for m in messages if m["role"] == "user")
        system = messages[0]["role"] == "system"
        return {"content": f"users={users} system={system}", "tool_calls": []}


class Counting:
    """Made up for the test: a summariser that echoes the transcript's size and first line."""

    def __call__(self, messages, tools=None, max_tokens=None, **options):
        text = messages[-1]["content"]
        return {"content": f"{len(text.splitlines())}|{text.splitlines()[0] if text else ''}"}


class SqlAsker:
    """Made up for the test: sends the question as SQL to the query tool, then answers with the result."""

    def __call__(self, messages, tools=None, **options):
        last = messages[-1]
        if last["role"] == "tool":
            return {"content": f"result: {last['content']}", "tool_calls": []}
        return {"content": "", "tool_calls": [{"id": "q1", "name": "execute_query_tool",
                                               "arguments": json.dumps({"query": last["content"]})}]}


class NoteReader:
    """Made up for the test: reports the remembered notes it finds in the system prompt."""

    def __call__(self, messages, tools=None, **options):
        system = messages[0]["content"] if messages[0]["role"] == "system" else ""
        notes = [line[2:] for line in system.split("\n") if line.startswith("- ")]
        return {"content": "notes=" + ",".join(notes), "tool_calls": []}


class _State:
    """A state store entry for calling a chat handler directly."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def _chat_events(*rows):
    """rows: (request_id, message, arrival_file, arrival_row); made up for these tests."""
    import pandas as pd
    return iter([pd.DataFrame([("request", i, m, None, f, r, None) for i, m, f, r in rows], columns=chat.INPUT_COLUMNS)])


def test_chat_answers_repeated_requests_once_at_their_first_arrival():
    asked = []

    def model(messages, tools=None, **_):
        asked.append([m["content"] for m in messages])
        return {"content": "re " + messages[-1]["content"]}

    handler = chat.make_chat_handler(lambda _n: model, {}, [], [], "SYS")
    state = _State()
    first = list(handler(("t",), _chat_events((1, "one", "0123", 5), (2, "two", "0121", 0), (1, "one", "0120", 0)), state))[0]
    again = list(handler(("t",), _chat_events((2, "two", "0200", 0), (3, "three", "0200", 1)), state))[0]
    assert first["request_id"].tolist() == [1, 2] and again["request_id"].tolist() == [3]
    assert asked[-1] == ["SYS", "one", "re one", "two", "re two", "three"]


def test_failed_chat_request_counts_its_calls_and_leaves_the_thread_unchanged():
    def model(messages, tools=None, **_):
        if messages[-1]["role"] == "tool":
            raise RuntimeError("down")
        if messages[-1]["content"] == "use a tool":
            return {"content": None, "tool_calls": [{"id": "c", "name": "echo", "arguments": "{}"}]}
        return {"content": str(len(messages))}

    handler = chat.make_chat_handler(lambda _n: model, {"echo": lambda _a: "x"}, [], None, "SYS")
    out = list(handler(("t",), _chat_events((1, "use a tool", "1", 0), (2, "hi", "1", 1)), _State()))[0]
    assert out["steps"].tolist() == [1, 1] and out["reply"].tolist() == [None, "2"]
    assert "down" in out["error"][0] and out["error"][1] is None


def test_results_of_calls_with_equal_ids_keep_their_places():
    from agentlake.operators.agent_rounds import _fill, _pending
    import json
    import pandas as pd
    calls = [{"id": None, "name": "sql", "arguments": "a"}, {"id": None, "name": "sql", "arguments": "b"}]
    log = [{"role": "user", "content": "q"}, {"role": "assistant", "content": "", "tool_calls": calls},
           {"role": "tool", "tool_call_id": None, "content": None}, {"role": "tool", "tool_call_id": None, "content": None}]
    waiting = _pending(log, 1)
    assert waiting == [{"at": 2, "arguments": "a"}, {"at": 3, "arguments": "b"}]
    results = [{"at": w["at"], "content": "result " + w["arguments"]} for w in reversed(waiting)]
    filled = next(_fill(iter([pd.DataFrame({"log": [json.dumps(log)], "results": [results]})])))
    assert [m["content"] for m in json.loads(filled["log"][0])[2:]] == ["result a", "result b"]
