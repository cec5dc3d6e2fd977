"""Answering new requests on top of stored conversations."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlake.operators import inference as inf
from agentlake.operators.context import default_thread, distinct_requests
from agentlake.session import materialize

ANSWER_COLUMNS = ["request_id", "thread_id", "request_no", "stored", "first_seq", "added", "reply", "steps", "error", "log"]
ANSWER_SCHEMA = ("request_id long, thread_id string, request_no long, stored long, first_seq long, added long, reply string, steps int, "
                 f"error string, log {inf.LOG_TYPE}")
ROW_COLUMNS = ["thread_id", "asked", "number", "role", "content", "tool_call_id", "tool_calls"]


def _as_sent(role: str, content: str | None, tool_call_id: str | None, tool_calls) -> dict:
    """A stored message as the model protocol has it."""
    message = {"role": role, "content": content}
    if tool_call_id is not None:
        message["tool_call_id"] = tool_call_id
    if tool_calls is not None and len(tool_calls):
        message["tool_calls"] = [{"id": c["id"], "name": c["function"] and c["function"]["name"], "arguments": c["function"] and c["function"]["arguments"]}
                                 for c in tool_calls]
    return message


def continue_threads(stored: DataFrame, requests: DataFrame, model_factory: inf.ModelFactory, tools: Mapping[str, inf.Tool],
                     tool_specs: Sequence[dict], known_tools: Sequence[str] | None = None, system: str = "", max_steps: int = 8,
                     model: str | None = None, retries: int = 1, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One row per distinct request, with the messages it adds to its thread (``log``) and where they begin (``first_seq``).

    A thread's requests are answered one by one, by arrival time and then id. Each
    sees the stored history and all that earlier ones added, those of failed
    requests included. Each task reads its threads in order, first a thread's history,
    then its requests, and holds the messages of one thread at a time. Threads without
    requests are not read. Only a thread without any history gets the system prompt.
    """
    specs, known = list(tool_specs), None if known_tools is None else list(known_tools)
    asked = distinct_requests(requests).select(
        default_thread().alias("thread_id"), F.lit(True).alias("asked"), "received_at", F.col("request_id").alias("number"), F.lit("user").alias("role"),
        F.col("message").alias("content"))
    history = stored.join(asked.select("thread_id").distinct(), "thread_id", "left_semi").select(
        "thread_id", F.lit(False).alias("asked"), F.col("seq").alias("number"), "role", "content", "tool_call_id", "tool_calls")
    rows = history.unionByName(asked, allowMissingColumns=True)
    ordered = (rows.repartition(inf.tasks(rows.sparkSession), "thread_id")
               .sortWithinPartitions("thread_id", "asked", F.asc_nulls_last("received_at"), "number").select(*ROW_COLUMNS))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, registry = model_factory(model), inf.Registry(tools, known)
        thread, messages, stored_count, last, request_no = None, [], 0, 0, 0
        for pdf in batches:
            answers = []
            for thread_id, is_request, number, role, content, *call in zip(*(pdf[c].tolist() for c in ROW_COLUMNS)):
                if thread_id != thread:
                    thread, messages, stored_count, last, request_no = thread_id, [], 0, 0, 0
                if not is_request:
                    messages.append(_as_sent(role, content, *call))
                    stored_count, last = stored_count + 1, number
                    continue
                before, request_no = len(messages), request_no + 1
                first, question = inf.opening(system, content)
                messages += [question] if messages else [first, question]
                run = inf.run_agent(client, messages, specs, registry.dispatch, max_steps, False, retries, inf.BACKOFF, sleep)
                added = messages[before:]
                answers.append((number, thread, request_no, stored_count, last + 1, len(added), run["answer"], run["steps"], run["error"], inf.log_rows(added)))
                last += len(added)
            if answers:
                yield pd.DataFrame(answers, columns=ANSWER_COLUMNS)

    return materialize(ordered.mapInPandas(answer, ANSWER_SCHEMA))


def added_messages(answers: DataFrame) -> DataFrame:
    """The messages that the requests added, as rows of the message table."""
    rows = answers.select("request_id", "thread_id", "first_seq", F.posexplode("log").alias("at", "m"))
    return rows.select(
        "thread_id", (F.col("first_seq") + F.col("at")).alias("seq"),
        F.concat_ws("-", F.lit("request"), "request_id", F.col("at") + 1).alias("message_id"), F.current_timestamp().alias("ts"),
        "m.role", "m.content", "m.tool_call_id", "m.tool_calls")
