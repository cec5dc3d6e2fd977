"""The tool-calling agent with a real SQL tool, run in rounds.

Executors cannot run Spark queries, so an agent whose tool executes SQL on
the tables cannot keep its whole loop inside one Python task.  Here every
round is one model step for all open questions (``mapInArrow``); the SQL
the model wrote in that round is screened, each distinct safe text is run
once on the shared tables with a row cap, and the results are joined back
into the questions' logs before the next round.  Other tools are plain
callables run inside the step.  The round state is checkpointed, so a
failure never repeats model calls of finished rounds.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlake.operators import inference as inf
from agentlake.operators.model_sql import DEFAULT_ROW_CAP, run_distinct_queries, screen_sql, to_spark_sql
from agentlake.session import materialize

PENDING_TYPE = "array<struct<at:int,arguments:string>>"
STATE_SCHEMA = ("request_id long, log string, steps int, tool_calls array<string>, answer string, finished boolean, "
                f"error string, open boolean, pending {PENDING_TYPE}")
STATE = pa.schema([
    ("request_id", pa.int64()), ("log", pa.string()), ("steps", pa.int32()), ("tool_calls", pa.list_(pa.string())), ("answer", pa.string()),
    ("finished", pa.bool_()), ("error", pa.string()), ("open", pa.bool_()),
    ("pending", pa.list_(pa.struct([("at", pa.int32()), ("arguments", pa.string())])))])
#: Conversations that a task unpacks at a time.
SLICE = 200


def by_slices(change: Callable[[dict], dict], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row of run state after ``change``; only a few rows are Python objects at a time, however large the batches are."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield pa.RecordBatch.from_pylist([change(row) for row in batch.slice(start, SLICE).to_pylist()], schema=STATE)


def _pending(log: list[dict], start: int) -> list[dict]:
    """Tool messages from ``start`` on that still wait for a result: place in the log and the call's arguments."""
    calls = log[start].get("tool_calls", []) if start < len(log) else []
    return [{"at": at, "arguments": call.get("arguments")}
            for at, call in enumerate(calls, start + 1) if log[at]["content"] is None]


def _fill(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put each SQL result at its place in the log; call ids may repeat or be missing."""
    for pdf in pdfs:
        for start in range(0, len(pdf), SLICE):
            part, logs = pdf.iloc[start:start + SLICE], []
            for text, results in zip(part["log"], part["results"]):
                log = json.loads(text)
                for result in results if results is not None else []:
                    log[result["at"]]["content"] = result["content"]
                logs.append(json.dumps(log, ensure_ascii=False))
            yield part.drop(columns=["results"]).assign(log=logs)


def _tool_content(status, result, error, reason, truncated):
    return (F.when(reason.isNotNull(), F.concat(F.lit("error: query rejected: "), reason))
            .when(truncated, F.concat(result, F.lit(" (more rows exist; only the first are shown)")))
            .when(status == "ok", result)
            .otherwise(F.concat(F.lit("error: "), F.coalesce(error, F.lit("query failed")))))


def answer_in_rounds(questions: DataFrame, model_factory: inf.ModelFactory, tools: Mapping[str, inf.Tool],
                     tool_specs: Sequence[dict], tables: Mapping[str, str], known_tools: Sequence[str] | None = None,
                     sql_tools: Sequence[str] = ("execute_query_tool",), views: Mapping[str, str] | None = None,
                     max_steps: int = 8, force_finish: bool = False, row_cap: int = DEFAULT_ROW_CAP,
                     model: str | None = None, retries: int = 1,
                     sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Answer ``(request_id, system, question)`` rows; SQL tool calls run on ``tables`` between rounds.

    Returns request_id, answer, steps, tool_calls, finished, error and the
    message log (as in :func:`inference.answer_questions`).
    """
    specs = list(tool_specs)
    sql_set = set(sql_tools)
    known = list(known_tools) if known_tools is not None else None
    start_log = F.to_json(F.array(
        F.struct(F.lit("system").alias("role"), F.col("system").alias("content")),
        F.struct(F.lit("user").alias("role"), F.col("question").alias("content"))))
    state = materialize(inf.spread(questions).select(
        "request_id", start_log.alias("log"), F.lit(0).alias("steps"), F.array().cast("array<string>").alias("tool_calls"),
        F.lit(None).cast("string").alias("answer"), F.lit(False).alias("finished"), F.lit(None).cast("string").alias("error"),
        F.lit(True).alias("open"), F.array().cast(PENDING_TYPE).alias("pending")))

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = model_factory(model)
        registry = inf.Registry(tools, known)

        def dispatch(name: str, arguments: str | None) -> str | None:
            return None if name in sql_set else registry.dispatch(name, arguments)

        def advanced(row: dict) -> dict:
            log = json.loads(row["log"])
            before = len(log)
            run = {"log": log, "steps": row["steps"], "tool_calls": row["tool_calls"], "answer": None, "finished": False, "error": None}
            if inf.is_open(run, max_steps, force_finish):
                run = inf.advance(run, client, specs, dispatch, max_steps, retries, inf.BACKOFF, sleep)
            waiting = _pending(run["log"], before)
            # A run whose last call asked for SQL stays open for one more round, to receive the results.
            return {**run, "request_id": row["request_id"], "log": json.dumps(run["log"], ensure_ascii=False),
                    "open": bool(waiting) or inf.is_open(run, max_steps, force_finish), "pending": waiting}

        yield from by_slices(advanced, batches)

    finished = []
    while not state.isEmpty():
        stepped = materialize(state.mapInArrow(step, STATE_SCHEMA))
        finished.append(stepped.filter(~F.col("open")))
        state = stepped.filter("open")
        calls = state.select("request_id", F.explode("pending").alias("p")).select(
            "request_id", "p.at", F.get_json_object(F.col("p.arguments"), "$.query").alias("sql"))
        if calls.isEmpty():
            continue
        safe, reason = screen_sql(F.col("sql"))
        calls = materialize(calls.select("*", reason.alias("reason"), F.when(safe, to_spark_sql(F.col("sql"))).alias("spark_sql")))
        results = run_distinct_queries(calls, tables, row_cap, views)
        content = _tool_content(F.col("status"), F.col("result"), F.col("error"), F.col("reason"), F.col("truncated"))
        answered = (calls.join(results, "spark_sql", "left").groupBy("request_id")
                    .agg(F.collect_list(F.struct("at", content.alias("content"))).alias("results")))
        state = materialize(state.join(answered, "request_id", "left").mapInPandas(_fill, STATE_SCHEMA))
    for part in finished:
        state = state.unionByName(part)

    log_rows = F.from_json(F.col("log"), "array<struct<role:string,content:string,tool_call_id:string,"
                                         "tool_calls:array<struct<id:string,name:string,arguments:string>>>>")
    log = F.transform(log_rows, lambda m: F.struct(
        m["role"].alias("role"), m["content"].alias("content"), m["tool_call_id"].alias("tool_call_id"),
        F.transform(m["tool_calls"], lambda c: F.struct(
            c["id"].alias("id"), F.lit("function").alias("type"),
            F.struct(c["name"].alias("name"), c["arguments"].alias("arguments")).alias("function")))
        .alias("tool_calls")))
    return state.select(
        "request_id", "answer", "steps", "tool_calls", "finished", "error", log.alias("log"))
