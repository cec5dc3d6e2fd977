"""A stateful chat service as a Structured Streaming query.

Chat requests arrive as files; each thread's conversation memory lives in
Spark's checkpointed state store (``applyInPandasWithState``), so a stopped
query resumes with the same memory and answers every request exactly once.
Within a thread, requests are answered in arrival order (file, then row);
across threads the work is spread over tasks.

Two memory policies are available:

* ``chat`` -- the history starts with the system prompt on a thread's first
  request and keeps every message (the service behaviour);
* ``memory`` -- the system prompt (with remembered notes) is rebuilt for every
  call and the history is compacted after final answers once it reaches a
  threshold, which also bounds the state of very long threads.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from agentlake.operators import inference as inf
from agentlake.operators.agents import SUMMARY_INSTRUCTION, SUMMARY_MAX_TOKENS, SUMMARY_PREFIX
from agentlake.operators.context import NOTES_HEADER, default_thread

CHAT_OUTPUT = ("request_id long, thread_id string, reply string, tool_calls array<string>, calls_so_far long, "
               "steps int, elapsed_ms long, error string")
OUTPUT_COLUMNS = ["request_id", "thread_id", "reply", "tool_calls", "calls_so_far", "steps", "elapsed_ms", "error"]
CHAT_STATE = "thread string"
INPUT_COLUMNS = ["kind", "request_id", "message", "fact", "arrival_file", "arrival_row", "event_time"]


@dataclass
class Thread:
    """All that a thread keeps between requests; the state store holds it as JSON."""

    prompt: str | None = None
    history: list[dict] = field(default_factory=list)
    notes: list[str] = field(default_factory=list)
    calls: int = 0
    answered: list[int] = field(default_factory=list)

    @classmethod
    def load(cls, state: GroupState) -> Thread:
        return cls(**json.loads(state.get[0])) if state.exists else cls()

    def save(self, state: GroupState) -> None:
        state.update((json.dumps(vars(self), ensure_ascii=False),))


def _by_arrival(event: tuple) -> tuple:
    return event[4], event[5]


def _by_time(event: tuple) -> tuple:
    """Own timestamp first (missing ones, None or NaN, last), then arrival."""
    at = event[6]
    known = at is not None and at == at
    return not known, at if known else 0, *_by_arrival(event)


def make_chat_handler(model_factory: inf.ModelFactory, tools: Mapping[str, inf.Tool], tool_specs: Sequence[dict],
                      known_tools: Sequence[str] | None, system: str, max_steps: int = 8, policy: str = "chat",
                      compact_threshold: int | None = None, keep: int = 4, header: str = NOTES_HEADER,
                      retries: int = 1, sleep: Callable[[float], None] = time.sleep,
                      clock: Callable[[], float] = time.perf_counter):
    """The per-thread function for ``applyInPandasWithState``.

    Policy ``chat`` takes requests as they arrived and keeps the system prompt of
    the thread's first answer; ``memory`` orders notes and requests by their own
    times and puts the notes so far into every prompt. A request id is answered
    once, at its first place in that order. A failed request leaves the thread as
    it was.
    """
    specs = list(tool_specs)
    task: dict[str, object] = {}

    def condense(history: list[dict]) -> list[dict]:
        """A summary and the last ``keep`` messages; the whole history if no summary can be had."""
        cut = len(history) - keep
        lines = [f"{m['role']}: {m['content']}" for m in history[:cut] if m.get("content")]
        request = inf.opening(SUMMARY_INSTRUCTION, "\n".join(lines))
        try:
            summary, _ = inf.call_with_retry(task["model"], request, None, retries, inf.BACKOFF, sleep, max_tokens=SUMMARY_MAX_TOKENS)
        except inf.ModelError:
            return history
        return [{"role": "assistant", "content": SUMMARY_PREFIX + (summary.get("content") or "")}, *history[cut:]]

    def answer(thread: Thread, message: str | None) -> tuple:
        """(reply, tool calls, calls so far, steps, error) of one request; updates the thread."""
        if policy == "memory" or thread.prompt is None:
            prompt = "\n- ".join([f"{system}\n\n{header}", *thread.notes]) if thread.notes else system
        else:
            prompt = thread.prompt
        first, question = inf.opening(prompt, message)
        run = inf.run_agent(task["model"], [first, *thread.history, question], specs, task["registry"].dispatch, max_steps,
                            False, retries, inf.BACKOFF, sleep)
        if run["error"]:
            return None, None, thread.calls, run["steps"], run["error"]
        thread.prompt, thread.history = prompt, run["log"][1:]
        thread.calls += len(run["tool_calls"])
        if compact_threshold is not None and run["finished"] and len(thread.history) >= compact_threshold:
            thread.history = condense(thread.history)
        return run["log"][-1].get("content"), run["tool_calls"], thread.calls, run["steps"], None

    def handle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if not task:
            task.update(model=model_factory(None), registry=inf.Registry(tools, known_tools))
        thread = Thread.load(state)
        answered = set(thread.answered)
        # Plain Python rows: per-group pandas sorting and iteration cost more than the work itself.
        events = [event for pdf in batches for event in zip(*(pdf[c].tolist() for c in INPUT_COLUMNS))]
        out = []
        for kind, request_id, message, fact, *_ in sorted(events, key=_by_arrival if policy == "chat" else _by_time):
            if kind == "note":
                thread.notes += [fact] if isinstance(fact, str) else []
            elif request_id not in answered:
                answered.add(int(request_id))
                thread.answered.append(int(request_id))
                began = clock()
                *result, error = answer(thread, message if isinstance(message, str) else None)
                out.append((int(request_id), key[0], *result, int((clock() - began) * 1000), error))
        thread.save(state)
        if out:
            yield pd.DataFrame(out, columns=OUTPUT_COLUMNS)

    return handle


def arrival_columns(stream: DataFrame) -> DataFrame:
    """Arrival order of file-stream rows: file (modification time in microseconds, then path) and row position."""
    return stream.select(
        "*",
        F.concat_ws("|", F.lpad(F.unix_micros("_metadata.file_modification_time").cast("string"), 20, "0"),
                    F.col("_metadata.file_path")).alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"))


def chat_rows(requests: DataFrame, notes: DataFrame | None = None) -> DataFrame:
    """Requests (thread defaulted) and optional notes as one keyed stream.

    A request that is delivered again has the same thread, whose handler answers it once.
    """
    reqs = requests.select(
        F.lit("request").alias("kind"), "request_id", default_thread().alias("thread_id"), "message",
        F.lit(None).cast("string").alias("fact"), "arrival_file", "arrival_row",
        F.unix_micros("received_at").alias("event_time"))
    if notes is None:
        return reqs
    nts = notes.select(F.lit("note").alias("kind"), F.lit(None).cast("long").alias("request_id"), "thread_id",
                       F.lit(None).cast("string").alias("message"), "fact", "arrival_file", "arrival_row",
                       F.unix_micros("noted_at").alias("event_time"))
    return reqs.unionByName(nts)


def chat_responses(rows: DataFrame, handler) -> DataFrame:
    """One response row per request, computed by ``handler`` over each thread's state."""
    return rows.groupBy("thread_id").applyInPandasWithState(
        handler, CHAT_OUTPUT, CHAT_STATE, "append", GroupStateTimeout.NoTimeout)
