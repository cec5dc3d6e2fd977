"""Small builders for hand-made test rows (every row built with them is made up for a test)."""

from __future__ import annotations

import datetime as dt

from agentlake.sources.schemas import MESSAGES, PLAN_EVENTS

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def call(cid, name, args="{}"):
    return {"id": cid, "type": "function", "function": {"name": name, "arguments": args}}


def messages(spark, rows):
    """rows: (thread, seq, role, content, tool_call_id=None, tool_calls=None, message_id=None, ts_seconds=None)."""
    out = []
    for r in rows:
        r = list(r) + [None] * (8 - len(r))
        thread, seq, role, content, tcid, calls, mid, secs = r
        ts = T0 + dt.timedelta(seconds=seq if secs is None else secs)
        out.append((thread, seq, mid if mid is not None else f"{thread}-{seq}", ts, role, content, tcid, calls))
    return spark.createDataFrame(out, MESSAGES)


def plan_events(spark, rows):
    """rows: (run_id, seq, op, items, idx, status)."""
    return spark.createDataFrame(
        [(run, "t-" + run, seq, T0, op, items, idx, status) for run, seq, op, items, idx, status in rows], PLAN_EVENTS)
