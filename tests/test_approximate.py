"""Approximate reports stay within their stated error at sf0.01."""

import math
from collections import defaultdict

from agentlake.jobs import JOBS
from agentlake.operators import activity
from agentlake.operators import messages as msg
from agentlake.sources.tables import read_table


def exact_quantile(values, q):
    """Smallest v with at least a fraction q of the values <= v."""
    vals = sorted(values)
    return vals[max(0, min(len(vals) - 1, math.ceil(q * len(vals)) - 1))]


def within(value, values, q):
    lo = exact_quantile(values, max(q - 0.01, 0.0))
    hi = exact_quantile(values, min(q + 0.01, 1.0))
    return value in set(values) and lo <= value <= hi


def test_distinct_threads_estimate(spark, sf001):
    calls = msg.explode_tool_calls(msg.merge_messages(read_table(spark, sf001, "messages"))).collect()
    exact = defaultdict(set)
    for c in calls:
        exact[c.tool_name].add(c.thread_id)
    got = {r.tool_name: r for r in JOBS["approx_distinct_threads_by_tool"](spark, sf001).collect()}
    assert set(got) == set(exact)
    for name, threads in exact.items():
        assert abs(got[name].threads - len(threads)) <= max(1, 0.05 * len(threads))


def test_latency_percentiles(spark, sf001):
    rows = read_table(spark, sf001, "completions").collect()
    values = defaultdict(list)
    for r in rows:
        if r.error is None and r.seconds is not None:
            values[r.model].append(r.seconds)
    got = JOBS["latency_percentiles_by_model"](spark, sf001).collect()
    assert {r.model for r in got} == set(values)
    for r in got:
        assert r.calls == len(values[r.model])
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert within(v, values[r.model], q), (r.model, q, v)


def test_turn_elapsed_percentiles(spark, sf001):
    merged = msg.merge_messages(read_table(spark, sf001, "messages"))
    per_month = defaultdict(list)
    for r in activity.turn_responses(merged).join(
            msg.turns(merged).select("thread_id", "turn_no", "user_ts"), ["thread_id", "turn_no"]).collect():
        per_month[r.user_ts.date().replace(day=1)].append(r.elapsed_ms)
    got = JOBS["turn_elapsed_percentiles"](spark, sf001).collect()
    assert {r.month_start for r in got} == set(per_month)
    for r in got:
        assert r.turns == len(per_month[r.month_start])
        assert within(r.p50_ms, per_month[r.month_start], 0.5)
        assert within(r.p95_ms, per_month[r.month_start], 0.95)


def test_tool_call_latency(spark, sf001):
    merged = msg.merge_messages(read_table(spark, sf001, "messages")).collect()
    ts = {(r.thread_id, r.seq): r.ts for r in merged}
    results = defaultdict(list)
    for r in merged:
        if r.role == "tool" and r.tool_call_id is not None:
            results[(r.thread_id, r.tool_call_id)].append(r.ts)
    values = defaultdict(list)
    for r in merged:
        for c in r.tool_calls or []:
            name = c.function.name
            if c.id is None or not name:
                continue
            for rts in results.get((r.thread_id, c.id), []):
                micros = (rts - ts[(r.thread_id, r.seq)]).total_seconds() * 1_000_000
                values[name].append(int(round(micros)) // 1000 if micros >= 0 else -((-int(round(micros))) // 1000))
    got = {r.tool_name: r for r in JOBS["tool_call_latency_by_tool"](spark, sf001).collect()}
    assert set(got) == set(values)
    for name, vals in values.items():
        assert got[name].paired == len(vals) and got[name].max_ms == max(vals)
        assert within(got[name].p50_ms, vals, 0.5) and within(got[name].p95_ms, vals, 0.95)
