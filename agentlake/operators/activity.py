"""Turn-level reports over merged agent logs: responses, unanswered turns, activity.

A turn is a ``user`` row plus the rows after it up to the next ``user`` row.
All reports start from :func:`agentlake.operators.messages.turns`, which
builds one row per turn with partial aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlake.functions.text import elapsed_ms, utc_date
from agentlake.operators.messages import call_names, explode_tool_calls, turns


def turn_responses(merged: DataFrame) -> DataFrame:
    """Reply, tool names of the turn, running call count and elapsed time of every turn."""
    return turns(merged).select(
        "thread_id", "turn_no", "user_seq", "reply", "turn_tool_calls", "calls_so_far",
        elapsed_ms("user_ts", "last_ts").alias("elapsed_ms"))


def unanswered_turns(merged: DataFrame) -> DataFrame:
    """Turns with no final answer (no assistant row without tool calls)."""
    return turns(merged).filter(~F.col("answered")).select(
        "thread_id", "turn_no", "user_seq", "steps", "last_role")


def daily_agent_activity(merged: DataFrame) -> DataFrame:
    """Per UTC day of the user row: threads, turns, named tool calls and unanswered turns."""
    t = turns(merged).withColumn("day", utc_date("user_ts"))
    return t.groupBy("day").agg(
        F.count_distinct("thread_id").alias("threads"),
        F.count(F.lit(1)).alias("turns"),
        F.sum(F.size("turn_tool_calls")).cast("long").alias("tool_calls"),
        F.count(F.when(~F.col("answered"), 1)).alias("unanswered"))


def turn_elapsed_percentiles(merged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of turn answer time, per UTC month."""
    t = turns(merged).select(F.trunc(utc_date("user_ts"), "month").alias("month_start"),
                             elapsed_ms("user_ts", "last_ts").alias("elapsed_ms"))
    return t.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("turns"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("_p"),
    ).select("month_start", "turns", F.col("_p")[0].cast("long").alias("p50_ms"),
             F.col("_p")[1].cast("long").alias("p95_ms"))


def approx_distinct_threads_by_tool(merged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per tool name: exact call count and a HyperLogLog estimate of distinct threads."""
    return explode_tool_calls(merged).groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.approx_count_distinct("thread_id", rsd).alias("threads"))


def tool_call_latency_by_tool(merged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per tool name: paired calls and approximate median, 95th percentile and largest time to result.

    A call's time is from its assistant row's ``ts`` to the ``ts`` of each
    ``tool`` row answering it (same thread and call id), in milliseconds.
    """
    calls = merged.select("thread_id", F.col("ts").alias("call_ts"), F.explode("tool_calls").alias("c")).select(
        "thread_id", "call_ts", F.col("c.id").alias("call_id"), F.col("c.function.name").alias("tool_name"))
    calls = calls.filter(F.col("call_id").isNotNull() & F.col("tool_name").isNotNull() & (F.col("tool_name") != ""))
    results = merged.filter((F.col("role") == "tool") & F.col("tool_call_id").isNotNull()).select(
        "thread_id", F.col("tool_call_id").alias("call_id"), F.col("ts").alias("result_ts"))
    paired = calls.join(results, ["thread_id", "call_id"], "inner").select(
        "tool_name", elapsed_ms("call_ts", "result_ts").alias("ms"))
    return paired.groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("paired"),
        F.percentile_approx("ms", [0.5, 0.95], accuracy).alias("_p"),
        F.max("ms").alias("max_ms"),
    ).select("tool_name", "paired", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"), "max_ms")


def request_retries(requests: DataFrame) -> DataFrame:
    """Client retries: the same message sent again to the same thread under new request ids.

    Redelivered copies (same request id) count once.  One row per
    (thread, message) sent under two or more request ids: the first request
    by arrival time (then id), how many requests there were, and the time
    from the first to the last.
    """
    distinct = requests.dropDuplicates(["request_id"]).select(
        F.when(F.col("thread_id").isNull() | (F.col("thread_id") == ""), F.lit("default"))
        .otherwise(F.col("thread_id")).alias("thread_id"), "message", "request_id", "received_at")
    groups = distinct.filter(F.col("message").isNotNull()).groupBy("thread_id", "message").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min(F.struct("received_at", "request_id")).alias("_first"),
        F.max("received_at").alias("_last"))
    return groups.filter(F.col("requests") >= 2).select(
        "thread_id", "message", F.col("_first.request_id").alias("first_request_id"), "requests",
        elapsed_ms("_first.received_at", "_last").alias("span_ms"))


def thread_growth(merged: DataFrame) -> DataFrame:
    """Per thread and UTC day: merged messages and named tool calls that day, and messages so far.

    Sizes conversation state: a thread whose running total passes the
    compaction threshold many times a day needs compaction in the chat
    service.  The daily table has one row per thread and active day, so the
    running total is a window over days, never over messages.
    """
    daily = merged.groupBy("thread_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.size(call_names("tool_calls")), F.lit(0))).cast("long").alias("tool_calls"))
    so_far = Window.partitionBy("thread_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("thread_id", "day", "messages", "tool_calls",
                        F.sum("messages").over(so_far).cast("long").alias("messages_so_far"))
