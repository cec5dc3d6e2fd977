"""Jobs over the message log, memory notes and chat requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agentlake.operators import activity, compaction, context, messages as msg, query_procedure
from agentlake.session import materialize, work_path
from agentlake.sources.tables import read_table


def merged_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message log with re-sent history upserted by message id; each report reads only the columns it uses."""
    return msg.merge_messages(read_table(spark, base_dir, "messages"))


def merge_messages(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the merged thread history as Parquet (partitioned by a thread bucket) and return it.

    The write replaces the target folder, so rerunning with the same input
    writes the same table.  ``out`` defaults to a fresh folder under the
    session's checkpoint directory.
    """
    from agentlake.sources.thread_store import write_store

    target = out or work_path(spark, "merged_messages")
    write_store(merged_messages(spark, base_dir), target)
    return spark.read.parquet(target).select(*msg.MESSAGE_COLUMNS)


def explode_tool_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per named tool call: position in the list counts skipped elements too."""
    return msg.explode_tool_calls(merged_messages(spark, base_dir))


def pair_tool_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match calls and ``tool`` results by ``(thread_id, call id)``; keep both kinds of leftovers."""
    return msg.pair_tool_results(merged_messages(spark, base_dir)).select(*msg.PAIR_COLUMNS)


def tool_outcomes_by_tool(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tool name: calls, calls with and without a result, and error results."""
    return msg.tool_outcomes_by_tool(merged_messages(spark, base_dir))


def thread_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per thread: merged message count, distinct non-null note count, and the last message."""
    return msg.thread_snapshot(merged_messages(spark, base_dir), read_table(spark, base_dir, "memory_notes"))


def label_steps(spark: SparkSession, base_dir: str, max_steps: int = 8) -> DataFrame:
    """Turn number, step number, THINK/OBSERVE/END_TURN label and budget flag of every row."""
    return msg.label_steps(merged_messages(spark, base_dir), max_steps)


def turn_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply, tool names of the turn, running call count and elapsed time of every turn."""
    return activity.turn_responses(merged_messages(spark, base_dir))


def unanswered_turns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turns with no final answer (no assistant row without tool calls)."""
    return activity.unanswered_turns(merged_messages(spark, base_dir))


def daily_agent_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of the user row: threads, turns, named tool calls and unanswered turns."""
    return activity.daily_agent_activity(merged_messages(spark, base_dir))


def turn_elapsed_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of turn answer time, per UTC month."""
    return activity.turn_elapsed_percentiles(merged_messages(spark, base_dir))


def approx_distinct_threads_by_tool(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tool name: exact call count and a HyperLogLog estimate of distinct threads."""
    return activity.approx_distinct_threads_by_tool(merged_messages(spark, base_dir))


def render_transcript(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ``role: content`` line per message with a role and non-empty content, numbered per thread."""
    return context.render_transcript(materialize(merged_messages(spark, base_dir).select("thread_id", "seq", "role", "content")))


def assemble_context(spark: SparkSession, base_dir: str, system: str = context.DEFAULT_SYSTEM,
                     header: str = context.NOTES_HEADER) -> DataFrame:
    """Context rows per thread: the system message at pos 0, then the history at pos 1..n."""
    return context.assemble_context(merged_messages(spark, base_dir), read_table(spark, base_dir, "memory_notes"),
                                    system, header)


def build_prompts(spark: SparkSession, base_dir: str, system: str = context.DEFAULT_SYSTEM) -> DataFrame:
    """Each request as ``[system, user]`` messages; the question is kept exactly as stored."""
    return context.build_prompts(read_table(spark, base_dir, "chat_requests"), system)


def seed_system_prompt(spark: SparkSession, base_dir: str, system: str = context.DEFAULT_SYSTEM) -> DataFrame:
    """Give the system prompt only to the first request of each thread that has no history."""
    return context.seed_system_prompt(read_table(spark, base_dir, "chat_requests"),
                                      read_table(spark, base_dir, "messages"), system)


def replay_compaction(spark: SparkSession, base_dir: str, threshold: int = compaction.THRESHOLD,
                      keep: int = compaction.KEEP) -> DataFrame:
    """Every point where the memory rule would compact, per thread, in order."""
    return compaction.replay_compaction(merged_messages(spark, base_dir), threshold, keep)


def tool_call_latency_by_tool(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tool name: paired calls and approximate median, 95th percentile and largest time to result."""
    return activity.tool_call_latency_by_tool(merged_messages(spark, base_dir))


def request_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client retries: the same message sent again to the same thread under new request ids."""
    return activity.request_retries(read_table(spark, base_dir, "chat_requests"))


def thread_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per thread and UTC day: merged messages and named tool calls that day, and messages so far."""
    return activity.thread_growth(merged_messages(spark, base_dir))


def check_query_procedure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every database query of the agent: schema read first, right dialect, schema read again after a failure."""
    return query_procedure.check_query_procedure(merged_messages(spark, base_dir))
