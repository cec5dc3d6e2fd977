"""Whether the agent keeps the procedure for database questions.

It must read the schema before it queries, write the server's SQL dialect, and
look at the schema again after a query has failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlake.functions.text import json_string_field
from agentlake.operators.messages import annotate_steps, call_outcomes, explode_tool_calls
from agentlake.session import materialize

QUERY_TOOL = "execute_query_tool"
SCHEMA_TOOL = "get_database_context"

# Quoted text and names: '...', "..." and [...].
QUOTED = r"""'[^']*'|"[^"]*"|\[[^\]]*\]"""
# LIMIT as a whole word, or a call of NOW; the queried server knows neither.
OTHER_DIALECT = r"(?i)(?<![\p{L}\p{N}_])(LIMIT(?![\p{L}\p{N}_])|NOW\s*\()"


def uses_other_dialect(query: Column) -> Column:
    """Whether a query, outside quotes, holds words of another SQL dialect; null for null."""
    return F.regexp_replace(query, QUOTED, "''").rlike(OTHER_DIALECT)


def check_query_procedure(merged: DataFrame) -> DataFrame:
    """One row per database query that the agent sent, and how it kept the procedure.

    Looking back and ahead needs three positions per turn only: its first schema
    call, its last query, and the last schema call before that query. They are
    aggregates, so no task holds a whole thread or turn.
    """
    steps = materialize(annotate_steps(merged).where(F.size("names") > 0).select("thread_id", "turn_no", "seq", "names"))
    schema_calls = steps.where(F.array_contains("names", SCHEMA_TOOL))
    queries = steps.where(F.array_contains("names", QUERY_TOOL))
    turn = ["thread_id", "turn_no"]
    first_look = schema_calls.groupBy(*turn).agg(F.min("seq").alias("first_look"))
    last_query = queries.groupBy(*turn).agg(F.max("seq").alias("last_query"))
    last_look = schema_calls.join(last_query, turn).where("seq < last_query").groupBy(*turn).agg(F.max("seq").alias("last_look"))
    turns = queries.select(*turn, "seq").join(first_look, turn, "left").join(last_look, turn, "left")
    outcomes = call_outcomes(merged).where(F.col("tool_name") == QUERY_TOOL).select(
        "thread_id", F.col("call_seq").alias("seq"), "call_pos", (F.col("errors") > 0).alias("failed"))
    calls = explode_tool_calls(merged).where(F.col("tool_name") == QUERY_TOOL).withColumn("query", json_string_field("arguments", "query"))
    before = lambda a, b: F.coalesce(F.col(a) < F.col(b), F.lit(False))
    return calls.join(turns, ["thread_id", "seq"]).join(outcomes, ["thread_id", "seq", "call_pos"]).select(
        "thread_id", "seq", "call_pos", "turn_no", "query", before("first_look", "seq").alias("schema_first"),
        uses_other_dialect(F.col("query")).alias("wrong_dialect"), "failed",
        F.when(F.col("failed"), before("seq", "last_look")).alias("rechecked"))
