"""Declared schemas of the assistant's records and the business tables.

Files are always read with these schemas, never inferred, so a job fails at
analysis time (not half-way through) when a file drifts, and streaming
readers get the schema they require.
"""

from __future__ import annotations

from pyspark.sql import types as T

TOOL_CALL = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("function", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("arguments", T.StringType()),
    ])),
])

MESSAGES = T.StructType([
    T.StructField("thread_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("tool_call_id", T.StringType()),
    T.StructField("tool_calls", T.ArrayType(TOOL_CALL)),
])

MEMORY_NOTES = T.StructType([
    T.StructField("thread_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("noted_at", T.TimestampType()),
    T.StructField("fact", T.StringType()),
])

CHAT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("thread_id", T.StringType()),
    T.StructField("message", T.StringType()),
])

COMPLETIONS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("thread_id", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("max_tokens", T.IntegerType()),
    T.StructField("prompt_tokens", T.IntegerType()),
    T.StructField("completion_tokens", T.IntegerType()),
    T.StructField("total_tokens", T.IntegerType()),
    T.StructField("finish_reason", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("error", T.StringType()),
])

TOOL_CATALOG = T.StructType([
    T.StructField("server_seq", T.IntegerType()),
    T.StructField("server", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("input_schema", T.StringType()),
])

RPC_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("server", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("rpc_id", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

SKILL_FILES = T.StructType([
    T.StructField("dir", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

PLAN_EVENTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("thread_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("idx", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

MODEL_PRICES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("prompt_price", T.DecimalType(18, 9)),
    T.StructField("completion_price", T.DecimalType(18, 9)),
])

EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("hired_on", T.DateType()),
])

PROJECTS = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("project_value", T.DecimalType(18, 2)),
    T.StructField("started_on", T.DateType()),
    T.StructField("ended_on", T.DateType()),
])

HR_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("recorded_on", T.DateType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.DecimalType(5, 2)),
])

SERVICE_CASES = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("assigned_to", T.LongType()),
])

# The twelve tables the assistant works with, in the order they are listed.
TABLES: dict[str, T.StructType] = {
    "messages": MESSAGES,
    "memory_notes": MEMORY_NOTES,
    "chat_requests": CHAT_REQUESTS,
    "completions": COMPLETIONS,
    "tool_catalog": TOOL_CATALOG,
    "rpc_payloads": RPC_PAYLOADS,
    "skill_files": SKILL_FILES,
    "plan_events": PLAN_EVENTS,
    "employees": EMPLOYEES,
    "projects": PROJECTS,
    "hr_records": HR_RECORDS,
    "service_cases": SERVICE_CASES,
}

# Tables about the assistant that it does not query itself.
OTHER_TABLES: dict[str, T.StructType] = {"model_prices": MODEL_PRICES}

# Chat message as sent to a model: the prompt element type.
PROMPT_MESSAGE = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
])
