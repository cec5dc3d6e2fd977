"""Ingest raw capture files into clean tables, quarantining rows that fail validation.

Both jobs read with a declared schema, split rows into valid and invalid with
built-in expressions, write the invalid ones (with a reason) to a quarantine
table, and overwrite the clean table, so a rerun on the same input writes the
same tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlake.functions.text import is_json_object, nonempty_array
from agentlake.operators.ordered import seq_bucket
from agentlake.operators.tools import decode_payload
from agentlake.sources.schemas import MESSAGES, RPC_PAYLOADS
from agentlake.sources.thread_store import BUCKET_COLUMN, thread_bucket

ROLES = ("system", "user", "assistant", "tool")


def message_problem():
    """Why a raw message row is invalid, or null when it is valid (first failing rule)."""
    return (F.when(F.col("thread_id").isNull(), "null thread_id")
            .when(F.col("seq").isNull(), "null seq")
            .when(F.col("ts").isNull(), "null ts")
            .when(F.col("role").isNull() | ~F.col("role").isin(*ROLES), "unknown role")
            .when((F.col("role") == "tool") & F.col("tool_call_id").isNull(), "tool row without tool_call_id")
            .when((F.col("role") != "assistant") & nonempty_array("tool_calls"), "tool_calls on a non-assistant row"))


def validate_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid rows, distinct invalid rows with a ``reason`` column)."""
    checked = raw.withColumn("reason", message_problem())
    clean = checked.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["thread_id", "seq"])
    bad = checked.filter(F.col("reason").isNotNull()).dropDuplicates()
    return clean, bad


def ingest_messages(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Validate raw message files and write ``out_dir/messages`` and ``out_dir/quarantine``."""
    raw = spark.read.schema(MESSAGES).parquet(source)
    clean, bad = validate_messages(raw)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    (clean.withColumn(BUCKET_COLUMN, thread_bucket("thread_id"))
     .repartition(BUCKET_COLUMN, seq_bucket("seq"))
     .write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(f"{out_dir}/messages"))
    return spark.read.parquet(f"{out_dir}/messages").select(*MESSAGES.fieldNames())


def envelope_fields(decoded: DataFrame) -> DataFrame:
    """Top-level JSON-RPC id (when an integer), whether there is an 'error' member, and its integer code."""
    v = F.try_parse_json(F.col("payload"))
    rid = F.try_variant_get(v, "$.id", "variant")
    err = F.try_variant_get(v, "$.error", "variant")
    code = F.try_variant_get(v, "$.error.code", "variant")

    def integer(x):
        return F.when(F.schema_of_variant(x) == "BIGINT", F.try_variant_get(x, "$", "bigint"))

    usable = F.coalesce(F.col("valid"), F.lit(False))
    return decoded.select(
        "payload_id", "server", "method", "payload",
        F.when(usable, integer(rid)).alias("rpc_id_echo"),
        F.when(usable, err.isNotNull()).alias("is_error"),
        F.when(usable, integer(code)).alias("error_code"))


def ingest_rpc_payloads(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Decode raw response bodies; write ``out_dir/payloads`` and ``out_dir/quarantine``.

    Bodies are decoded once (the decode scans every line of bodies up to
    tens of KB) and kept for the two writes that follow.
    """
    raw = spark.read.schema(RPC_PAYLOADS).parquet(source)
    decoded = raw.select("payload_id", "server", "method", "body", decode_payload("body").alias("payload"))
    decoded = decoded.withColumn("valid", is_json_object("payload")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (decoded.filter(F.col("payload").isNotNull() & ~F.col("valid"))
         .select("payload_id", "server", "method", "body", F.lit("payload is not a JSON object").alias("reason"))
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
        kept = decoded.filter(F.col("payload").isNull() | F.col("valid"))
        envelope_fields(kept).write.mode("overwrite").parquet(f"{out_dir}/payloads")
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{out_dir}/payloads")
