"""Jobs over tool catalogs, captured tool-server responses and logged tool calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlake.operators import argument_schemas, model_sql, tools as ops
from agentlake.operators.messages import call_outcomes, explode_tool_calls, merge_messages
from agentlake.sources.tables import read_table, table_path


def _calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return explode_tool_calls(merge_messages(read_table(spark, base_dir, "messages")))


def decode_rpc_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """payload_id, method, the selected payload text and whether it is a JSON object."""
    return ops.decode_rpc_payloads(read_table(spark, base_dir, "rpc_payloads")).select(
        "payload_id", "method", "payload", "valid")


def extract_tool_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text handed back to the model: text parts joined by newline, else the whole payload."""
    payloads = read_table(spark, base_dir, "rpc_payloads").filter(F.col("method") == "tools/call")
    return ops.extract_tool_text(ops.decode_rpc_payloads(payloads))


def convert_tool_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """One function spec per listed tool, with '' and an empty object schema as defaults."""
    payloads = read_table(spark, base_dir, "rpc_payloads").filter(F.col("method") == "tools/list")
    return ops.convert_tool_schemas(ops.decode_rpc_payloads(payloads))


def merge_tool_catalogs(spark: SparkSession, base_dir: str,
                        local_tools: Sequence[str] = ops.LOCAL_TOOLS) -> DataFrame:
    """One row per tool name: owner, first position among distinct names, listings."""
    return ops.merge_tool_catalogs(read_table(spark, base_dir, "tool_catalog"), local_tools).select(
        "name", "owner", "first_pos", "listings")


def tools_per_server(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per server: rows listed (repeats included), distinct names, and names it owns."""
    return ops.tools_per_server(read_table(spark, base_dir, "tool_catalog"))


def tool_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names listed by two or more distinct servers, the servers in order, and the winner."""
    return ops.tool_name_conflicts(read_table(spark, base_dir, "tool_catalog"))


def missing_required_tools(spark: SparkSession, base_dir: str,
                           required: Sequence[str] = ops.REQUIRED_TOOLS) -> DataFrame:
    """Per server: the required tool names it does not list, sorted, and whether none is missing."""
    return ops.missing_required_tools(read_table(spark, base_dir, "tool_catalog"), required)


def route_tool_calls(spark: SparkSession, base_dir: str, not_found: str = ops.NOT_FOUND) -> DataFrame:
    """Owner of every logged call by exact name, or the not-found note."""
    catalog = ops.merge_tool_catalogs(read_table(spark, base_dir, "tool_catalog"))
    return ops.route_tool_calls(_calls(spark, base_dir), catalog, not_found)


def parse_call_arguments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Argument text ('{}' when missing), whether it is a JSON object, and a short preview."""
    return ops.parse_call_arguments(_calls(spark, base_dir))


def call_schema_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arguments of logged tool calls that break the schema their tool advertises."""
    return argument_schemas.call_schema_faults(_calls(spark, base_dir), read_table(spark, base_dir, "tool_catalog"))


def screen_call_arguments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calculator calls with their expression and whether it holds only allowed characters."""
    return ops.screen_call_arguments(_calls(spark, base_dir))


def screen_model_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which model-written query texts are single read-only queries."""
    return model_sql.screen_model_sql(_calls(spark, base_dir))


# Business tables a model-written query may read.
QUERY_TABLES = ("employees", "projects", "hr_records", "service_cases")


def run_model_sql(spark: SparkSession, base_dir: str, row_cap: int = model_sql.DEFAULT_ROW_CAP) -> DataFrame:
    """Run the safe model-written queries once each, capped, and join the results back to the calls."""
    tables = {name: table_path(base_dir, name) for name in QUERY_TABLES}
    return model_sql.run_model_sql(_calls(spark, base_dir), tables, row_cap, model_sql.CHILD_TABLE_VIEWS)


def tool_outcomes_by_server(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes of logged tool calls grouped by the server that owns each tool."""
    merged = merge_messages(read_table(spark, base_dir, "messages"))
    catalog = ops.merge_tool_catalogs(read_table(spark, base_dir, "tool_catalog"))
    per_call = call_outcomes(merged).drop("tool_name")
    return ops.tool_outcomes_by_server(explode_tool_calls(merged), per_call, catalog)
