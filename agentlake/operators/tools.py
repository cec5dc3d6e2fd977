"""Tool catalogs, tool-server responses and logged tool calls as tables.

Tool servers answer JSON-RPC either as plain JSON or as server-sent events;
their tool listings become function specifications; several servers'
catalogs merge into one registry where the last server listing a name owns
it and local tools come first and win.  Logged calls are routed through
that registry and their argument text is checked, all with built-in
expressions (no Python in the plan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlake.functions.text import is_json_object, json_string_field, py_strip
from agentlake.operators.ordered import rank_all

# Plan tools that run inside the agent itself and are listed before any server's tools.
LOCAL_TOOLS = ("todo_write", "todo_update")
LOCAL_OWNER = "local"
# Tools every database tool server must offer.
REQUIRED_TOOLS = ("get_database_context", "execute_query_tool")
# Result handed back to the model for a tool no catalog offers.
NOT_FOUND = "[registry] no tool named '{name}'"
# Parameters of a tool whose listing has no input schema.
EMPTY_OBJECT_SCHEMA = '{"type":"object","properties":{}}'
# Characters a calculator expression may hold: ASCII digits, + - * / ( ) . and space.
CALCULATOR_PATTERN = r"\A[0-9+\-*/(). ]*\z"


def decode_payload(body: str = "body"):
    """The first JSON payload of a plain-JSON or server-sent-events body, else null."""
    text = py_strip(F.col(body))
    lines = F.split(text, r"\r\n|\r|\n")
    data = F.filter(
        F.transform(F.transform(lines, py_strip),
                    lambda ln: F.when(ln.startswith("data:"), py_strip(F.substring(ln, 6, 1 << 30)))),
        lambda d: d.isNotNull() & (d != "") & (d != "[DONE]"))
    return (F.when(F.col(body).isNull() | (text == ""), F.lit(None).cast("string"))
            .when(text.startswith("{"), text)
            .otherwise(F.try_element_at(data, F.lit(1))))


def decode_rpc_payloads(payloads: DataFrame) -> DataFrame:
    """payload_id, method, the selected payload text and whether it is a JSON object."""
    decoded = payloads.select("payload_id", "server", "method", decode_payload("body").alias("payload"))
    return decoded.withColumn("valid", is_json_object("payload"))


CONTENT_SCHEMA = "struct<result: struct<content: array<struct<type: string, text: string>>>>"
LISTING_SCHEMA = ("struct<result: struct<tools: array<struct<name: string, description: string, "
                  "inputSchema: string>>>>")


def extract_tool_text(decoded: DataFrame) -> DataFrame:
    """Text handed back to the model: text parts joined by newline, else the whole payload."""
    env = F.from_json(F.col("payload"), CONTENT_SCHEMA)
    content = F.coalesce(env["result"]["content"], F.array().cast("array<struct<type:string,text:string>>"))
    texts = F.transform(F.filter(content, lambda c: c["type"] == "text"),
                        lambda c: F.coalesce(c["text"], F.lit("")))
    n = F.size(texts)
    return decoded.select(
        "payload_id",
        F.when(F.col("payload").isNull(), F.lit("null"))
         .when(~F.col("valid"), F.lit(None).cast("string"))
         .when(n > 0, F.array_join(texts, "\n"))
         .otherwise(F.col("payload")).alias("text"),
        F.when(F.col("payload").isNull(), F.lit(0))
         .when(~F.col("valid"), F.lit(None).cast("int"))
         .otherwise(n).cast("int").alias("text_parts"),
        F.coalesce(~F.col("valid"), F.lit(False)).alias("error"))


def convert_tool_schemas(decoded: DataFrame) -> DataFrame:
    """One function spec per listed tool, with '' and an empty object schema as defaults."""
    env = F.from_json(F.col("payload"), LISTING_SCHEMA)
    tools = decoded.filter(F.col("valid")).select(
        "payload_id", "server", F.posexplode(env["result"]["tools"]).alias("p", "t"))
    return tools.select(
        "payload_id", "server", (F.col("p") + 1).cast("int").alias("pos"),
        F.col("t.name").alias("name"),
        F.coalesce(F.col("t.description"), F.lit("")).alias("description"),
        F.coalesce(F.col("t.inputSchema"), F.lit(EMPTY_OBJECT_SCHEMA)).alias("parameters"))


def _local_frame(catalog: DataFrame, local_tools: Sequence[str]) -> DataFrame:
    seen: list[str] = []
    for name in local_tools:
        if name not in seen:
            seen.append(name)
    spark = catalog.sparkSession
    return spark.createDataFrame([(n, i) for i, n in enumerate(seen, start=1)],
                                 "name string, local_idx int")


def merge_tool_catalogs(catalog: DataFrame, local_tools: Sequence[str] = LOCAL_TOOLS) -> DataFrame:
    """One row per tool name: owner, first position among distinct names, listings.

    Catalog rows are aggregated per name first (partial aggregates), so only
    one row per distinct name takes part in the ordering.
    """
    order = F.struct("server_seq", "pos")
    per_name = catalog.groupBy("name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.max_by(F.struct("server_seq", "server"), order).alias("_owner"),
        F.min(order).alias("_first"))
    both = per_name.join(_local_frame(catalog, local_tools), "name", "full_outer")
    is_local = F.col("local_idx").isNotNull()
    ranked = rank_all(both, [F.when(is_local, 0).otherwise(1), F.col("local_idx"),
                             F.col("_first.server_seq"), F.col("_first.pos")], "first_pos")
    return ranked.select(
        "name",
        F.when(is_local, F.lit(LOCAL_OWNER)).otherwise(F.col("_owner.server")).alias("owner"),
        F.col("first_pos").cast("int").alias("first_pos"),
        F.coalesce(F.col("listings"), F.lit(0)).cast("long").alias("listings"),
        F.when(is_local, F.lit(None).cast("int")).otherwise(F.col("_owner.server_seq")).alias("owner_seq"))


def tools_per_server(catalog: DataFrame, local_tools: Sequence[str] = LOCAL_TOOLS) -> DataFrame:
    """Per server: rows listed (repeats included), distinct names, and names it owns."""
    listed = catalog.groupBy("server_seq", "server").agg(
        F.count(F.lit(1)).alias("listed"), F.count_distinct("name").alias("distinct_names"))
    owned = (merge_tool_catalogs(catalog, local_tools).filter(F.col("owner_seq").isNotNull())
             .groupBy(F.col("owner_seq").alias("server_seq")).agg(F.count(F.lit(1)).alias("owned")))
    return listed.join(owned, "server_seq", "left").select(
        "server_seq", "server", "listed", "distinct_names",
        F.coalesce(F.col("owned"), F.lit(0)).cast("long").alias("owned"))


def tool_name_conflicts(catalog: DataFrame) -> DataFrame:
    """Names listed by two or more distinct servers, the servers in order, and the winner."""
    per_server = catalog.groupBy("name", "server").agg(F.min("server_seq").alias("first_seq"))
    servers = per_server.groupBy("name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("first_seq", "server"))), lambda s: s["server"])
        .alias("servers"))
    owner = catalog.groupBy("name").agg(F.max_by("server", F.struct("server_seq", "pos")).alias("owner"))
    return (servers.filter(F.size("servers") >= 2).join(owner, "name", "inner")
            .select("name", "servers", "owner"))


def missing_required_tools(catalog: DataFrame, required: Sequence[str] = REQUIRED_TOOLS) -> DataFrame:
    """Per server: the required tool names it does not list, sorted, and whether none is missing."""
    servers = catalog.select("server_seq", "server").distinct()
    wanted = servers.select("server_seq", "server", F.explode(F.array(*[F.lit(r) for r in required])).alias("name"))
    listed = catalog.select("server_seq", "name").distinct()
    missing = wanted.join(listed, ["server_seq", "name"], "left_anti").groupBy("server_seq").agg(
        F.array_sort(F.collect_list("name")).alias("missing"))
    out = servers.join(missing, "server_seq", "left").select(
        "server_seq", "server", F.coalesce(F.col("missing"), F.array().cast("array<string>")).alias("missing"))
    return out.withColumn("ok", F.size("missing") == 0)


def route_tool_calls(calls: DataFrame, merged_catalog: DataFrame, not_found: str = NOT_FOUND) -> DataFrame:
    """Owner of every logged call by exact name, or the not-found note."""
    owners = merged_catalog.select(F.col("name").alias("tool_name"), "owner")
    routed = calls.join(owners, "tool_name", "left")
    found = F.col("owner").isNotNull()
    return routed.select(
        "thread_id", "seq", "call_pos", "tool_name", "owner", found.alias("found"),
        F.when(found, F.lit(None).cast("string"))
         .otherwise(F.replace(F.lit(not_found), F.lit("{name}"), F.col("tool_name"))).alias("note"))


def parse_call_arguments(calls: DataFrame, preview_chars: int = 80) -> DataFrame:
    """Argument text ('{}' when missing), whether it is a JSON object, and a short preview."""
    args = F.when(F.col("arguments").isNull() | (F.col("arguments") == ""), F.lit("{}")).otherwise(F.col("arguments"))
    out = calls.select("thread_id", "seq", "call_pos", "tool_name", args.alias("args_text"))
    preview = F.when(F.char_length("args_text") <= preview_chars, F.col("args_text")).otherwise(
        F.concat(F.substring("args_text", 1, preview_chars), F.lit("...")))
    return out.select("*", is_json_object("args_text").alias("valid"), preview.alias("preview"))


def screen_call_arguments(calls: DataFrame, tool: str = "calculate", field: str = "expression") -> DataFrame:
    """Calculator calls with their expression and whether it holds only allowed characters."""
    rows = calls.filter(F.col("tool_name") == tool)
    expr = json_string_field("arguments", field)
    return rows.select("thread_id", "seq", "call_pos", expr.alias("expression")).withColumn(
        "allowed", F.when(F.col("expression").isNotNull(), F.col("expression").rlike(CALCULATOR_PATTERN)))


def tool_outcomes_by_server(calls: DataFrame, per_call: DataFrame, merged_catalog: DataFrame) -> DataFrame:
    """Per owning server ('local' for plan tools, null when no catalog offers the tool): outcomes of its calls.

    ``per_call`` holds one row per call (thread_id, call_seq, call_pos) with
    its number of results and of error results.
    """
    routed = route_tool_calls(calls, merged_catalog).select(
        "thread_id", F.col("seq").alias("call_seq"), "call_pos", "tool_name", "owner")
    joined = routed.join(per_call, ["thread_id", "call_seq", "call_pos"], "left")
    return joined.groupBy("owner").agg(
        F.count_distinct("tool_name").alias("tools"),
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("results") > 0, 1)).alias("paired"),
        F.count(F.when(F.coalesce(F.col("results"), F.lit(0)) == 0, 1)).alias("no_result"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("long").alias("error_results"))
