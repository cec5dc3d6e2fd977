"""Checks of logged tool-call arguments against the JSON schemas that tools advertise.

Schemas are read once per tool into lists of required names and of declared
properties. Arguments are parsed to typed values inside Spark, so the schema of a
call can come from another table and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlake.functions.text import is_json_object
from agentlake.operators.tools import parse_call_arguments

# Schemas of the plan tools that run inside the agent; they override listed tools of the same name.
LOCAL_SCHEMAS = {
    "todo_write": '{"properties": {"items": {"type": "array"}}, "required": ["items"]}',
    "todo_update": '{"properties": {"index": {"type": "integer"}, "status": {"type": "string", "enum": ["todo", "doing", "done"]}},'
                   ' "required": ["index", "status"]}',
}


def json_type(value: Column) -> Column:
    """The most specific JSON schema type of a parsed value; whole numbers are integers, however written."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    return (F.when(value.isNull() | F.is_variant_null(value), "null")
            .when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array")
            .when(kind.startswith("OBJECT"), "object")
            .when((kind == "BIGINT") | (kind.startswith("DECIMAL") & ~F.to_json(value).contains("."))
                  | ((kind == "DOUBLE") & (number == F.floor(number))), "integer")
            .otherwise("number"))


def tool_schemas(catalog: DataFrame) -> DataFrame:
    """(tool_name, required, properties) of every tool whose schema is a JSON object.

    The last listing of a name counts. ``properties`` holds the name, the allowed
    types and the allowed values (as JSON text) of each declared argument; null
    where the schema sets no such limit.
    """
    last = catalog.groupBy("name").agg(F.max_by("input_schema", F.struct("server_seq", "pos")).alias("text"))
    local = catalog.sparkSession.createDataFrame(list(LOCAL_SCHEMAS.items()), "name string, text string")
    schemas = last.where(~F.col("name").isin(*LOCAL_SCHEMAS)).unionByName(local).where(is_json_object("text"))
    part = lambda source, path, kind: F.try_variant_get(source, path, kind)
    schema = F.try_parse_json("text")
    declared = F.map_entries(part(schema, "$.properties", "map<string,variant>"))
    one_type = part(F.col("p.value"), "$.type", "variant")
    rows = schemas.select(F.col("name").alias("tool_name"), part(schema, "$.required", "array<string>").alias("required"),
                          F.explode_outer(declared).alias("p"))
    rows = rows.select("tool_name", "required", F.when(F.col("p").isNotNull(), F.struct(
        F.col("p.key").alias("name"),
        F.when(F.schema_of_variant(one_type) == "STRING", F.array(part(one_type, "$", "string")))
         .otherwise(part(one_type, "$", "array<string>")).alias("types"),
        F.transform(part(F.col("p.value"), "$.enum", "array<variant>"), lambda value: F.to_json(value)).alias("values"))).alias("property"))
    return rows.groupBy("tool_name").agg(
        F.coalesce(F.first("required", ignorenulls=True), F.array().cast("array<string>")).alias("required"),
        F.collect_list("property").alias("properties"))


def call_schema_faults(calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per argument and fault of every logged call whose tool has a schema.

    Faults are ``invalid_json`` (the arguments are no JSON object; argument is ''),
    ``missing``, ``wrong_type`` and ``not_allowed``. Only top-level arguments are
    checked; undeclared ones are fine, and of a repeated one the last counts.
    """
    rows = parse_call_arguments(calls).drop("preview").join(tool_schemas(catalog), "tool_name")
    # Parsed once per call; the checks below look into the result.
    given = F.try_variant_get(F.try_parse_json("args_text"), "$", "map<string,variant>")
    rows = rows.withColumn("given", F.when(F.col("valid"), given))
    fault = lambda name, text: F.struct(name.alias("argument"), F.lit(text).alias("fault"))
    has = lambda name: F.map_contains_key("given", name)
    value = lambda p: F.element_at("given", p["name"])
    fits = lambda p: F.array_contains(p["types"], json_type(value(p))) | (
        F.array_contains(p["types"], "number") & (json_type(value(p)) == "integer"))
    allowed = lambda p: F.array_contains(p["values"], F.coalesce(F.to_json(value(p)), F.lit("null")))
    missing = F.filter(F.array_distinct("required"), lambda name: name.isNotNull() & ~has(name))
    wrong = F.filter("properties", lambda p: has(p["name"]) & p["types"].isNotNull() & ~fits(p))
    other = F.filter("properties", lambda p: has(p["name"]) & p["values"].isNotNull() & ~allowed(p))
    faults = F.when(~F.col("valid"), F.array(fault(F.lit(""), "invalid_json"))).otherwise(F.concat(
        F.transform(missing, lambda name: fault(name, "missing")),
        F.transform(wrong, lambda p: fault(p["name"], "wrong_type")),
        F.transform(other, lambda p: fault(p["name"], "not_allowed"))))
    return rows.select("thread_id", "seq", "call_pos", "tool_name", F.inline(faults))
