"""Jobs that run a user-supplied model: completions, comparisons, agents, compaction, chat.

Every job takes a ``model_factory`` (and tool callables where the agent uses
tools); see :mod:`agentlake.operators.inference` for the model protocol.
Inputs are read and prepared with DataFrame operations, the model calls run
in Python workers, and the results are materialised once so that no model
call is repeated when Spark recomputes.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlake.operators import agents, context, continuation, evaluation, inference as inf, skills
from agentlake.operators.messages import MESSAGE_COLUMNS, merge_messages
from agentlake.operators.tools import merge_tool_catalogs
from agentlake.session import materialize, work_path
from agentlake.sources.tables import read_table
from agentlake.sources.thread_store import append_store, read_store, write_store
from agentlake.streaming import chat
from agentlake.streaming.epoch_log import read_stream
from agentlake.sources.schemas import CHAT_REQUESTS, MEMORY_NOTES

DEFAULT_SYSTEM = ("You are a data analyst. Use the database tools: call get_database_context before "
                  "writing SQL, then execute_query_tool.")


def catalog_tools(spark: SparkSession, base_dir: str) -> tuple[list[str], list[dict]]:
    """Names and function specs of the merged tool catalog (local plan tools excluded)."""
    catalog = read_table(spark, base_dir, "tool_catalog")
    owners = merge_tool_catalogs(catalog, local_tools=()).select("name", "owner", "first_pos")
    spec_rows = (catalog.groupBy("name", "server")
                 .agg(F.max_by(F.struct("description", "input_schema"), F.struct("server_seq", "pos")).alias("s")))
    specs = owners.join(spec_rows, (owners["name"] == spec_rows["name"]) & (owners["owner"] == spec_rows["server"]),
                        "left").select(owners["name"], "first_pos", F.col("s.description").alias("description"),
                                       F.col("s.input_schema").alias("input_schema"))
    rows = sorted(specs.collect(), key=lambda r: r.first_pos)
    names = [r.name for r in rows if r.name is not None]
    out = []
    for r in rows:
        if r.name is None:
            continue
        try:
            out.append(inf.tool_spec(r.name, r.description or "", r.input_schema))
        except ValueError:
            out.append(inf.tool_spec(r.name, r.description or "", None))
    return names, out


def questions(spark: SparkSession, base_dir: str, system: str = DEFAULT_SYSTEM) -> DataFrame:
    """One question per distinct request id."""
    reqs = context.distinct_requests(read_table(spark, base_dir, "chat_requests"))
    return reqs.select("request_id", F.lit(system).alias("system"), F.col("message").alias("question"))


def complete_prompts(spark: SparkSession, base_dir: str, model_factory: inf.ModelFactory, model: str = "default",
                     tools: Sequence[dict] | None = None, retries: int = inf.RETRIES, backoff: float = inf.BACKOFF,
                     sleep: Callable[[float], None] = time.sleep, system: str = context.DEFAULT_SYSTEM,
                     **options) -> DataFrame:
    """One completion per distinct chat request, with retries and per-row errors."""
    prompts = context.build_prompts(read_table(spark, base_dir, "chat_requests"), system)
    return inf.complete(prompts, model_factory, model, tools, retries, backoff, sleep, **options)


def compare_models(spark: SparkSession, base_dir: str, models: Sequence[str], model_factory: inf.ModelFactory,
                   max_tokens: int = 200) -> DataFrame:
    """Every distinct request's message, as a user-only prompt, against every model."""
    reqs = context.distinct_requests(read_table(spark, base_dir, "chat_requests"))
    prompts = reqs.select("request_id", F.array(F.struct(F.lit("user").alias("role"),
                                                         F.col("message").alias("content"))).alias("messages"))
    return inf.compare_models(prompts, models, model_factory, max_tokens)


def answer_questions(spark: SparkSession, base_dir: str, model_factory: inf.ModelFactory,
                     tools: Mapping[str, inf.Tool], max_steps: int = 8, force_finish: bool = False,
                     system: str = DEFAULT_SYSTEM, out_dir: str | None = None, retries: int = 1,
                     sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Answer every distinct request with the tool-calling loop; write the runs' messages."""
    names, specs = catalog_tools(spark, base_dir)
    runs = inf.answer_questions(questions(spark, base_dir, system), model_factory, tools, specs, names,
                                max_steps, force_finish, retries=retries, sleep=sleep)
    target = out_dir or work_path(spark, "answer_questions")
    inf.explode_log(runs).write.mode("overwrite").parquet(f"{target}/messages")
    return runs.select("request_id", "answer", "steps", "tool_calls", "finished", "error")


def answer_with_skills(spark: SparkSession, base_dir: str, model_factory: inf.ModelFactory,
                       tools: Mapping[str, inf.Tool], base: str = DEFAULT_SYSTEM, max_steps: int = 8,
                       retries: int = 1, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Route every distinct request to a skill with one short call, then answer it."""
    parsed = skills.parse_skill_metadata(read_table(spark, base_dir, "skill_files"))
    index = skills.skill_index(parsed).first().index_text
    names, specs = catalog_tools(spark, base_dir)
    qs = questions(spark, base_dir, base).select("request_id", "question")
    return agents.answer_with_skills(qs, parsed, index, model_factory, tools, specs, names, base,
                                     max_steps=max_steps, retries=retries, sleep=sleep)


def answer_with_plan(spark: SparkSession, base_dir: str, model_factory: inf.ModelFactory,
                     tools: Mapping[str, inf.Tool], system: str = DEFAULT_SYSTEM, out_dir: str | None = None,
                     retries: int = 1, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Answer every distinct request with the plan-keeping agent; write its plan events."""
    names, specs = catalog_tools(spark, base_dir)
    runs = agents.answer_with_plan(questions(spark, base_dir, system), model_factory, tools, specs, names,
                                   retries=retries, sleep=sleep)
    target = out_dir or work_path(spark, "answer_with_plan")
    agents.plan_events_of(runs).write.mode("overwrite").parquet(f"{target}/plan_events")
    return runs.select("request_id", "answer", "steps", "checklist", "all_done", "error")


def compact_history(spark: SparkSession, base_dir: str, summariser_factory: inf.ModelFactory,
                    threshold: int = 12, keep: int = 4, prefix: str = agents.SUMMARY_PREFIX) -> DataFrame:
    """Compact every long thread of the merged message log to a summary plus its last messages."""
    merged = merge_messages(read_table(spark, base_dir, "messages")).select(*MESSAGE_COLUMNS)
    return agents.compact_history(merged, summariser_factory, threshold, keep, prefix)


def _chat_stream(spark: SparkSession, source_dir: str, file_glob: str, with_notes: str | None,
                 max_files_per_trigger: int | None) -> DataFrame:
    reqs = chat.arrival_columns(read_stream(spark, source_dir, CHAT_REQUESTS, file_glob, max_files_per_trigger))
    notes = None
    if with_notes:
        notes = chat.arrival_columns(read_stream(spark, source_dir, MEMORY_NOTES, with_notes, max_files_per_trigger))
    return chat.chat_rows(reqs, notes)


def _run_chat(spark: SparkSession, rows: DataFrame, handler, name: str, out: str | None, checkpoint: str | None,
              available_now: bool) -> DataFrame:
    root = work_path(spark, name)
    out = out or f"{root}/responses"
    checkpoint = checkpoint or f"{root}/checkpoint"
    query = (chat.chat_responses(rows, handler).writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint))
    if available_now:
        query.trigger(availableNow=True).start().awaitTermination()
    else:
        return query.start()
    return spark.read.schema(chat.CHAT_OUTPUT).parquet(out)


def stream_chat(spark: SparkSession, base_dir: str, model_factory: inf.ModelFactory, tools: Mapping[str, inf.Tool],
                system: str = DEFAULT_SYSTEM, max_steps: int = 8, out: str | None = None,
                checkpoint: str | None = None, file_glob: str = "chat_requests.parquet",
                available_now: bool = True, max_files_per_trigger: int | None = None,
                compact_threshold: int | None = None, retries: int = 1,
                sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Answer a stream of chat requests with per-thread memory; responses go to a Parquet sink."""
    names, specs = catalog_tools(spark, base_dir)
    handler = chat.make_chat_handler(model_factory, tools, specs, names, system, max_steps, "chat",
                                     compact_threshold, retries=retries, sleep=sleep)
    rows = _chat_stream(spark, base_dir, file_glob, None, max_files_per_trigger)
    return _run_chat(spark, rows, handler, "stream_chat", out, checkpoint, available_now)


def memory_turns(spark: SparkSession, base_dir: str, model_factory: inf.ModelFactory, tools: Mapping[str, inf.Tool],
                 system: str = DEFAULT_SYSTEM, max_steps: int = 8, threshold: int = 12, keep: int = 4,
                 out: str | None = None, checkpoint: str | None = None,
                 requests_glob: str = "chat_requests.parquet", notes_glob: str = "memory_notes.parquet",
                 available_now: bool = True, max_files_per_trigger: int | None = None, retries: int = 1,
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Answer each thread's questions in order with notes in the system prompt and compaction after answers."""
    names, specs = catalog_tools(spark, base_dir)
    handler = chat.make_chat_handler(model_factory, tools, specs, names, system, max_steps, "memory",
                                     threshold, keep, retries=retries, sleep=sleep)
    rows = _chat_stream(spark, base_dir, requests_glob, notes_glob, max_files_per_trigger)
    return _run_chat(spark, rows, handler, "memory_turns", out, checkpoint, available_now)


# Business tables the SQL tool may read, plus the HR child tables as views over hr_records.
SQL_TOOL_TABLES = ("employees", "projects", "hr_records", "service_cases")


def answer_questions_with_sql(spark: SparkSession, base_dir: str, model_factory: inf.ModelFactory,
                              tools: Mapping[str, inf.Tool], max_steps: int = 8, force_finish: bool = False,
                              system: str = DEFAULT_SYSTEM, out_dir: str | None = None, row_cap: int = 100,
                              retries: int = 1, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Answer every distinct request; the query tool's SQL runs on the data set's tables between rounds."""
    from agentlake.operators.agent_rounds import answer_in_rounds
    from agentlake.operators.model_sql import CHILD_TABLE_VIEWS
    from agentlake.sources.tables import table_path

    names, specs = catalog_tools(spark, base_dir)
    tables = {name: table_path(base_dir, name) for name in SQL_TOOL_TABLES}
    runs = answer_in_rounds(questions(spark, base_dir, system), model_factory, tools, specs, tables, names,
                            views=CHILD_TABLE_VIEWS, max_steps=max_steps, force_finish=force_finish,
                            row_cap=row_cap, retries=retries, sleep=sleep)
    runs = materialize(runs)
    target = out_dir or work_path(spark, "answer_questions_with_sql")
    inf.explode_log(runs).write.mode("overwrite").parquet(f"{target}/messages")
    return runs.select("request_id", "answer", "steps", "tool_calls", "finished", "error")


def evaluate_models(spark: SparkSession, base_dir: str, models: Sequence[str], model_factory: inf.ModelFactory,
                    tools: Mapping[str, inf.Tool], max_steps: int = 8, system: str = DEFAULT_SYSTEM, out_dir: str | None = None,
                    retries: int = 1, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Put questions with known answers to every model and score its replies; write each model's share of correct ones.

    The query tool's SQL runs on the employees and projects tables.
    """
    from agentlake.operators.agent_rounds import answer_in_rounds
    from agentlake.sources.tables import table_path

    names, specs = catalog_tools(spark, base_dir)
    asked = materialize(evaluation.known_questions(read_table(spark, base_dir, "employees"), read_table(spark, base_dir, "projects")))
    tables = {name: table_path(base_dir, name) for name in ("employees", "projects")}
    prompts = asked.select("request_id", F.lit(system).alias("system"), "question")
    scored = None
    for model in dict.fromkeys(models):
        runs = answer_in_rounds(prompts, model_factory, tools, specs, tables, names, max_steps=max_steps, model=model, retries=retries, sleep=sleep)
        part = asked.join(runs, "request_id").select(
            F.lit(model).alias("model"), "kind", "subject", "expected", "answer",
            evaluation.holds_answer(F.col("answer"), F.col("expected")).alias("correct"), "steps", "error")
        scored = part if scored is None else scored.unionAll(part)
    scored = materialize(scored)
    evaluation.model_shares(scored).write.mode("overwrite").parquet(f"{out_dir or work_path(spark, 'evaluate_models')}/shares")
    return scored


def continue_threads(spark: SparkSession, base_dir: str, model_factory: inf.ModelFactory, tools: Mapping[str, inf.Tool],
                     store: str | None = None, system: str = DEFAULT_SYSTEM, max_steps: int = 8, retries: int = 1,
                     sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Answer new chat requests on top of their threads' stored history and add the new messages to the store.

    Without ``store``, the history of the data set is first written to a fresh store.
    """
    if store is None:
        store = work_path(spark, "thread_store")
        write_store(merge_messages(read_table(spark, base_dir, "messages")).select(*MESSAGE_COLUMNS), store)
    names, specs = catalog_tools(spark, base_dir)
    answers = continuation.continue_threads(read_store(spark, store), read_table(spark, base_dir, "chat_requests"), model_factory, tools,
                                            specs, names, system, max_steps, retries=retries, sleep=sleep)
    append_store(continuation.added_messages(answers), store)
    return answers.select("request_id", "thread_id", "request_no", "stored", "added", "reply", "steps", "error")
