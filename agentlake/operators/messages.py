"""Conversation histories as long tables keyed by ``(thread_id, seq)``.

Clients re-send the whole history every turn, so the raw log holds the same
``message_id`` again under later positions, sometimes with edited content.
:func:`merge_messages` upserts by message id; every other operator here reads
its output.  Per-thread ordering work (turn and step numbers, line numbers,
running call counts) uses :mod:`agentlake.operators.ordered`, which never puts
a whole thread in one task: thread ``default`` alone can hold a large share
of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlake.functions.text import nonempty_array, py_lstrip
from agentlake.operators.ordered import running_sums, seq_bucket
from agentlake.session import materialize

MESSAGE_COLUMNS = ["thread_id", "seq", "message_id", "ts", "role", "content", "tool_call_id", "tool_calls"]


def merge_messages(messages: DataFrame, keep_version: bool = False) -> DataFrame:
    """Upsert re-sent history by ``(thread_id, message_id)``.

    A message keeps its first (smallest) ``seq`` and takes every other column
    from its latest (largest ``seq``) copy.  Rows without a message id are
    kept once each.  Both branches aggregate with a map-side partial step, so
    a message re-sent many times costs one combine, not a skewed shuffle.
    With ``keep_version`` the result also carries ``version_seq``, the seq
    the columns came from; merging such rows again with new rows is then
    the same as merging everything at once.
    """
    has_version = "version_seq" in messages.columns
    version = F.col("version_seq") if has_version else F.col("seq")
    # One aggregate per column, so that a report reads only the columns it uses.
    latest = [F.max_by(c, version).alias(c) for c in MESSAGE_COLUMNS[3:]]
    with_id = (messages.filter(F.col("message_id").isNotNull())
               .groupBy("thread_id", "message_id")
               .agg(F.min("seq").alias("seq"),
                    F.max(version).alias("version_seq"), *latest))
    no_id = (messages.filter(F.col("message_id").isNull())
             .select(*MESSAGE_COLUMNS, version.alias("version_seq"))
             .dropDuplicates(["thread_id", "seq"]))
    merged = with_id.select(*MESSAGE_COLUMNS, "version_seq").unionByName(no_id)
    return merged if keep_version else merged.drop("version_seq")


def call_names(col: str | Column = "tool_calls") -> Column:
    """Function names of a tool-call list, skipping null and empty names, in list order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.transform(c, lambda x: x["function"]["name"]),
                    lambda n: n.isNotNull() & (n != F.lit("")))


def explode_tool_calls(merged: DataFrame) -> DataFrame:
    """One row per named tool call: position in the list counts skipped elements too."""
    calls = merged.select("thread_id", "seq", F.posexplode("tool_calls").alias("p", "c"))
    named = calls.filter(F.col("c.function.name").isNotNull() & (F.col("c.function.name") != ""))
    return named.select("thread_id", "seq", (F.col("p") + 1).cast("int").alias("call_pos"),
                        F.col("c.id").alias("call_id"), F.col("c.function.name").alias("tool_name"),
                        F.col("c.function.arguments").alias("arguments"))


PAIR_COLUMNS = ["thread_id", "call_id", "tool_name", "call_seq", "call_pos", "result_seq",
                "result_content", "status"]


def pair_tool_results(merged: DataFrame) -> DataFrame:
    """Match calls and ``tool`` results by ``(thread_id, call id)``; keep both kinds of leftovers.

    Rows whose id is null can never pair, so they bypass the join instead of
    all hashing to the null key of one partition.
    """
    calls = explode_tool_calls(merged).select(
        "thread_id", "call_id", "tool_name", F.col("seq").alias("call_seq"), "call_pos")
    results = merged.filter(F.col("role") == "tool").select(
        "thread_id", F.col("tool_call_id").alias("call_id"), F.col("seq").alias("result_seq"),
        F.col("content").alias("result_content"))
    keyed_calls = calls.filter(F.col("call_id").isNotNull())
    keyed_results = results.filter(F.col("call_id").isNotNull())
    joined = keyed_calls.join(keyed_results, ["thread_id", "call_id"], "full_outer").select(
        "thread_id", "call_id", "tool_name", "call_seq", "call_pos", "result_seq", "result_content",
        F.when(F.col("call_seq").isNull(), "orphan_result")
         .when(F.col("result_seq").isNull(), "no_result")
         .otherwise("paired").alias("status"))
    null_calls = calls.filter(F.col("call_id").isNull()).select(
        "thread_id", "call_id", "tool_name", "call_seq", "call_pos",
        F.lit(None).cast("long").alias("result_seq"), F.lit(None).cast("string").alias("result_content"),
        F.lit("no_result").alias("status"))
    null_results = results.filter(F.col("call_id").isNull()).select(
        "thread_id", "call_id", F.lit(None).cast("string").alias("tool_name"),
        F.lit(None).cast("long").alias("call_seq"), F.lit(None).cast("int").alias("call_pos"),
        "result_seq", "result_content", F.lit("orphan_result").alias("status"))
    return joined.unionByName(null_calls).unionByName(null_results)


def is_error_result(content: str | Column) -> Column:
    """Tool output that reports a failure: starts (after white space) with 'error' or '[registry]'."""
    c = F.col(content) if isinstance(content, str) else content
    head = py_lstrip(c)
    return F.coalesce(F.lower(head).startswith("error") | head.startswith("[registry]"), F.lit(False))


def call_outcomes(merged: DataFrame) -> DataFrame:
    """One row per call: its number of results and of results that report an error.

    Results are first counted per ``(thread_id, call id)``, so the join with
    the calls has one row per key on the result side and never builds the
    call-by-result pairs.
    """
    calls = explode_tool_calls(merged).select(
        "thread_id", "call_id", "tool_name", F.col("seq").alias("call_seq"), "call_pos")
    results = (merged.filter((F.col("role") == "tool") & F.col("tool_call_id").isNotNull())
               .groupBy("thread_id", F.col("tool_call_id").alias("call_id"))
               .agg(F.count(F.lit(1)).alias("results"),
                    F.count(F.when(is_error_result("content"), 1)).alias("errors")))
    keyed = calls.filter(F.col("call_id").isNotNull()).join(results, ["thread_id", "call_id"], "left")
    unkeyed = calls.filter(F.col("call_id").isNull()).select(
        "*", F.lit(None).cast("long").alias("results"), F.lit(None).cast("long").alias("errors"))
    return keyed.unionByName(unkeyed).select(
        "thread_id", "call_seq", "call_pos", "tool_name",
        F.coalesce(F.col("results"), F.lit(0)).cast("long").alias("results"),
        F.coalesce(F.col("errors"), F.lit(0)).cast("long").alias("errors"))


def tool_outcomes_by_tool(merged: DataFrame) -> DataFrame:
    """Per tool name: calls, calls with and without a result, and error results."""
    per_call = call_outcomes(merged)
    return per_call.groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("results") > 0, 1)).alias("paired"),
        F.count(F.when(F.col("results") == 0, 1)).alias("no_result"),
        F.sum("errors").cast("long").alias("error_results"))


def thread_snapshot(merged: DataFrame, notes: DataFrame) -> DataFrame:
    """Per thread: merged message count, distinct non-null note count, and the last message."""
    last = F.struct("seq", "role", "content", "ts")
    msg = merged.groupBy("thread_id").agg(F.count(F.lit(1)).alias("messages"), F.max_by(last, "seq").alias("_last"))
    nts = (notes.filter(F.col("fact").isNotNull()).select("thread_id", "seq").distinct()
           .groupBy("thread_id").agg(F.count(F.lit(1)).alias("notes")))
    return msg.join(nts, "thread_id", "full_outer").select(
        "thread_id",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("notes", F.lit(0)).cast("long").alias("notes"),
        F.col("_last.seq").alias("last_seq"), F.col("_last.role").alias("last_role"),
        F.col("_last.content").alias("last_content"), F.col("_last.ts").alias("last_ts"))


def annotate_steps(merged: DataFrame) -> DataFrame:
    """Add per-row turn numbers, running counts, the step label and the row's named calls.

    ``turn_no`` counts user rows at or before the row; ``assistants_cum``
    counts assistant rows at or before it; ``names`` are the row's non-empty
    tool names; ``calls_cum`` counts such names in the thread through the row.
    All three counts come from one skew-safe running-sum pass.
    """
    is_user = (F.col("role") == "user").cast("int")
    is_assistant = F.coalesce(F.col("role") == "assistant", F.lit(False))
    label = (F.when(is_assistant & nonempty_array("tool_calls"), "THINK")
             .when(is_assistant, "END_TURN")
             .when(F.col("role") == "tool", "OBSERVE"))
    base = merged.select("*", label.alias("label"), is_assistant.alias("is_assistant"),
                         F.coalesce(call_names("tool_calls"), F.array().cast("array<string>")).alias("names"))
    return running_sums(base, ["thread_id"], ["seq"], seq_bucket("seq"), {
        "turn_no": is_user, "calls_cum": F.size("names"), "assistants_cum": is_assistant.cast("int")})


def label_steps(merged: DataFrame, max_steps: int = 8) -> DataFrame:
    """Turn number, step number, THINK/OBSERVE/END_TURN label and budget flag of every row.

    A row's step number is the thread's running assistant count minus that
    count where its turn began; the turn's starting count and whether the
    turn has a final answer come from one per-turn aggregate.
    """
    rows = materialize(annotate_steps(merged).select(
        "thread_id", "seq", "turn_no", "label", "assistants_cum", "is_assistant"))
    per_turn = rows.groupBy("thread_id", "turn_no").agg(
        F.max(F.coalesce(F.col("label") == "END_TURN", F.lit(False))).alias("turn_answered"),
        F.min(F.col("assistants_cum") - F.col("is_assistant").cast("long")).alias("turn_start"))
    step_no = (F.col("assistants_cum") - F.col("turn_start")).cast("long")
    return rows.join(per_turn, ["thread_id", "turn_no"], "inner").select(
        "thread_id", "seq", F.col("turn_no").cast("long"), step_no.alias("step_no"), "label",
        "turn_answered", (step_no > F.lit(max_steps)).alias("over_budget"))


def turns(merged: DataFrame) -> DataFrame:
    """One row per user turn with everything the turn-level reports need."""
    rows = annotate_steps(merged).filter(F.col("turn_no") >= 1)
    by_seq = F.sort_array(F.collect_list(F.when(F.size("names") > 0, F.struct("seq", "names"))))
    return rows.groupBy("thread_id", "turn_no").agg(
        F.min("seq").alias("user_seq"),
        F.min_by("ts", "seq").alias("user_ts"),
        F.max_by("content", "seq").alias("reply"),
        F.max_by("role", "seq").alias("last_role"),
        F.max_by("ts", "seq").alias("last_ts"),
        F.flatten(F.transform(by_seq, lambda x: x["names"])).alias("turn_tool_calls"),
        F.max("calls_cum").alias("calls_so_far"),
        F.count(F.when(F.col("role") == "assistant", 1)).alias("steps"),
        F.max(F.coalesce(F.col("label") == "END_TURN", F.lit(False))).alias("answered"),
    ).select("thread_id", F.col("turn_no").cast("long"), "user_seq", "user_ts",
             "reply", "last_role", "last_ts", "turn_tool_calls",
             F.col("calls_so_far").cast("long"), F.col("steps").cast("long"), "answered")
