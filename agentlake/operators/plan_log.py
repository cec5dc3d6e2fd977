"""Task plans kept by an agent through its plan tools.

``todo_write(items)`` replaces a run's whole plan with items numbered from 1,
each ``todo``; ``todo_update(index, status)`` sets one item's status.  Only a
run's latest write and the updates after it matter, and each item takes the
status of its latest update, so the final plan is a join and a ``max_by``
aggregate -- no sequential replay is needed.  Index 0 is accepted as item 1
(a 0-based caller); other indexes outside ``1..n`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Checklist marks of the plan statuses; any other status renders as not started.
STATUS_MARKS = {"todo": "[ ]", "doing": "[~]", "done": "[x]"}
DEFAULT_MARK = "[ ]"


def distinct_events(events: DataFrame) -> DataFrame:
    """Exact duplicate rows count once (rows with the same run and seq are copies)."""
    return events.dropDuplicates(["run_id", "seq"])


def expand_plans(events: DataFrame) -> DataFrame:
    """Every write's items as numbered rows, each with status 'todo'."""
    writes = distinct_events(events).filter(F.col("op") == "write")
    return writes.select("run_id", F.col("seq").alias("write_seq"), F.posexplode("items").alias("p", "task")).select(
        "run_id", "write_seq", (F.col("p") + 1).cast("int").alias("idx"), "task", F.lit("todo").alias("status"))


def latest_writes(events: DataFrame) -> DataFrame:
    """Per run, its write with the largest seq: write_seq, thread_id, items, n."""
    writes = events.filter(F.col("op") == "write")
    return writes.groupBy("run_id").agg(
        F.max_by(F.struct("seq", "thread_id", "items"), "seq").alias("_w")).select(
        "run_id", F.col("_w.seq").alias("write_seq"), F.col("_w.thread_id").alias("thread_id"),
        F.col("_w.items").alias("items"), F.coalesce(F.size("_w.items"), F.lit(0)).alias("n"))


def replay_plan_updates(events: DataFrame) -> DataFrame:
    """Final status of every item of every run's current plan."""
    ev = distinct_events(events)
    current = latest_writes(ev)
    updates = ev.filter((F.col("op") == "update") & F.col("idx").isNotNull()).select(
        "run_id", "seq", "idx", "status")
    hits = updates.join(current.select("run_id", "write_seq", "n"), "run_id", "inner").filter(
        F.col("seq") > F.col("write_seq"))
    target = (F.when((F.col("idx") >= 1) & (F.col("idx") <= F.col("n")), F.col("idx"))
              .when((F.col("idx") == 0) & (F.col("n") >= 1), F.lit(1)))
    latest = (hits.select("run_id", "seq", "status", target.alias("idx")).filter(F.col("idx").isNotNull())
              .groupBy("run_id", "idx").agg(F.max_by(F.struct("status"), "seq").alias("_u")))
    items = current.select("run_id", F.posexplode("items").alias("p", "task")).select(
        "run_id", (F.col("p") + 1).cast("int").alias("idx"), "task")
    return items.join(latest, ["run_id", "idx"], "left").select(
        "run_id", "idx", "task",
        F.when(F.col("_u").isNull(), F.lit("todo")).otherwise(F.col("_u.status")).alias("status"))


def mark(status: str = "status"):
    """Checklist mark of a plan status; unknown and null statuses show as not started."""
    expr = F.lit(DEFAULT_MARK)
    for word, m in reversed(list(STATUS_MARKS.items())):
        expr = F.when(F.col(status) == word, F.lit(m)).otherwise(expr)
    return F.coalesce(expr, F.lit(DEFAULT_MARK))


def render_plans(items: DataFrame) -> DataFrame:
    """Checklist text of each run's plan: 'mark idx. task' lines joined by LF."""
    line = F.concat(mark("status"), F.lit(" "), F.col("idx").cast("string"), F.lit(". "),
                    F.coalesce(F.col("task"), F.lit("None")))
    return items.groupBy("run_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.col("idx"), line.alias("l")))),
                                 lambda x: x["l"]), "\n").alias("checklist"),
        F.count(F.lit(1)).alias("items"))


def plan_progress(items: DataFrame, events: DataFrame) -> DataFrame:
    """Per run: items done, doing and other, and whether every item is done."""
    per_run = items.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("status") == "done", 1)).alias("done"),
        F.count(F.when(F.col("status") == "doing", 1)).alias("doing"))
    threads = latest_writes(distinct_events(events)).select("run_id", "thread_id")
    return per_run.join(threads, "run_id", "left").select(
        "run_id", "thread_id", "items", "done", "doing",
        (F.col("items") - F.col("done") - F.col("doing")).alias("other"),
        (F.col("done") == F.col("items")).alias("all_done"))
