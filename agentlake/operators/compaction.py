"""History compaction: where the memory rule fires, and compacting long threads.

The memory rule counts the messages of a thread's history (system rows are
not part of it).  After every final answer -- an assistant row without tool
calls -- it checks the count; at ``threshold`` or more it replaces the
history by one summary plus the last ``keep`` messages, so the count drops to
``keep + 1``.

Replaying the rule is a fold, but its state is small: with ``c`` the 1-based
history position of a row, the first firing is the first answer with
``c >= threshold`` and each next one is the first answer with
``c >= previous + gap`` (``gap = threshold - keep - 1``).  So the state is
"no firing yet" or "the next eligible position", and at the start of a block
of positions ``[L, L + W)`` only ``gap + 1`` states can occur: no firing yet,
or a next eligible position of ``L, L + 1, ..., L + gap - 1`` (earlier ones
behave like ``L``).

The replay therefore runs in three distributed steps:

1. per ``(thread, block)`` -- at most ``W`` answers -- a built-in ``aggregate``
   folds the block's answers once for each possible entry state, giving the
   firings and the exit state of each;
2. the entry state of every block follows from the previous block's exit by
   pointer doubling over the blocks (``log2`` of the number of blocks in the
   longest thread, on a table of one row per block);
3. each block keeps the firings of its actual entry state; firings are
   numbered with the skew-safe running count and joined to their
   predecessor for the message count.

No step collects a thread into one task, however long the thread is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlake.functions.text import nonempty_array
from agentlake.operators.ordered import row_numbers, running_sums, seq_bucket
from agentlake.session import materialize

THRESHOLD = 12
KEEP = 4
# History positions per block folded in one task.
BLOCK = 4096

FIRE_TYPE = "array<struct<c:bigint,seq:bigint>>"


def history_positions(merged: DataFrame) -> DataFrame:
    """Non-system rows with their history position ``c`` and whether they are final answers."""
    rows = merged.filter(F.col("role").isNull() | (F.col("role") != "system")).select(
        "thread_id", "seq",
        F.coalesce((F.col("role") == "assistant") & ~nonempty_array("tool_calls"), F.lit(False)).alias("is_answer"))
    return running_sums(rows, ["thread_id"], ["seq"], seq_bucket("seq"), {"c": F.lit(1)})


def _block_folds(answers: DataFrame, threshold: int, gap: int, block: int) -> DataFrame:
    """Per (thread, block): for every entry state, the firings inside and the exit position.

    State ``gap`` means "no firing yet" (next eligible position ``threshold``);
    state ``j < gap`` means "next eligible position is block start + j".
    ``runs[s].e`` is the next eligible position after the block, or null while
    no firing has happened; ``runs[s].f`` are the firings inside the block.
    """
    per_block = answers.groupBy("thread_id", "b").agg(
        F.sort_array(F.collect_list(F.struct("c", "seq"))).alias("ans"))
    start = F.col("b") * F.lit(block) + F.lit(1)

    def fold(state):
        entry = F.when(state == gap, F.lit(threshold).cast("long")).otherwise(start + state)
        begin = F.struct(entry.alias("e"), F.array().cast(FIRE_TYPE).alias("f"))

        def step(acc, a):
            return F.when(a["c"] >= acc["e"],
                          F.struct((a["c"] + F.lit(gap)).alias("e"), F.array_append(acc["f"], a).alias("f"))
                          ).otherwise(acc)

        out = F.aggregate(F.col("ans"), begin, step)
        no_fire_yet = (state == gap) & (F.size(out["f"]) == 0)
        exit_e = F.when(no_fire_yet, F.lit(None).cast("long")).otherwise(out["e"])
        return F.struct(exit_e.alias("e"), out["f"].alias("f"))

    return per_block.select("thread_id", "b", F.transform(F.sequence(F.lit(0), F.lit(gap)), fold).alias("runs"))


def replay_compaction(merged: DataFrame, threshold: int = THRESHOLD, keep: int = KEEP,
                      block: int = BLOCK) -> DataFrame:
    """Every point where the memory rule would compact, per thread, in order."""
    gap = max(threshold - keep - 1, 1)
    block = max(block, gap)
    answers = history_positions(merged).filter("is_answer").select(
        "thread_id", "c", "seq", F.floor((F.col("c") - 1) / F.lit(block)).cast("long").alias("b"))
    folds = materialize(row_numbers(_block_folds(answers, threshold, gap, block), ["thread_id"], ["b"],
                                    seq_bucket("b"), "k"))

    # g[s]: the entry state of the next block with answers, given entry state s of this one.
    nxt = folds.select("thread_id", (F.col("k") - 1).alias("k"), F.col("b").alias("next_b"))
    next_start = F.col("next_b") * F.lit(block) + F.lit(1)

    def to_next_state(run):
        return F.when(run["e"].isNull(), F.lit(gap)).otherwise(
            F.greatest(F.least(run["e"] - next_start, F.lit(gap - 1)), F.lit(0))).cast("int")

    jumps = materialize(folds.join(nxt, ["thread_id", "k"], "inner").select(
        "thread_id", "k", (F.col("k") + 1).alias("to"), F.transform("runs", to_next_state).alias("g")))

    # The first block of a thread starts with "no firing yet"; each round doubles the reach.
    known = materialize(folds.filter(F.col("k") == 1).select("thread_id", "k", F.lit(gap).alias("s")))
    reach = 1
    while True:
        new = (known.join(jumps, ["thread_id", "k"], "inner")
               .select("thread_id", F.col("to").alias("k"), F.element_at("g", F.col("s") + 1).alias("s")))
        known = materialize(known.unionByName(new))
        if known.filter(F.col("k") > reach).isEmpty():
            break
        jumps = materialize(jumps.alias("x").join(
            jumps.alias("y"), (F.col("x.thread_id") == F.col("y.thread_id")) & (F.col("x.to") == F.col("y.k")),
            "inner").select(F.col("x.thread_id").alias("thread_id"), F.col("x.k").alias("k"),
                            F.col("y.to").alias("to"),
                            F.transform(F.col("x.g"), lambda s: F.element_at(F.col("y.g"), s + 1)).alias("g")))
        reach *= 2

    fires = (folds.join(known, ["thread_id", "k"], "inner")
             .select("thread_id", F.explode(F.element_at("runs", F.col("s") + 1)["f"]).alias("fire"))
             .select("thread_id", F.col("fire.c").alias("c"), F.col("fire.seq").alias("seq")))
    numbered = row_numbers(fires, ["thread_id"], ["c"], seq_bucket("c"), "fire_no")
    prev = numbered.select("thread_id", (F.col("fire_no") + 1).alias("fire_no"), F.col("c").alias("prev_c"))
    out = numbered.join(prev, ["thread_id", "fire_no"], "left")
    before = F.when(F.col("prev_c").isNull(), F.col("c")).otherwise(F.col("c") - F.col("prev_c") + keep + 1)
    return out.select("thread_id", F.col("fire_no").cast("int"), "seq", before.cast("long").alias("messages_before"),
                      F.lit(keep + 1).cast("long").alias("messages_after"))
