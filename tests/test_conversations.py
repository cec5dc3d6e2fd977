"""Edge cases of the conversation operators, on rows built here.

The messages, tool calls and notes below are made up for the tests.
"""

import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from agentlake.operators import activity, compaction
from agentlake.operators import messages as msg
from agentlake.operators.ordered import running_sums, seq_bucket
from tests.helpers import call, messages


def test_merge_keeps_first_position_and_latest_content(spark):
    df = messages(spark, [
        ("t", 1, "user", "hello", None, None, "m1"),
        ("t", 5, "user", "hello again (edited)", None, None, "m1"),
        ("t", 2, "assistant", "hi", None, None, None),
        ("t", 2, "assistant", "hi", None, None, None),
        ("t", 3, "assistant", None, None, None, None),
    ])
    rows = {r.seq: r for r in msg.merge_messages(df).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].content == "hello again (edited)"
    assert rows[3].content is None


def test_merge_is_idempotent_and_incremental(spark):
    rows = [("t", i, "user", f"v{i}", None, None, f"m{i % 3}") for i in range(1, 10)]
    full = messages(spark, rows)
    once = msg.merge_messages(full, keep_version=True)
    twice = msg.merge_messages(once, keep_version=True)
    assert sorted(once.collect()) == sorted(twice.collect())
    first = msg.merge_messages(messages(spark, rows[:4]), keep_version=True)
    rest = messages(spark, rows[4:]).withColumn("version_seq", F.col("seq"))
    pieces = msg.merge_messages(first.unionByName(rest), keep_version=True)
    assert sorted(pieces.collect()) == sorted(once.collect())


def test_turn_responses_cumulative_tool_names(spark):
    df = messages(spark, [
        ("t", 1, "user", "q1"),
        ("t", 2, "assistant", "", None, [call("a1", "a"), call("b1", "b")]),
        ("t", 3, "tool", "ra", "a1"), ("t", 4, "tool", "rb", "b1"),
        ("t", 5, "assistant", "answer 1"),
        ("t", 6, "user", "q2"),
        ("t", 7, "assistant", "", None, [call("b2", "b"), call("x", "")]),
        ("t", 8, "tool", "rb2", "b2"),
        ("t", 9, "assistant", "answer 2", None, None, None, 100),
    ])
    turns = {r.turn_no: r for r in activity.turn_responses(df).collect()}
    assert turns[1].turn_tool_calls == ["a", "b"] and turns[1].calls_so_far == 2
    assert turns[2].turn_tool_calls == ["b"] and turns[2].calls_so_far == 3
    assert turns[2].reply == "answer 2" and turns[2].elapsed_ms == (100 - 6) * 1000


def test_label_steps_and_unanswered_turns(spark):
    df = messages(spark, [
        ("t", 0, None, "no role"),
        ("t", 1, "system", "s"),
        ("t", 2, "user", "q1"),
        ("t", 3, "assistant", "", None, [call("c1", "f")]),
        ("t", 4, "tool", "r", "c1"),
        ("t", 5, "assistant", "done", None, []),
        ("t", 6, "user", "q2"),
        ("t", 7, "assistant", "", None, [call("c2", "f")]),
        ("t", 8, "tool", "error: boom", "c2"),
    ])
    labels = {r.seq: r for r in msg.label_steps(df, max_steps=1).collect()}
    assert (labels[0].turn_no, labels[0].step_no, labels[0].label) == (0, 0, None)
    assert (labels[1].turn_no, labels[1].step_no, labels[1].label) == (0, 0, None)
    assert (labels[3].label, labels[4].label, labels[5].label) == ("THINK", "OBSERVE", "END_TURN")
    assert labels[5].step_no == 2 and labels[5].over_budget and labels[5].turn_answered
    assert not labels[8].turn_answered
    unanswered = activity.unanswered_turns(df).collect()
    assert [(r.turn_no, r.steps, r.last_role) for r in unanswered] == [(2, 1, "tool")]


def test_pairing_shows_unmatched_calls_and_results(spark):
    df = messages(spark, [
        ("t", 1, "assistant", "", None, [call("c1", "f"), call(None, "g"), call("c3", "h")]),
        ("t", 2, "tool", "r1", "c1"),
        ("t", 3, "tool", "orphan", "zz"),
        ("t", 4, "tool", "no id", None),
    ])
    pairs = sorted((r.status, str(r.call_id), str(r.tool_name)) for r in msg.pair_tool_results(df).collect())
    assert pairs == [("no_result", "None", "g"), ("no_result", "c3", "h"), ("orphan_result", "None", "None"),
                     ("orphan_result", "zz", "None"), ("paired", "c1", "f")]
    outcomes = {r.tool_name: r for r in msg.tool_outcomes_by_tool(df).collect()}
    assert outcomes["f"].paired == 1 and outcomes["h"].no_result == 1


def _fold(rows, threshold, keep):
    """The memory rule replayed one row at a time."""
    h, fires = 0, []
    for seq, role, has_calls in rows:
        if role == "system":
            continue
        h += 1
        if role == "assistant" and not has_calls and h >= threshold:
            fires.append((seq, h))
            h = keep + 1
    return fires


@pytest.mark.parametrize("threshold,keep,block", [(12, 4, 4096), (12, 4, 8), (5, 4, 3), (20, 2, 8), (3, 1, 5)])
def test_replay_compaction_matches_a_sequential_fold(spark, threshold, keep, block):
    rng = random.Random(7 + threshold + block)
    rows, expected = [], {}
    for t in range(6):
        thread = [(s, rng.choice(["user", "assistant", "assistant", "tool", "system", None]), rng.random() < 0.4)
                  for s in range(1, rng.randint(5, 120))]
        expected[f"t{t}"] = _fold(thread, threshold, keep)
        rows += [(f"t{t}", s, role, "x", None, [call("c", "f")] if calls else None) for s, role, calls in thread]
    got = {}
    for r in compaction.replay_compaction(messages(spark, rows), threshold, keep, block).collect():
        got.setdefault(r.thread_id, []).append((r.fire_no, r.seq, r.messages_before))
    for thread, fires in expected.items():
        assert sorted(got.get(thread, [])) == [(i + 1, s, h) for i, (s, h) in enumerate(fires)]


def test_running_sums_across_buckets_match_a_window(spark):
    rng = random.Random(3)
    data = [(rng.choice(["hot", "a", "b"]), s, rng.randint(0, 3)) for s in rng.sample(range(10_000), 2_000)]
    df = spark.createDataFrame(data, "g string, s long, v long")
    got = running_sums(df, ["g"], ["s"], seq_bucket("s", 64), {"cum": F.col("v")})
    w = Window.partitionBy("g").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.withColumn("cum", F.sum("v").over(w))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_rank_all_numbers_across_partitions(spark):
    from agentlake.operators.ordered import rank_all
    rng = random.Random(5)
    data = [(f"k{i}", rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(data, "k string, v long").repartition(7)
    got = rank_all(df, [F.desc("v"), F.asc("k")], "r")
    w = Window.orderBy(F.desc("v"), F.asc("k"))
    exp = df.withColumn("r", F.row_number().over(w).cast("long"))
    assert sorted(got.collect()) == sorted(exp.collect())
