"""Property tests: the merge laws and plan replay against a sequential model, on generated rows.

All rows are generated (made up) by the tests.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from agentlake.operators import messages as msg
from tests.helpers import messages

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# A message row: (thread, seq, message id or None, content); seqs are unique per thread.
message_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "default"]), st.integers(1, 40),
              st.sampled_from([None, "m1", "m2", "m3", "m4"]), st.sampled_from([None, "", "x", "y", "z"])),
    max_size=25).map(lambda rows: list({(t, s): (t, s, m, c) for t, s, m, c in rows}.values()))


def _df(spark, rows):
    return messages(spark, [(t, s, "user", c, None, None, m) for t, s, m, c in rows]) if rows else \
        messages(spark, [("a", 1, "user", "x")]).limit(0)


def _null_ids(df):
    from pyspark.sql import functions as F
    return df.withColumn("message_id", F.when(F.col("message_id").startswith("NULL"), None)
                         .otherwise(F.col("message_id")))


def _rows(spark, rows):
    # messages() fills a missing id with a made-up one; mark real nulls so they stay null.
    fixed = [(t, s, m if m is not None else f"NULL{t}{s}", c) for t, s, m, c in rows]
    return _null_ids(_df(spark, fixed))


@SETTINGS
@given(rows=message_rows, cut=st.integers(0, 25))
def test_merge_laws(spark, rows, cut):
    df = _rows(spark, rows)
    once = sorted(msg.merge_messages(df).collect())
    assert sorted(msg.merge_messages(msg.merge_messages(df)).collect()) == once
    assert sorted(msg.merge_messages(_rows(spark, list(reversed(rows)))).collect()) == once
    first = msg.merge_messages(_rows(spark, rows[:cut]), keep_version=True)
    rest = _rows(spark, rows[cut:])
    from pyspark.sql import functions as F
    pieces = msg.merge_messages(first.unionByName(rest.withColumn("version_seq", F.col("seq"))))
    assert sorted(pieces.collect()) == once
    # Brute force: per (thread, id) the first seq and the latest row's columns.
    expected = {}
    for t, s, m, c in rows:
        key = (t, m) if m is not None else (t, "#", s)
        lo, hi, content = expected.get(key, (s, s, c))
        if s >= hi:
            hi, content = s, c
        expected[key] = (min(lo, s), hi, content)
    assert sorted((r.thread_id, r.seq, r.content) for r in once) == sorted(
        (k[0], lo, c) for k, (lo, _hi, c) in expected.items())


plan_ops = st.lists(st.one_of(
    st.tuples(st.just("write"), st.lists(st.sampled_from(["a", "b", None]), max_size=4)),
    st.tuples(st.just("update"), st.one_of(st.none(), st.integers(-1, 5)),
              st.sampled_from(["todo", "doing", "done", "Done", "blocked", None]))),
    max_size=12)
