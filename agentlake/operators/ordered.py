"""Skew-safe ordered numbering and running totals.

A window ``partitionBy(thread_id).orderBy(seq)`` sends a whole thread to one
task.  Thread ``default`` (requests without a thread id) or one busy customer
can hold a large share of all rows, so such a window does not scale.  The
helpers here split every group into buckets of a monotone bucket expression
(for example ``seq div 65536``), number or sum rows inside each
``(group, bucket)`` window, and add the totals of earlier buckets, which come
from a small per-bucket aggregate.  No task ever holds more than one bucket of
one group, and the only whole-group window runs over one row per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlake.session import materialize

# Rows of one group that one window task may hold, as a bucket width in
# units of the ordering key (a dense key gives at most this many rows).
DEFAULT_BUCKET_WIDTH = 1 << 16


def seq_bucket(col: str | Column, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Bucket of an integer ordering key; monotone in the key."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("long")


def time_bucket(col: str | Column, width_seconds: int = 3600) -> Column:
    """Bucket of a timestamp ordering key; monotone in the key."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000)).cast("long")


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                 bucket: Column, sums: Mapping[str, Column]) -> DataFrame:
    """Add inclusive running sums of ``sums`` per ``group`` in ``order``.

    ``bucket`` must be non-decreasing in ``order`` within a group.  Every
    value in ``sums`` is a numeric column expression over ``df``; each output
    column holds the sum of that expression over the group's rows at or
    before the row (ties in ``order`` are broken arbitrarily, so ``order``
    should be unique within a group).  Null values count as 0; the
    ``group`` columns must not be null.

    A window over ``(group, bucket)`` yields the running sums inside each
    bucket.  Bucket totals (one row per bucket) come from an aggregate that
    reads only the summed columns; they are prefix-summed per group and
    joined back.
    """
    group = list(group)
    names = list(sums)
    base = df.withColumn("__bucket", bucket)
    for name in names:
        base = base.withColumn(f"__v_{name}", F.coalesce(sums[name].cast("long"), F.lit(0)))
    inside = Window.partitionBy(*group, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.select(
        "*",
        *[F.sum(f"__v_{n}").over(inside).alias(f"__loc_{n}") for n in names])
    totals = base.groupBy(*group, "__bucket").agg(*[F.sum(f"__v_{n}").alias(f"__tot_{n}") for n in names])
    earlier = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "__bucket",
        *[F.coalesce(F.sum(f"__tot_{n}").over(earlier), F.lit(0)).alias(f"__off_{n}") for n in names])
    out = local.join(offsets, [*group, "__bucket"], "inner")
    for n in names:
        out = out.withColumn(n, (F.col(f"__loc_{n}") + F.col(f"__off_{n}")).cast("long"))
    drop = ["__bucket"] + [f"__{k}_{n}" for n in names for k in ("v", "loc", "off")]
    return out.drop(*drop)


def row_numbers(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                bucket: Column, out: str) -> DataFrame:
    """Add a 1-based position per ``group`` in ``order`` (``order`` unique per group)."""
    return running_sums(df, group, order, bucket, {out: F.lit(1)})


def rank_all(df: DataFrame, order: Sequence[Column | str], out: str) -> DataFrame:
    """Add a 1-based global position in ``order`` without sending all rows to one task.

    The rows are range-partitioned and sorted by ``order``; a row's position
    is the number of rows in earlier partitions plus its place in its own
    partition.  Only one count per partition (a table bounded by the number
    of partitions) is broadcast.  The sorted rows are checkpointed first so
    that the counts and the numbering see the same partitioning.  ``order``
    should be unique; ties are numbered in an arbitrary order.
    """
    sorted_rows = materialize(df.orderBy(*order)
                              .withColumn("__pid", F.spark_partition_id())
                              .withColumn("__mid", F.monotonically_increasing_id()))
    counts = sorted_rows.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (sorted_rows.join(F.broadcast(offsets), "__pid")
            .withColumn(out, (F.col("__off") + local + 1).cast("long"))
            .drop("__pid", "__mid", "__off"))
