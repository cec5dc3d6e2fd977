"""Jobs that save thread histories and read them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from agentlake.operators.messages import MESSAGE_COLUMNS, merge_messages
from agentlake.session import work_path
from agentlake.sources import thread_store
from agentlake.sources.tables import read_table


def store_threads(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Write every thread's merged history to the store and report what each thread holds."""
    target = store or work_path(spark, "thread_store")
    merged = merge_messages(read_table(spark, base_dir, "messages")).select(*MESSAGE_COLUMNS)
    thread_store.write_store(merged, target)
    stored = spark.read.parquet(target)
    written = merged.select("thread_id").distinct()
    return thread_store.thread_summary(stored.join(written, "thread_id", "left_semi"))


def load_thread(spark: SparkSession, base_dir: str, threads: Sequence[str] | None = None,
                store: str | None = None) -> DataFrame:
    """Read chosen threads back from the store in conversation order.

    Without ``store``, the history of the data set is first written to a
    fresh store, so the job can run on its own.
    """
    if store is None:
        store = work_path(spark, "thread_store")
        merged = merge_messages(read_table(spark, base_dir, "messages")).select(*MESSAGE_COLUMNS)
        thread_store.write_store(merged, store)
    return thread_store.load_thread(spark, store, threads)
