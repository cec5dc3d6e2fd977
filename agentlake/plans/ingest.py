"""Ingest jobs: raw capture files in, clean and quarantine tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agentlake.session import work_path
from agentlake.sources import ingest
from agentlake.sources.tables import table_path


def ingest_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw message files of a data set and return the clean message table."""
    return ingest.ingest_messages(spark, table_path(base_dir, "messages"),
                                  out_dir or work_path(spark, "ingest_messages"))


def ingest_rpc_payloads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the raw tool-server response files of a data set and return the decoded table."""
    return ingest.ingest_rpc_payloads(spark, table_path(base_dir, "rpc_payloads"),
                                      out_dir or work_path(spark, "ingest_rpc_payloads"))
