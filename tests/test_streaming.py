"""Streaming jobs give the batch result for any split into files and after a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from agentlake.sources.tables import read_table
from tests.oracle import canon


def _split(src: str, name: str, dest: str, parts: int, prefix: str) -> list[str]:
    """Write the table as ``parts`` files in reverse row order, so later rows arrive first."""
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        lo = max(n - (i + 1) * step, 0)
        hi = n - i * step
        path = os.path.join(dest, f"{prefix}{i}-{name}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


@pytest.fixture()
def landing(sf001):
    root = tempfile.mkdtemp(prefix="landing-")
    first, later = os.path.join(root, "first"), os.path.join(root, "later")
    os.makedirs(first)
    os.makedirs(later)
    return root, first, later


def _stage(sf001, first, later, name):
    files = _split(os.path.join(sf001, f"{name}.parquet"), name, later, 4, "part")
    for p in files[:2]:
        os.rename(p, os.path.join(first, os.path.basename(p)))
    return files[2:]


def _arrive(paths, first):
    for p in paths:
        os.rename(p, os.path.join(first, os.path.basename(p)))


def test_ingest_splits_distinct_rows_into_clean_and_quarantine(spark, odd, landing):
    from agentlake.sources import ingest
    from agentlake.sources.tables import table_path
    root, _, _ = landing
    out = os.path.join(root, "ingest")
    clean = ingest.ingest_messages(spark, table_path(odd, "messages"), out)
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    raw = read_table(spark, odd, "messages").distinct()
    assert clean.count() + bad.count() == raw.count()
    assert clean.unionByName(bad.drop("reason")).distinct().count() == raw.count()
    first = canon(clean.collect())
    rerun = ingest.ingest_messages(spark, table_path(odd, "messages"), out)
    assert canon(rerun.collect()) == first


def test_ingest_payloads_keep_every_id_once(spark, odd, landing):
    from agentlake.sources import ingest
    from agentlake.sources.tables import table_path
    root, _, _ = landing
    out = os.path.join(root, "ingest_rpc")
    kept = ingest.ingest_rpc_payloads(spark, table_path(odd, "rpc_payloads"), out)
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    ids = [r.payload_id for r in kept.select("payload_id").collect()] + \
        [r.payload_id for r in bad.select("payload_id").collect()]
    expected = [r.payload_id for r in read_table(spark, odd, "rpc_payloads").select("payload_id").collect()]
    assert sorted(ids) == sorted(expected)
    assert bad.filter("body IS NULL OR reason IS NULL").count() == 0
