"""Session construction and the shared work folder.

Jobs that must cut lineage or keep a store (thread store, streaming
checkpoints, materialised model output) write under the folder that the
cluster names in ``spark.checkpoint.dir``.  When that setting is absent (a
laptop or a test), a private folder is created once and registered as the
checkpoint dir, so later calls agree on it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "agentlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be named by ``spark.checkpoint.dir`` (shared storage
    that survives the loss of any executor).  Only a local-mode session
    without that setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="agentlake-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; these jobs keep state there")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the checkpoint folder; a fresh leaf per call unless ``unique`` is False."""
    root = checkpoint_root(spark)
    leaf = list(parts)
    if unique:
        leaf.append(uuid.uuid4().hex)
    return "/".join([root.rstrip("/")] + leaf)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder now and return a DataFrame reading it back.

    Used to cut lineage and to pin results that must not be recomputed
    (model output, a partitioning that two branches must agree on).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
