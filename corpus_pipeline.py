"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact, mix.

Each stage takes the documents that the stage before kept. ``run`` writes every
stage's result to the shared checkpoint folder and reads it again, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlake.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from agentlake.session import work_path
from agentlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model, into="__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced; ``n_chars`` follows the new text."""
    redacted = secrets.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents drawn for the mix, as redacted, with the words taken of each."""
    return mixing.draw_mix(docs).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data set folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
