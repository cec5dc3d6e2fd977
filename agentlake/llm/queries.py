"""Corpus jobs over a data set folder with documents, labels, pages and benchmark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlake.llm import (decontamination, hard_negatives, language, lexical_search, mixing, near_duplicates, pages, quality, repeated_spans,
                           rules, secrets, toxicity, url_rules)
from agentlake.sources.tables import read_table

#: Hosts and starts of paths, and whether their pages may be used.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with labels of one fold in five held out."""
    return toxicity.document_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from heuristic votes alone."""
    return quality.score_quality(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 or more words that occur elsewhere too."""
    return repeated_spans.span_report(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document, by fixed limits and learned rules."""
    return rules.quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with one fold in three held out from learning."""
    return language.document_languages(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.page_texts(read_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or with a few words changed."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document goes into a mix with weighted sources."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may be used, by its address."""
    index = url_rules.index_rules(spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), index).drop("url")


def hard_negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh label is shifted by one, as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(read_table(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the words of every benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
