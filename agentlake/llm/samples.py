"""Bounded samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text leaves ``fold`` when divided by ``folds``; false for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` rows, those with the smallest hash of ``key``: the same rows on every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)


def sample_by_label(rows: DataFrame, label: str, size: int, key: str = "doc_id") -> DataFrame:
    """``key`` and ``label`` of at most ``size`` rows for each label, one row per key; null keys and labels are left out."""
    known = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias(label))
    found = sorted(r[0] for r in known.select(label).distinct().collect())
    parts = [sample(known.where(F.col(label) == value), size, key) for value in found]
    return reduce(DataFrame.unionAll, parts) if parts else known.limit(0)
