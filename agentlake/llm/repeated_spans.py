"""Substring deduplication: remove every word that lies in a repeated run of words.

Hashing every run of the corpus would shuffle one row per word. Instead, short
anchors are hashed only where the position modulo ``PERIOD`` is in a difference
cover: any two positions then share an offset below ``PERIOD`` at which both are
in the cover, so two equal runs always share an aligned anchor. Anchors found
twice extend to the runs around them, and only those runs are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlake.llm.text_stats import covered, per_text
from agentlake.llm.words import BYTE_CODES, Words, blocks, span_hashes

#: Every number below PERIOD is a difference of two members of COVER modulo PERIOD.
PERIOD = 21
COVER = [0, 1, 4, 14, 16]
IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _rows(schema: list[str], *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema)


def _combined(key: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine equal keys before the shuffle: (key, copies) for each row.

    The first row of a repeated key carries it with the number of copies. The
    others are known to be repeated, so they go out with two copies under their
    document's number, which spreads a very frequent key over all tasks.
    """
    _, first, where, copies = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    copies = copies[where]
    known = np.ones(len(key), bool)
    known[first] = False
    return np.where(known, owner, key.view(np.int64)), copies.astype(np.int32)


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key has two or more copies in total."""
    total = F.sum("copies").over(Window.partitionBy(key))
    return rows.withColumn("total", total).where("total > 1").drop("total", "copies", key)


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, number, at, copies) for the cover positions of every text of at least ``window`` words."""
    size = window - PERIOD + 1
    names = ["anchor", "number", "at", "copies"]

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            text, at, key = block.sequences(size)
            taken = IN_COVER[at % PERIOD] & (block.counts[text] >= window)
            number = rows.column("number").to_numpy()[text[taken]]
            key, copies = _combined(key[taken], number)
            yield _rows(names, key, number, at[taken].astype(np.int32), copies)

    return docs.mapInArrow(hashed, "anchor bigint, number bigint, at int, copies int")


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) for every value of a list column; null counts as empty."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False)


def _places(block: Words, at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Position in a text together with 32 bits of the text's hash: texts may share a doc_id."""
    whole = span_hashes(BYTE_CODES[block.data], block.offsets[:-1], block.offsets[1:])
    return ((whole[text] << np.uint64(32)) | at.astype(np.uint64)).view(np.int64)


def candidate_runs(docs: DataFrame, window: int) -> DataFrame:
    """(run, number, place, copies): full hashes of the runs around the repeated anchors in ``marks``."""
    names = ["run", "number", "place", "copies"]

    def extended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            owner, at = _lists(rows.column("marks"))
            inside = at < block.counts[owner]
            owner, at = owner[inside], at[inside]
            first, n = block.first[owner], block.first[-1] + 1
            near = np.cumsum(np.bincount(first + np.maximum(at - PERIOD + 1, 0), minlength=n) - np.bincount(first + at + 1, minlength=n)) > 0
            text, start, key = block.sequences(window)
            taken = near[block.first[text] + start]
            text, start = text[taken], start[taken]
            number = rows.column("number").to_numpy()[text]
            key, copies = _combined(key[taken], number)
            yield _rows(names, key, number, _places(block, start, text), copies)

    return docs.mapInArrow(extended, "run bigint, number bigint, place bigint, copies int")


def numbered(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``number``, the id to join on; null ids share one, which the text's hash in a place tells apart."""
    return docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("number"))


def repeated_runs(docs: DataFrame, window: int = 35) -> DataFrame:
    """(number, places) for ``numbered`` documents: where runs of ``window`` words begin whose words also occur elsewhere."""
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    marks = repeated(anchors(docs, window), "anchor").groupBy("number").agg(F.collect_set("at").alias("marks"))
    runs = candidate_runs(docs.join(marks, "number"), window)
    return repeated(runs, "run").groupBy("number").agg(F.collect_list("place").alias("places"))


def remove_repeated(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text, the other words joined by one space.

    Runs are judged on the input, so every copy of a repeated run goes. Null and
    empty texts have no words; repeated rows count as copies of each other.
    """
    docs = numbered(docs)
    names = ["doc_id", "n_words", "n_removed", "kept_text"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            owner, place = _lists(rows.column("places"))
            at = place & 0xFFFFFFFF
            own = (at < block.counts[owner]) & (_places(block, at, owner) == place)
            gone = covered(block.first, owner[own], at[own], window)
            texts = []
            for t in range(rows.num_rows):
                kept = block.data[block.offsets[t]:block.offsets[t + 1]].tobytes().split()
                mask = gone[block.first[t]:block.first[t + 1]]
                texts.append(b" ".join(compress(kept, ~mask) if mask.any() else kept))
            yield _rows(names, rows.column("doc_id"), block.counts.astype(np.int64), per_text(gone, block.first),
                        pa.array(texts, pa.binary()).cast(pa.string()))

    return docs.join(repeated_runs(docs, window), "number", "left").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_text string")


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: word count, words removed as repeated, and a digest of the kept text."""
    return remove_repeated(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
