"""Ranked search for words: the best documents for each of many queries.

A document's score depends on its length only through a whole number m. Each task
indexes its documents in segments: documents with the same m form a stratum, and a
term's postings lie in order of stratum and frequency. The impact of a frequency is
computed once per stratum. For a query, the greatest frequencies of its terms bound
what a stratum can reach; strata are visited from the highest bound on, until no
other can enter the result.

Document frequencies and lengths are summed over the whole corpus first. Queries are
taken in blocks of a fixed size, and only postings of their terms are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlake.llm.ranking import best_of_groups
from agentlake.llm.words import LOWER, Words, blocks, utf8, words
from agentlake.session import work_path

#: Queries that are answered in one pass over the documents.
BLOCK = 2048
#: Postings in one segment of a task's index.
SEGMENT = 1 << 21
#: Strata that a query visits first.
FIRST_STRATA = 16
#: Share of document length in the normaliser, in percent.
LENGTH_SHARE = 90
#: Bytes of a term: digits, letters, and every character beyond ASCII.
TERM = np.zeros(256, bool)
TERM[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def terms(block: Words) -> Words:
    """The block's terms as words, A-Z made small."""
    return words(LOWER[np.where(TERM[block.data], block.data, 32)], block.offsets)


@dataclass
class Queries:
    """Terms of a block of queries: query ``q`` has the terms ``term[first[q]:first[q + 1]]``, numbers into the sorted ``hashes``."""

    hashes: np.ndarray
    term: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Queries:
        found = terms(words(*utf8(texts)))
        text = np.repeat(np.arange(len(texts)), found.counts)
        hashes, term = np.unique(found.hashes, return_inverse=True)
        once = np.unique(np.stack([text, term]), axis=1)
        return cls(hashes, once[1], np.searchsorted(once[0], np.arange(len(texts) + 1)))

    def postings(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, frequency) of the queries' terms in a block of texts."""
        at = np.minimum(np.searchsorted(self.hashes, found.hashes), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == found.hashes if len(self.hashes) else np.zeros(len(at), bool)
        text = np.repeat(np.arange(len(found.counts)), found.counts)[known]
        key, count = np.unique(text * max(len(self.hashes), 1) + at[known], return_counts=True)
        return key // max(len(self.hashes), 1), key % max(len(self.hashes), 1), count


@dataclass
class Statistics:
    """Documents with a term, their terms, and the weight of each query term."""

    documents: int
    length: int
    weight: np.ndarray


def statistics(docs: DataFrame, queries: Queries) -> Statistics:
    """Counts over the whole corpus; each task sends one row per query term that it met."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, total = np.zeros(len(shared.value.hashes), np.int64), np.zeros(2, np.int64)
        for _, block in blocks(batches):
            found = terms(block)
            total += (found.counts > 0).sum(), found.counts.sum()
            holding += np.bincount(shared.value.postings(found)[1], minlength=len(holding))
        met = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.concatenate([[-2, -1], met]), "n": np.concatenate([total, holding[met]])})

    sums = docs.select("text").mapInArrow(counted, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    n = np.zeros(len(queries.hashes) + 2, np.int64)
    n[sums.column("term").to_numpy() + 2] = sums.column("n").to_numpy()
    weight = np.floor(1000 * np.log((2 * n[0] + 2) / (2 * n[2:] + 1))).astype(np.int64)
    return Statistics(int(n[0]), int(n[1]), weight)


class Segment:
    """Postings of some documents, in order of term, stratum and frequency."""

    def __init__(self, number: np.ndarray, size: np.ndarray, postings: list[np.ndarray], known: Statistics) -> None:
        normaliser = 100 - LENGTH_SHARE + LENGTH_SHARE * size * known.documents // known.length
        values, stratum = np.unique(normaliser, return_inverse=True)
        doc, term, frequency = postings
        order = np.lexsort((frequency, stratum[doc], term))
        self.number, self.strata = number, len(values)
        self.doc, term, frequency = doc[order], term[order], frequency[order]
        self.stratum = stratum[self.doc]
        _, first, each = np.unique(np.stack([self.stratum, frequency]), axis=1, return_index=True, return_inverse=True)
        impact = 1_000_000_000 * frequency[first] // (1000 * frequency[first] + 8 * values[self.stratum[first]])
        self.gain = known.weight[term] * impact[each.ravel()]
        self.first = np.searchsorted(term, np.arange(len(known.weight) + 1))
        # A term's greatest gain in a stratum is that of its last posting there.
        self.last = np.flatnonzero(np.append((np.diff(term) != 0) | (np.diff(self.stratum) != 0), True)) if len(term) else np.zeros(0, np.int64)
        self.peak = np.searchsorted(self.last, self.first)

    def best(self, wanted: np.ndarray, k: int, strata: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of the ``k`` best documents for a query with the ``wanted`` terms; ``strata`` are visited first."""
        peaks = np.concatenate([self.last[self.peak[t]:self.peak[t + 1]] for t in wanted])
        bound = np.bincount(self.stratum[peaks], self.gain[peaks], self.strata)
        places = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in wanted])
        doc, score, open_ = np.zeros(0, np.int64), np.zeros(0, np.int64), bound > 0
        visit = np.zeros(self.strata, bool)
        visit[np.argsort(-bound)[:strata]] = True
        while (visit := visit & open_).any():
            open_ &= ~visit
            chosen = places[visit[self.stratum[places]]]
            met, at = np.unique(self.doc[chosen], return_inverse=True)
            total = np.zeros(len(met), np.int64)
            np.add.at(total, at, self.gain[chosen])
            doc, score = np.concatenate([doc, met[total > 0]]), np.concatenate([score, total[total > 0]])
            kept = best_of_groups(np.zeros(len(doc), np.int64), score, self.number[doc], k)
            doc, score = doc[kept], score[kept]
            visit = bound >= (score[-1] if len(score) == k else 0)
        return doc, score


def _answers(batches: Iterable[pa.RecordBatch], queries: Queries, known: Statistics, k: int, postings_held: int, strata: int) -> Iterator[pa.RecordBatch]:
    """The task's best documents for every query, segment by segment."""
    waiting, held = [], 0

    def answered() -> Iterator[pa.RecordBatch]:
        number, size = (np.concatenate([part[i] for part in waiting]) for i in range(2))
        shift = np.cumsum([0] + [len(part[0]) for part in waiting])
        postings = [np.concatenate([part[2] + before for part, before in zip(waiting, shift)]), *(np.concatenate([part[i] for part in waiting]) for i in (3, 4))]
        segment = Segment(number, size, postings, known)
        for query in range(len(queries.first) - 1):
            wanted = queries.term[queries.first[query]:queries.first[query + 1]]
            if len(wanted):
                doc, score = segment.best(wanted, k, strata)
                yield pa.RecordBatch.from_pydict({"query": np.full(len(doc), query), "doc_id": number[doc], "score": score})

    for rows, block in blocks(batches):
        found = terms(block)
        waiting.append((rows.column("doc_id").to_numpy(), found.counts, *queries.postings(found)))
        held += len(waiting[-1][2])
        if held >= postings_held:
            yield from answered()
            waiting, held = [], 0
    if held:
        yield from answered()


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for the text of each item.

    Equal scores rank by ascending doc_id; documents without an id come last. Items
    without a term, or whose terms no document holds, have no rows. Of several items
    with one id, the one with the smallest text counts.
    """
    spark = docs.sparkSession
    last = np.iinfo(np.int64).max
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(last)).alias("doc_id"), "text")
    items = items.groupBy("item_id").agg(F.min("text").alias("text"))
    parts = -(-items.count() // BLOCK)
    path = work_path(spark, "lexical_search")
    for part in range(max(parts, 1)):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(max(parts, 1))) == part).toArrow().combine_chunks()
        queries = Queries.of(block.column("text").combine_chunks() if block.num_rows else pa.array([], pa.string()))
        shared = spark.sparkContext.broadcast((queries, statistics(docs, queries)))
        best = docs.mapInArrow(lambda batches: _answers(batches, *shared.value, k, SEGMENT, FIRST_STRATA), "query bigint, doc_id bigint, score bigint")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame(pa.table({"query": np.arange(block.num_rows), "item_id": block.column("item_id")}))
        best.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "query").select(
            "item_id", "rank", F.when(F.col("doc_id") < last, F.col("doc_id")).alias("doc_id"), "score").write.mode("append").parquet(path)
        shared.destroy()
    return spark.read.parquet(path)
