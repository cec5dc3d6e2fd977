"""Toxicity of whole texts: abusive terms, also misspelt, weighed by their context.

The lexicon holds a few common insults and stems mined from labelled documents.
Each hit counts for the evidence that its term gives, less inside quotation
marks or after a reporting word, more when the reader is addressed. A small
logistic model turns the summed evidence into a score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlake.llm.automaton import Lexicon, compile_lexicon
from agentlake.llm.samples import held_out, sample_by_label
from agentlake.llm.words import BYTE_CODES, LETTER, Words, blocks, letter_runs, span_hashes, words

#: Labelled documents of each class that the model learns from, at most.
SAMPLE_ROWS = 800
#: Terms used when the labels say nothing about them.
COMMON = ["asshole", "bastard", "clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "retard", "scum",
          "stupid", "trash", "worthless"]
COMMON_WEIGHT = 2.0
REPORTING = ["called", "calls", "dijo", "dit", "insult", "quote", "quoted", "said", "sagte", "says", "slur", "term", "word", "wrote"]
ADDRESS = ["du", "ihr", "tu", "usted", "vous", "you", "your", "you're"]
QUOTED, REPORTED, ADDRESSED = 0.25, 0.5, 1.25
#: Words before and after a hit in which quotation marks and cue words count.
CONTEXT = 8
STEM_BYTES = range(4, 12)
MAX_TERMS = 150
MIN_SUPPORT = 5
#: Whole words kept beside each stem, so that misspellings before the stem's end are found too.
STEM_WORDS = 2

KEPT = LETTER.copy()
KEPT[[*b"0123456789"]] = True


def _hashes(terms: list[str]) -> np.ndarray:
    data = " ".join(terms).encode()
    return words(np.frombuffer(data, np.uint8), np.array([0, len(data)])).hashes


@dataclass
class ToxicityModel:
    """Lexicon with the weight of each term, exact and misspelt, and the logistic model over summed evidence."""

    lexicon: Lexicon
    weights: np.ndarray
    misspelt_weights: np.ndarray
    slope: np.ndarray

    def evidence(self, block: Words) -> np.ndarray:
        """Summed evidence of each text, and that sum per hundred words, both as logarithms."""
        runs = letter_runs(block, KEPT)
        word, term, fuzzy = self.lexicon.find(runs)
        worth = np.where(fuzzy, self.misspelt_weights[term], self.weights[term]) * context(block, runs, word)
        text = np.searchsorted(runs.first, word, side="right") - 1
        total = np.bincount(text, worth, len(runs.counts)).clip(0)
        return np.stack([np.log1p(total), np.log1p(100 * total / np.maximum(runs.counts, 20))], 1)

    def score(self, block: Words) -> np.ndarray:
        return logistic(self.evidence(block), self.slope)


def context(block: Words, runs: Words, word: np.ndarray) -> np.ndarray:
    """Factor for each hit: quotation and reporting lower it, addressing the reader raises it."""
    text = np.searchsorted(runs.first, word, side="right") - 1
    low = np.maximum(word - CONTEXT, runs.first[text])
    high = np.minimum(word + CONTEXT, runs.first[text + 1] - 1)
    data = block.data
    after, third = np.append(data, 0)[1:], np.append(data, [0, 0])[2:]
    marks = np.flatnonzero((data == ord('"')) | (data == 0xC2) & ((after == 0xAB) | (after == 0xBB)) | (
        (data == 0xE2) & (after == 0x80) & (third >= 0x9C) & (third <= 0x9F)))
    edge = lambda at: np.searchsorted(marks, at)
    before = edge(runs.starts[word]) > edge(np.maximum(runs.starts[low] - 1, runs.offsets[text]))
    behind = edge(np.minimum(runs.ends[high] + 2, runs.offsets[text + 1])) > edge(runs.ends[word])
    near = word[:, None] + np.arange(-CONTEXT, CONTEXT + 1)
    hashes = runs.hashes[near.clip(0, max(len(runs.hashes) - 1, 0))]
    inside = (near >= low[:, None]) & (near <= high[:, None])
    reported = (np.isin(hashes[:, :CONTEXT], _hashes(REPORTING)) & inside[:, :CONTEXT]).any(1)
    addressed = (np.isin(hashes, _hashes(ADDRESS)) & inside).any(1)
    return np.where(before & behind, QUOTED, np.where(reported, REPORTED, np.where(addressed, ADDRESSED, 1.0)))


def logistic(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ slope[1:] + slope[0]).clip(-30, 30)))


def mine_stems(runs: Words, toxic: np.ndarray) -> list[str]:
    """Word beginnings that mark toxic texts, those that cover most texts first.

    A beginning grows while it keeps its toxic texts, so that "lose" becomes
    "loser"; longer beginnings of a chosen one are left out.
    """
    text = np.repeat(np.arange(len(toxic)), runs.counts)
    sizes = runs.ends - runs.starts
    found: dict[str, float] = {}
    for size in STEM_BYTES:
        whole = np.flatnonzero(sizes >= size)
        last = runs.starts[whole] + size
        whole = whole[(last == runs.ends[whole]) | ((runs.data[last.clip(max=len(runs.data) - 1)] & 0xC0) != 0x80)]
        key = span_hashes(BYTE_CODES[runs.data], runs.starts[whole], runs.starts[whole] + size)
        keys, first, where = np.unique(key, return_index=True, return_inverse=True)
        pairs = np.unique(where * len(toxic) + text[whole])
        hits = np.bincount(pairs // len(toxic), toxic[pairs % len(toxic)], len(keys))
        misses = np.bincount(pairs // len(toxic), ~toxic[pairs % len(toxic)], len(keys))
        good = (hits >= max(MIN_SUPPORT, 0.01 * toxic.sum())) & (hits * max((~toxic).sum(), 1) > 8 * (misses + 0.5) * max(toxic.sum(), 1))
        for i in np.flatnonzero(good):
            start = runs.starts[whole[first[i]]]
            found[bytes(runs.data[start:start + size]).decode(errors="replace")] = hits[i]
    stems: dict[str, float] = {}
    for term in sorted(found, key=lambda t: (len(t.encode()), t)):
        parent = next((p for p in stems if term.startswith(p)), None)
        if parent is None:
            stems[term] = found[term]
        elif found[term] >= 0.95 * stems[parent]:
            del stems[parent]
            stems[term] = found[term]
    return sorted(stems, key=lambda t: (-stems[t], t))[:MAX_TERMS]


def stem_words(runs: Words, toxic: np.ndarray, stems: list[str]) -> list[str]:
    """The most frequent words of toxic texts that begin with each stem."""
    word, term, fuzzy = compile_lexicon(stems).find(runs)
    chosen = ~fuzzy & toxic[np.searchsorted(runs.first, word, side="right") - 1]
    word, term = word[chosen], term[chosen]
    _, first, counts = np.unique(np.stack([term.astype(np.uint64), runs.hashes[word].astype(np.uint64)]), axis=1, return_index=True, return_counts=True)
    found: dict[int, list[tuple[int, str]]] = {}
    for at, n in zip(first, counts):
        spelt = bytes(runs.data[runs.starts[word[at]]:runs.ends[word[at]]]).decode(errors="replace")
        found.setdefault(int(term[at]), []).append((-int(n), spelt))
    return [spelt for i in sorted(found) for _, spelt in sorted(found[i])[:STEM_WORDS]]


def fit(block: Words, toxic: np.ndarray, rate: float) -> ToxicityModel:
    """Learn stems, term weights and the logistic model; ``rate`` is the share of toxic documents."""
    runs = letter_runs(block, KEPT)
    stems = mine_stems(runs, toxic)
    terms = list(dict.fromkeys(stems + COMMON + stem_words(runs, toxic, stems)))
    lexicon = compile_lexicon(terms)
    word, term, fuzzy = lexicon.find(runs)
    text = np.searchsorted(runs.first, word, side="right") - 1
    n_toxic, n_clean = max(toxic.sum(), 1), max((~toxic).sum(), 1)

    def weights(mask: np.ndarray, start: float) -> np.ndarray:
        pairs = np.unique(np.stack([term[mask], text[mask]]), axis=1)
        hits = np.bincount(pairs[0], toxic[pairs[1]], len(terms))
        misses = np.bincount(pairs[0], ~toxic[pairs[1]], len(terms))
        odds = np.log((hits / n_toxic + np.exp(start) / n_clean) / (misses / n_clean + 1 / n_clean))
        return np.maximum(odds, 0)

    model = ToxicityModel(lexicon, weights(~fuzzy, COMMON_WEIGHT), weights(fuzzy, COMMON_WEIGHT / 2), np.zeros(3))
    x = model.evidence(block)
    share = np.where(toxic, rate / n_toxic, (1 - rate) / n_clean) * len(toxic)
    design = np.column_stack([np.ones(len(x)), x])
    slope = np.array([-3.0, 1.0, 1.0])
    for _ in range(30):
        p = logistic(x, slope)
        slope = slope - np.linalg.solve((design * (share * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(3),
                                        design.T @ (share * (p - toxic)) + 0.1 * (slope - [-3.0, 1.0, 1.0]))
    model.slope = slope
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Learn from at most ``SAMPLE_ROWS`` documents of each class; without labels the common terms alone decide."""
    chosen = sample_by_label(labels, label, SAMPLE_ROWS)
    rates = {bool(row[0]): row[1] for row in labels.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    taught = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toArrow()
    batch = taught.combine_chunks().to_batches() or [pa.RecordBatch.from_pylist([{"text": "", label: 0}])]
    (rows, block), = blocks(batch, size=1 << 40)
    rate = rates.get(True, 0) / max(sum(rates.values()), 1)
    return fit(block, rows.column(label).to_numpy(zero_copy_only=False).astype(bool), min(max(rate, 0.01), 0.99))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add ``into``, from 0 to 1; null and empty texts score as texts without a hit. Other columns pass through."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.withColumn(into, F.lit(0.0)).schema
    place = schema.names.index(into)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, text):
            columns = rows.columns
            columns[place:place + 1] = [pa.array(shared.value.score(block))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(score, schema)


def document_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted; labels of held-out documents are never used."""
    model = fit_toxicity(docs, labels.where(~held_out("doc_id", folds, fold)))
    scored = score_toxicity(docs.select("doc_id", "text"), model, into="score")
    return scored.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
