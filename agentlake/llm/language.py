"""Language identification by a linear-chain conditional random field over words.

Texts may switch language between words. Each word has features (letter
trigrams, which at its edges are prefixes and suffixes, and the word itself as
a learned lexicon entry); the chain learns how likely languages are to follow
each other; forward-backward gives every word a probability for each language.
A text's language is the one with the most letters, counted by probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlake.llm.samples import held_out, sample_by_label
from agentlake.llm.words import LETTER, Words, blocks, letter_runs

#: Documents of each language that the model learns from, at most.
SAMPLE_ROWS = 120
#: Words in one chain; longer texts are cut into several.
CHAIN = 64
BUCKETS = 1 << 16
UNKNOWN = "und"


@dataclass
class Chains:
    """Words of many texts with their feature buckets, laid out in rows of ``CHAIN`` words (-1: no word)."""

    grams: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    entry: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, block: Words) -> Chains:
        before, after = np.roll(block.data, 1), np.roll(block.data, -1)
        before[block.starts] = after[block.ends - 1] = 32
        code = (before.astype(np.uint64) << np.uint64(16)) | (block.data.astype(np.uint64) << np.uint64(8)) | after
        grams = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int32)
        counts = block.counts
        need = -(-counts // CHAIN)
        at = np.arange(counts.sum()) - np.repeat(block.first[:-1], counts)
        row = np.repeat(np.cumsum(need) - need, counts) + at // CHAIN
        rows = np.full((need.sum(), CHAIN), -1)
        rows[row, at % CHAIN] = np.arange(len(at))
        return cls(grams, block.starts, block.ends, (block.hashes % np.uint64(BUCKETS)).astype(np.int32), rows)


@dataclass
class Model:
    """Weights: ``grams`` and ``entries`` by language and bucket, ``moves`` from one language to the next."""

    names: list[str]
    grams: np.ndarray
    entries: np.ndarray
    moves: np.ndarray

    def evidence(self, chains: Chains) -> np.ndarray:
        """Score of each language for each word."""
        out = np.empty((len(chains.starts), len(self.names)), np.float32)
        for k in range(len(self.names)):
            total = np.zeros(len(chains.grams) + 1)
            np.cumsum(self.grams[k][chains.grams], out=total[1:])
            out[:, k] = total[chains.ends] - total[chains.starts] + self.entries[k][chains.entry]
        return out

    def forward_backward(self, evidence: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Messages along the chains: (forward, backward, local scores), each by place, language and chain."""
        there = (rows >= 0).T[:, None, :]
        local = np.where(there, evidence.T[:, rows.T].transpose(1, 0, 2), 0)
        local = np.exp(local - local.max(1, keepdims=True))
        move = np.exp(self.moves).astype(local.dtype)
        ahead, back = np.empty_like(local), np.ones_like(local)
        for t in range(CHAIN):
            ahead[t] = (move.T @ ahead[t - 1]) * local[t] if t else local[t]
            ahead[t] /= ahead[t].sum(0)
        for t in range(CHAIN - 2, -1, -1):
            step = move @ (local[t + 1] * back[t + 1])
            back[t] = np.where(there[t + 1], step / step.sum(0), 1)
        return ahead, back, local

    def marginals(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Probability of each language by language, chain and place."""
        both = ahead * back
        return (both / both.sum(1, keepdims=True)).transpose(1, 2, 0)

    def expected_moves(self, ahead: np.ndarray, back: np.ndarray, local: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each language is expected to follow each other."""
        move, later = np.exp(self.moves), local * back
        out = np.zeros_like(move)
        for t in range(CHAIN - 1):
            weight = (rows[:, t + 1] >= 0) / np.einsum("is,ij,js->s", ahead[t], move, later[t + 1], optimize=True)
            out += (ahead[t] * weight) @ later[t + 1].T * move
        return out


def fit(block: Words, language: np.ndarray, names: list[str], steps: int = 15, rate: float = 0.3, seed: int = 0) -> Model:
    """Learn from texts of known language; chains of different texts are spliced so that switches occur.

    Gradient steps on the likelihood of the labelled chains, scaled per weight.
    """
    chains, n = Chains.of(block), len(names)
    model = Model(names, np.zeros((n, BUCKETS)), np.zeros((n, BUCKETS)), np.zeros((n, n)))
    truth = np.repeat(language, block.counts)
    sizes = chains.ends - chains.starts
    inside = np.flatnonzero(LETTER[block.data])
    owner, grams = np.repeat(np.arange(len(sizes)), sizes), chains.grams[inside]
    rng = np.random.default_rng(seed)
    squares = [np.full_like(w, 1e-3) for w in (model.grams, model.entries, model.moves)]
    for _ in range(steps):
        other = chains.rows[rng.permutation(len(chains.rows))]
        rows = np.where(np.arange(CHAIN) < rng.integers(1, CHAIN, (len(other), 1)), chains.rows, other)
        rows = np.take_along_axis(rows, np.argsort(rows < 0, axis=1, kind="stable"), 1)
        there = rows >= 0
        ahead, back, local = model.forward_backward(model.evidence(chains), rows)
        marginal, pairs = model.marginals(ahead, back), model.expected_moves(ahead, back, local, rows)
        error = np.stack([np.bincount(rows[there], marginal[k][there] - (truth[rows[there]] == k), len(truth)) for k in range(n)])
        seen = truth[rows]
        np.subtract.at(pairs, (seen[:, :-1][there[:, 1:]], seen[:, 1:][there[:, 1:]]), 1)
        slopes = [np.stack([np.bincount(grams, e[owner], BUCKETS) for e in error]),
                  np.stack([np.bincount(chains.entry, e, BUCKETS) for e in error]), pairs]
        for weight, square, slope in zip((model.grams, model.entries, model.moves), squares, slopes, strict=True):
            square += slope ** 2
            weight -= rate * slope / np.sqrt(square)
    return model


def predict(model: Model, block: Words) -> np.ndarray:
    """Share of each text's letters in each language; zero for texts without letters."""
    block = letter_runs(block)
    chains, n = Chains.of(block), len(block.counts)
    if not len(chains.rows):
        return np.zeros((n, len(model.names)))
    marginal = model.marginals(*model.forward_backward(model.evidence(chains), chains.rows)[:2])
    there = chains.rows >= 0
    word = chains.rows[there]
    text = np.repeat(np.arange(n), block.counts)[word]
    sizes = (chains.ends - chains.starts)[word]
    mass = np.stack([np.bincount(text, marginal[k][there] * sizes, n) for k in range(len(model.names))], 1)
    return mass / np.maximum(mass.sum(1, keepdims=True), 1e-9)


def fit_languages(docs: DataFrame, label: str = "lang") -> Model | None:
    """Learn from at most ``SAMPLE_ROWS`` documents of each language; None when no language is known."""
    chosen = sample_by_label(docs, label, SAMPLE_ROWS)
    taught = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").orderBy("doc_id", "text").toArrow()
    names = sorted(set(taught.column(label).to_pylist()))
    if not names:
        return None
    language = np.array([names.index(x) for x in taught.column(label).to_pylist()])
    batch = taught.select(["text"]).combine_chunks().to_batches()
    (_, block), = blocks(batch, size=1 << 40)
    return fit(letter_runs(block), language, names)


def identify_languages(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (share of the text in that language).

    Texts that are null, empty or without a letter get ``und`` and score 0, as do
    all texts without a model. Other columns and repeated rows pass through.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.withColumns({"__share": F.lit(0.0), "__lang": F.lit("")}).schema

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.names)
        for rows, block in blocks(batches, text, size=1 << 19):
            share = predict(shared.value, block)
            best = share.argmax(1)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(share.max(1)), pa.array(names[best].tolist(), pa.string())], schema.names)

    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(label, schema).withColumns({
        "lang_pred": F.when(known, F.col("__lang")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("__share")).otherwise(0.0)}).drop("__share", "__lang")


def document_languages(docs: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score; held-out documents are never learned from."""
    out = held_out("doc_id", folds, fold)
    model = fit_languages(docs.where(~out).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", out.alias("held_out"), "lang_pred", "score")
