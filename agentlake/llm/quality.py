"""Quality classifier without hand labels.

Overlapping heuristic labellers vote good, bad or nothing on each document.
Expectation-maximisation over the counts of vote patterns of the whole corpus
estimates how each labeller votes on good and on bad documents. The resulting
posteriors are the labels that a hashed linear scorer learns from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlake.llm.linear import fit, word_features
from agentlake.llm.rules import measures
from agentlake.llm.samples import sample
from agentlake.llm.text_stats import text_counts
from agentlake.llm.words import blocks

#: Documents that the scorer learns from, at most.
SAMPLE_ROWS = 1_500
#: Labeller: (bad when, good when), over the measures of a text; neither means no vote.
LABELLERS = {
    "length": ("n_words < 20", "n_words >= 80"),
    "symbols": ("symbols_per_word > 0.3", "symbols_per_word < 0.05"),
    "symbol_share": ("n_symbols > 0.05 * word_chars", "n_symbols <= 0.01 * word_chars"),
    "repetition": ("repeated_word_share > 0.4", "repeated_word_share < 0.1"),
    "capitals": ("capital_share > 0.4", "capital_share < 0.15"),
    "marks": ("marks_per_word > 0.7", "marks_per_word < 0.4"),
    "variety": ("distinct_word_share < 0.2", "distinct_word_share > 0.4"),
    "word_size": ("mean_word_chars > 12 or mean_word_chars < 2.5", "mean_word_chars between 3.5 and 8"),
    "repeated_lines": ("repeated_line_share > 0.3", None),
}
BAD, GOOD, NONE = 0, 1, 2


def votes() -> dict[str, Column]:
    """One column per labeller: 0 bad, 1 good, 2 no vote."""
    vote = lambda bad, good: F.when(F.expr(bad), BAD).when(F.expr(good) if good else F.lit(False), GOOD).otherwise(NONE)
    return {f"vote_{name}": vote(*tests) for name, tests in LABELLERS.items()}


def estimate_labellers(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """EM on vote patterns: (log prior of bad and good, log probability by labeller, class and vote).

    Starts from the belief that a bad vote is rarely wrong while a good vote only
    says that one fault is absent; one row is added to every cell so that no
    probability is zero.
    """
    belief = 1 / (1 + np.exp(4.0 * (patterns == BAD).sum(1) - 2))
    for _ in range(steps):
        weight = np.stack([(1 - belief) * counts, belief * counts])
        table = np.stack([[np.bincount(column, w, 3) + 1 for w in weight] for column in patterns.T])
        table = np.log(table / table.sum(2, keepdims=True))
        prior = np.log((weight.sum(1) + 1) / (weight.sum() + 2))
        odds = prior[1] - prior[0] + sum(table[j, 1, v] - table[j, 0, v] for j, v in enumerate(patterns.T))
        belief = 1 / (1 + np.exp(-odds))
    return prior, table


def posterior(voted: DataFrame) -> Column:
    """Probability that a document is good given its votes, as a column expression."""
    names = list(votes())
    found = voted.groupBy(*names).count().toPandas().sort_values(names)
    if found.empty:
        return F.lit(0.5)
    prior, table = estimate_labellers(found[names].to_numpy(), found["count"].to_numpy())
    weight = lambda j, name: reduce(lambda case, v: case.when(F.col(name) == v, float(table[j, 1, v] - table[j, 0, v])), (GOOD, NONE),
                                    F.when(F.col(name) == BAD, float(table[j, 1, BAD] - table[j, 0, BAD])))
    odds = reduce(lambda a, b: a + b, [weight(j, name) for j, name in enumerate(names)], F.lit(float(prior[1] - prior[0])))
    return 1 / (1 + F.exp(-odds))


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, block in blocks(batches):
        text, bucket = word_features(block)
        order = np.argsort(text, kind="stable")
        cuts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=rows.num_rows))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([rows.column("good"), pa.ListArray.from_arrays(cuts, bucket[order])], ["good", "buckets"])


def score_quality(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, score of the text (0 to 1) and predicted (score >= 0.5).

    Null and empty texts have no features and get the scorer's base rate as score;
    the scorer learns from documents with an id, and where none has one, all scores are 0.5;
    with an empty table there is nothing to learn from and the result is empty.
    """
    voted = measures(text_counts(docs, ["doc_id"])).withColumns(votes())
    belief = posterior(voted)
    chosen = sample(docs.select("doc_id").where("doc_id is not null").distinct(), SAMPLE_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    targets = measures(text_counts(rows, ["doc_id", "text"])).withColumns(votes()).select(belief.alias("good"), "text")
    taught = targets.mapInArrow(_features, "good double, buckets array<int>").toPandas()
    taught = taught.sort_values("good", kind="stable", ignore_index=True)
    sizes = taught["buckets"].map(len).to_numpy(int)
    bucket = np.concatenate([np.zeros(0, int), *taught["buckets"]]).astype(int)
    model = docs.sparkSession.sparkContext.broadcast(fit(np.repeat(np.arange(len(taught)), sizes), bucket, taught["good"].to_numpy()))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            found = model.value.score(*word_features(block), rows.num_rows)
            yield pa.RecordBatch.from_pandas(pd.DataFrame({"score": found, "predicted": (found >= 0.5).astype(np.int32)}), preserve_index=False).add_column(0, "doc_id", rows.column("doc_id"))

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
