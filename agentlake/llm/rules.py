"""Quality rules: a decision list of threshold conjunctions, learned by sequential covering.

Each rule is grown on two thirds of the labelled rows (add the condition with
the largest information gain until no good rows are covered), pruned on the
rest (drop final conditions while precision does not fall), and its rows are
removed before the next rule is learned. The list becomes one ordered
``CASE WHEN`` expression, so applying it needs no Python and anyone can read it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlake.llm.samples import sample
from agentlake.llm.text_stats import text_counts

#: Labelled rows that a list is learned from, at most.
SAMPLE_ROWS = 20_000
MAX_RULES = 12
MAX_CONDITIONS = 4
MIN_PRECISION = 0.9
MIN_ROWS = 5
#: Rules rejected for low precision (each on a new split) before learning stops.
MAX_FAILURES = 4
CUTS = 64

Condition = tuple[str, str, float]
Rule = list[Condition]

#: Measures that rules may test, as SQL over the counts of a text.
MEASURES = {
    "n_words": "n_words",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
}


def _holds(values: dict[str, np.ndarray], rule: Rule) -> np.ndarray:
    parts = [values[name] >= at if sign == ">=" else values[name] < at for name, sign, at in rule]
    return np.logical_and.reduce(parts)


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    rule: Rule = []
    inside = np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and (~bad & inside).any():
        before = np.log2(max(bad[inside].mean(), 1e-9))
        best, gain = None, 1e-6
        for name, column in values.items():
            order = np.sort(column[inside])
            cuts = np.unique(order[np.linspace(0, len(order) - 1, CUTS).astype(int)])
            place = np.searchsorted(cuts, column[inside], side="right")
            hits = np.bincount(place[bad[inside]], minlength=len(cuts) + 1)
            rows = np.bincount(place, minlength=len(cuts) + 1)
            for sign, got, seen in ((">=", hits[::-1].cumsum()[::-1][1:], rows[::-1].cumsum()[::-1][1:]),
                                    ("<", hits.cumsum()[:-1], rows.cumsum()[:-1])):
                worth = np.where(got > 0, got * (np.log2(np.maximum(got, 1e-9) / np.maximum(seen, 1)) - before), 0)
                at = int(np.argmax(worth))
                if worth[at] > gain and seen[at] >= MIN_ROWS:
                    best, gain = (name, sign, float(cuts[at])), worth[at]
        if best is None:
            break
        rule.append(best)
        inside &= _holds(values, [best])
    return rule


def _prune(values: dict[str, np.ndarray], bad: np.ndarray, rule: Rule) -> Rule:
    def worth(n: int) -> float:
        inside = _holds(values, rule[:n])
        return (2 * bad[inside].sum() - inside.sum()) / max(inside.sum(), 1)

    return rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))]


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, seed: int = 0) -> list[Rule]:
    """Ordered rules that mark bad rows; empty when nothing can be told apart."""
    rules: list[Rule] = []
    left = np.ones(len(rows), bool)
    rng = np.random.default_rng(seed)
    failures = 0
    while len(rules) < MAX_RULES and failures < MAX_FAILURES and bad[left].sum() >= MIN_ROWS:
        grow = left & (rng.random(len(rows)) < 2 / 3)
        take = lambda mask: {name: rows[name].to_numpy()[mask] for name in rows}
        rule = _grow(take(grow), bad[grow]) if bad[grow].any() else []
        if rule:
            rule = _prune(take(left & ~grow), bad[left & ~grow], rule)
        inside = left & _holds(take(slice(None)), rule) if rule else np.zeros(len(rows), bool)
        if inside.sum() < MIN_ROWS or bad[inside].mean() < MIN_PRECISION:
            failures += 1
            continue
        rules.append(rule)
        left &= ~inside
    return rules


def rule_expression(rules: list[Rule]) -> Column:
    """Number of the first rule that a row meets, from 1; null when none does."""
    tests = [reduce(lambda a, b: a & b, [F.col(n) >= at if sign == ">=" else F.col(n) < at for n, sign, at in rule]) for rule in rules]
    return F.coalesce(*[F.when(test, i) for i, test in enumerate(tests, 1)], F.lit(None).cast("int"))


def measures(counts: DataFrame) -> DataFrame:
    """Add the columns of ``MEASURES`` that the counts do not hold already."""
    return counts.withColumns({name: F.expr(sql) for name, sql in MEASURES.items() if name != sql})


def fit_rules(docs: DataFrame, labels: DataFrame, good: str = "quality") -> list[Rule]:
    """Learn from at most ``SAMPLE_ROWS`` labelled documents; rows without a label or id are left out."""
    known = sample(labels.where(F.col(good).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(good).alias("good")), SAMPLE_ROWS)
    rows = measures(text_counts(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), ["doc_id", "good"])).select("good", *MEASURES).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    return learn_rules(rows[list(MEASURES)].astype(float), rows["good"].to_numpy() == 0)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, whether it fails the fixed limits, and whether it is kept.

    The fixed limits reject texts under 50 words and texts with more than half
    of their words in repeated three-word windows; the learned list decides on
    the rest. Null and empty texts have zero counts and are rejected.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rule = rule_expression(fit_rules(docs, labels))
    return measures(text_counts(docs, ["doc_id"])).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"), rule.alias("rule"))
