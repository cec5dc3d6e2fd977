"""Reports over logged model calls: token use, cost, failures and call time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlake.functions.text import utc_date


def token_usage(completions: DataFrame, by: Sequence[str] = ("model", "purpose")) -> DataFrame:
    """Per ``by`` key (default model and purpose): calls, failures, calls reporting usage, token sums.

    Totals are summed as reported, not recomputed from their parts.
    """
    def total(col: str):
        return F.coalesce(F.sum(col), F.lit(0)).cast("long").alias(col)

    return completions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("error").alias("failed"),
        F.count("total_tokens").alias("with_usage"),
        total("prompt_tokens"), total("completion_tokens"), total("total_tokens"))


def _timed(completions: DataFrame) -> DataFrame:
    return completions.filter(F.col("error").isNull() & F.col("seconds").isNotNull())


def model_call_summary(completions: DataFrame) -> DataFrame:
    """Per model: calls, failures, error rate, and mean and largest time of successful calls."""
    ok = F.col("error").isNull() & F.col("seconds").isNotNull()
    return completions.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("error").alias("failed"),
        F.avg(F.when(ok, F.col("seconds"))).alias("avg_seconds"),
        F.max(F.when(ok, F.col("seconds"))).alias("max_seconds"),
    ).select("model", "calls", "failed", (F.col("failed") / F.col("calls")).alias("error_rate"),
             "avg_seconds", "max_seconds")


def latency_percentiles_by_model(completions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per model: successful timed calls and approximate 50th, 95th and 99th percentile seconds."""
    return _timed(completions).groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    ).select("model", "calls", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
             F.col("_p")[2].alias("p99"))


def model_spend(completions: DataFrame, prices: DataFrame) -> DataFrame:
    """Per UTC month, model and purpose: calls, how many have a price, and what those cost.

    A call costs its tokens at the model's latest price from before or at its
    start. Calls without token counts are ``unmetered``; others without a price
    row, or with a null price in it, are ``unpriced``. Costs are exact decimals.
    """
    start = F.col("valid_from")
    periods = prices.dropDuplicates(["model", "valid_from"]).select(
        F.col("model").alias("priced_model"), start,
        F.lead(start).over(Window.partitionBy("model").orderBy(start)).alias("valid_until"), "prompt_price", "completion_price")
    in_force = ((F.col("model") == F.col("priced_model")) & (F.col("started_at") >= start)
                & (F.col("valid_until").isNull() | (F.col("started_at") < F.col("valid_until"))))
    metered = F.col("prompt_tokens").isNotNull() & F.col("completion_tokens").isNotNull()
    cost = F.col("prompt_tokens") * F.col("prompt_price") + F.col("completion_tokens") * F.col("completion_price")
    calls = completions.join(periods, in_force, "left")
    return calls.groupBy(F.trunc(utc_date("started_at"), "month").alias("month"), "model", "purpose").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(cost).alias("priced"),
        F.count(F.when(metered & cost.isNull(), 1)).alias("unpriced"),
        F.count(F.when(~metered, 1)).alias("unmetered"),
        F.coalesce(F.sum(cost), F.lit(0)).cast("decimal(38,9)").alias("cost"))
