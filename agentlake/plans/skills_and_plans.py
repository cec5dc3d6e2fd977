"""Jobs over skill documents, routing replies, task-plan events and model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlake.operators import model_calls, plan_log, skills
from agentlake.sources.tables import read_table


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return skills.parse_skill_metadata(read_table(spark, base_dir, "skill_files"))


def _routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return skills.extract_skill_route(read_table(spark, base_dir, "completions"))


def parse_skill_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per skill name: the name, its last folder and description, and its first position."""
    return _parsed(spark, base_dir).select("name", "dir", "description", "pos")


def skill_index(spark: SparkSession, base_dir: str, header: str = skills.INDEX_HEADER,
                footer: str = skills.INDEX_FOOTER) -> DataFrame:
    """The routing index: header, one '- name: description' line per skill in order, footer."""
    return skills.skill_index(_parsed(spark, base_dir), header, footer)


def extract_skill_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """call_id, request_id and the routed skill of every routing call."""
    return _routes(spark, base_dir)


def attach_skill(spark: SparkSession, base_dir: str, base: str = skills.DEFAULT_BASE,
                 header: str = skills.SKILL_HEADER) -> DataFrame:
    """Each routed request's system prompt, with the chosen skill's whole document appended."""
    routes = _routes(spark, base_dir).filter(F.col("request_id").isNotNull())
    return skills.attach_skill(routes, _parsed(spark, base_dir), base, header)


def skill_route_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each routed skill (null included) is chosen, and whether it is a known skill."""
    return skills.skill_route_distribution(_routes(spark, base_dir), _parsed(spark, base_dir))


def expand_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every write's items as numbered rows, each with status 'todo'."""
    return plan_log.expand_plans(read_table(spark, base_dir, "plan_events"))


def replay_plan_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final status of every item of every run's current plan."""
    return plan_log.replay_plan_updates(read_table(spark, base_dir, "plan_events"))


def render_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checklist text of each run's plan: 'mark idx. task' lines joined by LF."""
    return plan_log.render_plans(plan_log.replay_plan_updates(read_table(spark, base_dir, "plan_events")))


def plan_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: items done, doing and other, and whether every item is done."""
    events = read_table(spark, base_dir, "plan_events")
    return plan_log.plan_progress(plan_log.replay_plan_updates(events), events)


def token_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and purpose: calls, failures, calls reporting usage, and token sums as reported."""
    return model_calls.token_usage(read_table(spark, base_dir, "completions"))


def model_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, model and purpose: calls and what they cost at the prices in force."""
    return model_calls.model_spend(read_table(spark, base_dir, "completions"), read_table(spark, base_dir, "model_prices"))


def model_call_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: calls, failures, error rate, and mean and largest time of successful calls."""
    return model_calls.model_call_summary(read_table(spark, base_dir, "completions"))


def latency_percentiles_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: successful timed calls and approximate 50th, 95th and 99th percentile seconds."""
    return model_calls.latency_percentiles_by_model(read_table(spark, base_dir, "completions"))
