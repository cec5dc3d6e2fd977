"""Named jobs and a command line to run them.

``python -m agentlake.jobs <job> <data_dir> [--show N] [--out PATH]`` runs one
job over a data set folder and prints or writes its result.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from agentlake.plans import business, conversations, ingest, skills_and_plans, stores, streams, tools

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "employee_roster": business.employee_roster,
    "workforce_totals": business.workforce_totals,
    "headcount_by_department": business.headcount_by_department,
    "headcount_breakdown": business.headcount_breakdown,
    "top_employees_by_project_value": business.top_employees_by_project_value,
    "largest_department": business.largest_department,
    "largest_department_members": business.largest_department_members,
    "employee_rollup": business.employee_rollup,
    "case_history": business.case_history,
    "hr_report": business.hr_report,
    "review_scores_by_department": business.review_scores_by_department,
    "table_inventory": business.table_inventory,
    "schema_context": business.schema_context,
    "relationship_violations": business.relationship_violations,
    "preview_table": business.preview_table,
    "merge_messages": conversations.merge_messages,
    "explode_tool_calls": conversations.explode_tool_calls,
    "pair_tool_results": conversations.pair_tool_results,
    "tool_outcomes_by_tool": conversations.tool_outcomes_by_tool,
    "thread_snapshot": conversations.thread_snapshot,
    "label_steps": conversations.label_steps,
    "turn_responses": conversations.turn_responses,
    "unanswered_turns": conversations.unanswered_turns,
    "daily_agent_activity": conversations.daily_agent_activity,
    "turn_elapsed_percentiles": conversations.turn_elapsed_percentiles,
    "approx_distinct_threads_by_tool": conversations.approx_distinct_threads_by_tool,
    "render_transcript": conversations.render_transcript,
    "assemble_context": conversations.assemble_context,
    "build_prompts": conversations.build_prompts,
    "seed_system_prompt": conversations.seed_system_prompt,
    "store_threads": stores.store_threads,
    "load_thread": stores.load_thread,
    "decode_rpc_payloads": tools.decode_rpc_payloads,
    "extract_tool_text": tools.extract_tool_text,
    "convert_tool_schemas": tools.convert_tool_schemas,
    "merge_tool_catalogs": tools.merge_tool_catalogs,
    "tools_per_server": tools.tools_per_server,
    "tool_name_conflicts": tools.tool_name_conflicts,
    "missing_required_tools": tools.missing_required_tools,
    "route_tool_calls": tools.route_tool_calls,
    "tool_outcomes_by_server": tools.tool_outcomes_by_server,
    "parse_call_arguments": tools.parse_call_arguments,
    "screen_call_arguments": tools.screen_call_arguments,
    "screen_model_sql": tools.screen_model_sql,
    "run_model_sql": tools.run_model_sql,
    "replay_compaction": conversations.replay_compaction,
    "tool_call_latency_by_tool": conversations.tool_call_latency_by_tool,
    "request_retries": conversations.request_retries,
    "thread_growth": conversations.thread_growth,
    "ingest_messages": ingest.ingest_messages,
    "ingest_rpc_payloads": ingest.ingest_rpc_payloads,
    "stream_merge_messages": streams.stream_merge_messages,
    "stream_thread_snapshot": streams.stream_thread_snapshot,
    "stream_plan_status": streams.stream_plan_status,
    "tool_calls_per_hour_stream": streams.tool_calls_per_hour_stream,
    "parse_skill_metadata": skills_and_plans.parse_skill_metadata,
    "skill_index": skills_and_plans.skill_index,
    "extract_skill_route": skills_and_plans.extract_skill_route,
    "attach_skill": skills_and_plans.attach_skill,
    "skill_route_distribution": skills_and_plans.skill_route_distribution,
    "expand_plans": skills_and_plans.expand_plans,
    "replay_plan_updates": skills_and_plans.replay_plan_updates,
    "render_plans": skills_and_plans.render_plans,
    "plan_progress": skills_and_plans.plan_progress,
    "token_usage": skills_and_plans.token_usage,
    "model_spend": skills_and_plans.model_spend,
    "call_schema_faults": tools.call_schema_faults,
    "check_query_procedure": conversations.check_query_procedure,
    "model_call_summary": skills_and_plans.model_call_summary,
    "latency_percentiles_by_model": skills_and_plans.latency_percentiles_by_model,
}


def main(argv: list[str] | None = None) -> None:
    """Run one job from the command line and print or write its result."""
    from agentlake.session import build_session

    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)
    spark = build_session()
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
