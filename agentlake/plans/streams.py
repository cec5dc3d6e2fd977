"""Streaming jobs, re-exported next to the batch jobs they mirror."""

from agentlake.streaming.jobs import (
    stream_merge_messages,
    stream_plan_status,
    stream_thread_snapshot,
    tool_calls_per_hour_stream,
)

__all__ = ["stream_merge_messages", "stream_plan_status", "stream_thread_snapshot", "tool_calls_per_hour_stream"]
