-- Per UTC day: active threads, user turns, named tool calls and unanswered turns.
WITH merged AS (
  SELECT thread_id, min(seq) AS seq, arg_max_null(message_id, seq) AS message_id, arg_max_null(ts, seq) AS ts,
         arg_max_null(role, seq) AS role, arg_max_null(content, seq) AS content,
         arg_max_null(tool_call_id, seq) AS tool_call_id, arg_max_null(tool_calls, seq) AS tool_calls
  FROM messages WHERE message_id IS NOT NULL GROUP BY thread_id, message_id
  UNION ALL
  SELECT DISTINCT thread_id, seq, message_id, ts, role, content, tool_call_id, tool_calls
  FROM messages WHERE message_id IS NULL),
r AS (SELECT *, sum(CASE WHEN role = 'user' THEN 1 ELSE 0 END) OVER (PARTITION BY thread_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS turn_no,
             coalesce(list_filter(list_transform(tool_calls, lambda x: x.function.name), lambda n: n IS NOT NULL AND n <> ''), []) AS names
      FROM merged),
s AS (SELECT *, sum(CASE WHEN role = 'assistant' THEN 1 ELSE 0 END) OVER (PARTITION BY thread_id, turn_no ORDER BY seq ROWS UNBOUNDED PRECEDING) AS step_no,
             sum(len(names)) OVER (PARTITION BY thread_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS calls_cum,
             CASE WHEN role = 'assistant' AND coalesce(len(tool_calls), 0) > 0 THEN 'THINK'
                  WHEN role = 'assistant' THEN 'END_TURN' WHEN role = 'tool' THEN 'OBSERVE' END AS label
      FROM r),
t AS (SELECT thread_id, turn_no, min(seq) AS user_seq, arg_min_null(ts, seq) AS user_ts,
             arg_max_null(content, seq) AS reply, arg_max_null(role, seq) AS last_role, arg_max_null(ts, seq) AS last_ts,
             flatten(list(names ORDER BY seq)) AS turn_tool_calls, max(calls_cum) AS calls_so_far,
             count(*) FILTER (WHERE role = 'assistant') AS steps, bool_or(coalesce(label = 'END_TURN', false)) AS answered
      FROM s WHERE turn_no >= 1 GROUP BY thread_id, turn_no)
SELECT CAST(user_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT thread_id)::BIGINT AS threads,
       count(*)::BIGINT AS turns, sum(len(turn_tool_calls))::BIGINT AS tool_calls,
       count(*) FILTER (WHERE NOT answered)::BIGINT AS unanswered
FROM t GROUP BY 1
