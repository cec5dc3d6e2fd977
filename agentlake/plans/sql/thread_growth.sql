-- Per thread and UTC day: merged messages, named tool calls, and messages so far.
WITH merged AS (
  SELECT thread_id, min(seq) AS seq, arg_max_null(message_id, seq) AS message_id, arg_max_null(ts, seq) AS ts,
         arg_max_null(role, seq) AS role, arg_max_null(content, seq) AS content,
         arg_max_null(tool_call_id, seq) AS tool_call_id, arg_max_null(tool_calls, seq) AS tool_calls
  FROM messages WHERE message_id IS NOT NULL GROUP BY thread_id, message_id
  UNION ALL
  SELECT DISTINCT thread_id, seq, message_id, ts, role, content, tool_call_id, tool_calls
  FROM messages WHERE message_id IS NULL),
daily AS (
  SELECT thread_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
         sum(coalesce(len(list_filter(list_transform(tool_calls, lambda x: x.function.name),
                                      lambda n: n IS NOT NULL AND n <> '')), 0)) AS tool_calls
  FROM merged GROUP BY 1, 2)
SELECT thread_id, day, messages::BIGINT AS messages, tool_calls::BIGINT AS tool_calls,
       sum(messages) OVER (PARTITION BY thread_id ORDER BY day ROWS UNBOUNDED PRECEDING)::BIGINT AS messages_so_far
FROM daily
