-- Tool calls per UTC hour and function name over the merged message history.
WITH merged AS (
  SELECT thread_id, min(seq) AS seq, arg_max_null(message_id, seq) AS message_id, arg_max_null(ts, seq) AS ts,
         arg_max_null(role, seq) AS role, arg_max_null(content, seq) AS content,
         arg_max_null(tool_call_id, seq) AS tool_call_id, arg_max_null(tool_calls, seq) AS tool_calls
  FROM messages WHERE message_id IS NOT NULL GROUP BY thread_id, message_id
  UNION ALL
  SELECT DISTINCT thread_id, seq, message_id, ts, role, content, tool_call_id, tool_calls
  FROM messages WHERE message_id IS NULL),
calls AS (SELECT ts, unnest(tool_calls) AS c FROM merged WHERE tool_calls IS NOT NULL)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour_start, c.function.name AS tool_name,
       count(*)::BIGINT AS calls
FROM calls GROUP BY 1, 2
