-- Every stored thread read back in seq order with its 1-based position.
WITH merged AS (
  SELECT thread_id, min(seq) AS seq, arg_max_null(message_id, seq) AS message_id, arg_max_null(ts, seq) AS ts,
         arg_max_null(role, seq) AS role, arg_max_null(content, seq) AS content,
         arg_max_null(tool_call_id, seq) AS tool_call_id, arg_max_null(tool_calls, seq) AS tool_calls
  FROM messages WHERE message_id IS NOT NULL GROUP BY thread_id, message_id
  UNION ALL
  SELECT DISTINCT thread_id, seq, message_id, ts, role, content, tool_call_id, tool_calls
  FROM messages WHERE message_id IS NULL)
SELECT thread_id, row_number() OVER (PARTITION BY thread_id ORDER BY seq)::BIGINT AS pos, seq, role, content,
       tool_call_id, tool_calls
FROM merged
