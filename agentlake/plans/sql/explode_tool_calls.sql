-- One row per named tool call of the merged log.
WITH merged AS (
  SELECT thread_id, min(seq) AS seq, arg_max_null(message_id, seq) AS message_id, arg_max_null(ts, seq) AS ts,
         arg_max_null(role, seq) AS role, arg_max_null(content, seq) AS content,
         arg_max_null(tool_call_id, seq) AS tool_call_id, arg_max_null(tool_calls, seq) AS tool_calls
  FROM messages WHERE message_id IS NOT NULL GROUP BY thread_id, message_id
  UNION ALL
  SELECT DISTINCT thread_id, seq, message_id, ts, role, content, tool_call_id, tool_calls
  FROM messages WHERE message_id IS NULL),
calls AS (
  SELECT m.thread_id, m.seq, u.p::INTEGER AS call_pos, u.c.id AS call_id, u.c.function.name AS tool_name,
         u.c.function.arguments AS arguments
  FROM merged m, LATERAL (SELECT unnest(m.tool_calls) AS c, generate_subscripts(m.tool_calls, 1) AS p) u
  WHERE u.c.function.name IS NOT NULL AND u.c.function.name <> '')
SELECT * FROM calls
