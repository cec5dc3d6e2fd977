-- Per-thread snapshot once both streams have arrived (same as the batch snapshot).
WITH merged AS (
  SELECT thread_id, min(seq) AS seq, arg_max_null(message_id, seq) AS message_id, arg_max_null(ts, seq) AS ts,
         arg_max_null(role, seq) AS role, arg_max_null(content, seq) AS content,
         arg_max_null(tool_call_id, seq) AS tool_call_id, arg_max_null(tool_calls, seq) AS tool_calls
  FROM messages WHERE message_id IS NOT NULL GROUP BY thread_id, message_id
  UNION ALL
  SELECT DISTINCT thread_id, seq, message_id, ts, role, content, tool_call_id, tool_calls
  FROM messages WHERE message_id IS NULL),
m AS (SELECT thread_id, count(*) AS messages, max(seq) AS last_seq, arg_max_null(role, seq) AS last_role,
             arg_max_null(content, seq) AS last_content, arg_max_null(ts, seq) AS last_ts FROM merged GROUP BY thread_id),
n AS (SELECT thread_id, count(DISTINCT seq) AS notes FROM memory_notes WHERE fact IS NOT NULL GROUP BY thread_id)
SELECT coalesce(m.thread_id, n.thread_id) AS thread_id, coalesce(m.messages, 0)::BIGINT AS messages,
       coalesce(n.notes, 0)::BIGINT AS notes, m.last_seq, m.last_role, m.last_content, m.last_ts
FROM m FULL OUTER JOIN n ON m.thread_id = n.thread_id
