-- Model context per thread: system prompt with notes at pos 0, then the merged history.
WITH merged AS (
  SELECT thread_id, min(seq) AS seq, arg_max_null(message_id, seq) AS message_id, arg_max_null(ts, seq) AS ts,
         arg_max_null(role, seq) AS role, arg_max_null(content, seq) AS content,
         arg_max_null(tool_call_id, seq) AS tool_call_id, arg_max_null(tool_calls, seq) AS tool_calls
  FROM messages WHERE message_id IS NOT NULL GROUP BY thread_id, message_id
  UNION ALL
  SELECT DISTINCT thread_id, seq, message_id, ts, role, content, tool_call_id, tool_calls
  FROM messages WHERE message_id IS NULL),
notes AS (SELECT thread_id, list(fact ORDER BY seq) AS facts
          FROM (SELECT DISTINCT ON (thread_id, seq) thread_id, seq, fact FROM memory_notes WHERE fact IS NOT NULL)
          GROUP BY thread_id),
threads AS (SELECT thread_id FROM merged UNION SELECT thread_id FROM memory_notes)
SELECT t.thread_id, 0::BIGINT AS pos, 'system' AS role,
       CASE WHEN n.facts IS NULL THEN 'You are a data analyst who remembers the earlier conversation. Use the database tools: call get_database_context before writing SQL.'
            ELSE 'You are a data analyst who remembers the earlier conversation. Use the database tools: call get_database_context before writing SQL.' || chr(10) || chr(10) || '[notes to remember]' || chr(10) || '- ' || array_to_string(n.facts, chr(10) || '- ') END AS content,
       NULL::BIGINT AS seq
FROM threads t LEFT JOIN notes n USING (thread_id)
UNION ALL
SELECT thread_id, row_number() OVER (PARTITION BY thread_id ORDER BY seq)::BIGINT, role, content, seq FROM merged
