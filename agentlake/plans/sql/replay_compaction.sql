-- Every point where the memory rule (threshold 12, keep 4) compacts a thread's history.
WITH RECURSIVE merged AS (
  SELECT thread_id, min(seq) AS seq, arg_max_null(message_id, seq) AS message_id, arg_max_null(ts, seq) AS ts,
         arg_max_null(role, seq) AS role, arg_max_null(content, seq) AS content,
         arg_max_null(tool_call_id, seq) AS tool_call_id, arg_max_null(tool_calls, seq) AS tool_calls
  FROM messages WHERE message_id IS NOT NULL GROUP BY thread_id, message_id
  UNION ALL
  SELECT DISTINCT thread_id, seq, message_id, ts, role, content, tool_call_id, tool_calls
  FROM messages WHERE message_id IS NULL),
pos AS (SELECT thread_id, seq, row_number() OVER (PARTITION BY thread_id ORDER BY seq) AS c,
               coalesce(role = 'assistant' AND coalesce(len(tool_calls), 0) = 0, false) AS is_answer
        FROM merged WHERE role IS NULL OR role <> 'system'),
ans AS (SELECT thread_id, seq, c FROM pos WHERE is_answer),
fires(thread_id, fire_no, seq, c, before) AS (
  SELECT thread_id, 1, arg_min(seq, c), min(c), min(c) FROM ans WHERE c >= 12 GROUP BY thread_id
  UNION ALL
  SELECT f.thread_id, f.fire_no + 1, a.seq, a.c, a.c - f.c + 5
  FROM fires f JOIN ans a ON a.thread_id = f.thread_id
   AND a.c = (SELECT min(a2.c) FROM ans a2 WHERE a2.thread_id = f.thread_id AND a2.c >= f.c + 7))
SELECT thread_id, fire_no::INTEGER AS fire_no, seq, before::BIGINT AS messages_before, 5::BIGINT AS messages_after
FROM fires
