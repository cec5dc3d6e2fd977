-- Outcomes of logged tool calls per owning server ('local' for plan tools, null for unknown tools).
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
  WHERE u.c.function.name IS NOT NULL AND u.c.function.name <> ''),
owners AS (
  SELECT name, 'local' AS owner FROM (VALUES ('todo_write'), ('todo_update')) v(name)
  UNION ALL
  SELECT name, arg_max_null(server, (server_seq, pos)) FROM tool_catalog
  WHERE name NOT IN ('todo_write', 'todo_update') GROUP BY name),
results AS (SELECT thread_id, tool_call_id AS call_id, content FROM merged WHERE role = 'tool'),
per_call AS (
  SELECT c.thread_id, c.seq, c.call_pos, c.tool_name, count(r.call_id) AS results,
         count(*) FILTER (WHERE r.call_id IS NOT NULL AND (
            lower(regexp_replace(r.content, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+', '')) LIKE 'error%'
            OR starts_with(regexp_replace(r.content, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+', ''), '[registry]'))) AS errors
  FROM calls c LEFT JOIN results r ON c.thread_id = r.thread_id AND c.call_id = r.call_id
  GROUP BY c.thread_id, c.seq, c.call_pos, c.tool_name)
SELECT o.owner, count(DISTINCT p.tool_name)::BIGINT AS tools, count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE p.results > 0)::BIGINT AS paired,
       count(*) FILTER (WHERE p.results = 0)::BIGINT AS no_result,
       coalesce(sum(p.errors), 0)::BIGINT AS error_results
FROM per_call p LEFT JOIN owners o ON o.name = p.tool_name
GROUP BY o.owner
