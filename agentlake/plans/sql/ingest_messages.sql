-- Distinct valid message rows: keys present, known role, tool rows answer a call, calls only on assistant rows.
SELECT DISTINCT ON (thread_id, seq) *
FROM messages
WHERE thread_id IS NOT NULL AND seq IS NOT NULL AND ts IS NOT NULL
  AND role IN ('system', 'user', 'assistant', 'tool')
  AND NOT (role = 'tool' AND tool_call_id IS NULL)
  AND NOT (role <> 'assistant' AND coalesce(len(tool_calls), 0) > 0)
