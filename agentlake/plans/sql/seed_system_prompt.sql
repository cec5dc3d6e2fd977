-- The system prompt goes only to the first request of a thread that has no history.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, message,
                  CASE WHEN thread_id IS NULL OR thread_id = '' THEN 'default' ELSE thread_id END AS thread_id
           FROM chat_requests),
o AS (SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY received_at, request_id) AS k FROM r),
s AS (SELECT request_id, thread_id, message,
             k = 1 AND thread_id NOT IN (SELECT DISTINCT thread_id FROM messages) AS seeded FROM o)
SELECT request_id, thread_id, seeded,
       CASE WHEN seeded THEN [{'role': 'system', 'content': 'You are a data analyst who remembers the earlier conversation. Use the database tools: call get_database_context before writing SQL.'},
                              {'role': 'user', 'content': message}]
            ELSE [{'role': 'user', 'content': message}] END AS messages
FROM s
