-- Each distinct request as a [system, user] prompt.
SELECT request_id, CASE WHEN thread_id IS NULL OR thread_id = '' THEN 'default' ELSE thread_id END AS thread_id,
       [{'role': 'system', 'content': 'You are a data analyst who remembers the earlier conversation. Use the database tools: call get_database_context before writing SQL.'},
        {'role': 'user', 'content': message}] AS messages
FROM (SELECT DISTINCT ON (request_id) * FROM chat_requests)
