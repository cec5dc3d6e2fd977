-- Every plan write as numbered 'todo' items.
WITH e AS (SELECT DISTINCT ON (run_id, seq) * FROM plan_events WHERE op = 'write' AND items IS NOT NULL)
SELECT run_id, seq AS write_seq, i::INTEGER AS idx, items[i] AS task, 'todo' AS status
FROM e, range(1, len(items) + 1) r(i)
