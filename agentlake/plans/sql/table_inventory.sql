-- Row count of each of the twelve tables.
SELECT 'messages' AS table_name, count(*)::BIGINT AS row_count FROM messages
UNION ALL SELECT 'memory_notes', count(*) FROM memory_notes
UNION ALL SELECT 'chat_requests', count(*) FROM chat_requests
UNION ALL SELECT 'completions', count(*) FROM completions
UNION ALL SELECT 'tool_catalog', count(*) FROM tool_catalog
UNION ALL SELECT 'rpc_payloads', count(*) FROM rpc_payloads
UNION ALL SELECT 'skill_files', count(*) FROM skill_files
UNION ALL SELECT 'plan_events', count(*) FROM plan_events
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'projects', count(*) FROM projects
UNION ALL SELECT 'hr_records', count(*) FROM hr_records
UNION ALL SELECT 'service_cases', count(*) FROM service_cases
