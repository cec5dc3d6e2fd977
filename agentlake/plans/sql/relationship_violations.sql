-- Child rows, null keys and orphan rows for each declared relationship.
SELECT 'projects' AS child_table, 'employee_id' AS child_column, 'employees' AS parent_table,
  'employee_id' AS parent_column, count(*)::BIGINT AS child_rows,
  count(*) FILTER (WHERE c.employee_id IS NULL)::BIGINT AS null_keys,
  count(*) FILTER (WHERE c.employee_id IS NOT NULL AND c.employee_id NOT IN (SELECT employee_id FROM employees))::BIGINT AS orphan_rows
FROM projects c
UNION ALL
SELECT 'hr_records', 'employee_id', 'employees', 'employee_id', count(*),
  count(*) FILTER (WHERE c.employee_id IS NULL),
  count(*) FILTER (WHERE c.employee_id IS NOT NULL AND c.employee_id NOT IN (SELECT employee_id FROM employees))
FROM hr_records c
UNION ALL
SELECT 'service_cases', 'assigned_to', 'employees', 'employee_id', count(*),
  count(*) FILTER (WHERE c.assigned_to IS NULL),
  count(*) FILTER (WHERE c.assigned_to IS NOT NULL AND c.assigned_to NOT IN (SELECT employee_id FROM employees))
FROM service_cases c
UNION ALL
SELECT 'employees', 'manager_id', 'employees', 'employee_id', count(*),
  count(*) FILTER (WHERE c.manager_id IS NULL),
  count(*) FILTER (WHERE c.manager_id IS NOT NULL AND c.manager_id NOT IN (SELECT employee_id FROM employees))
FROM employees c
UNION ALL
SELECT 'completions', 'request_id', 'chat_requests', 'request_id', count(*),
  count(*) FILTER (WHERE c.request_id IS NULL),
  count(*) FILTER (WHERE c.request_id IS NOT NULL AND c.request_id NOT IN (SELECT request_id FROM chat_requests))
FROM completions c
