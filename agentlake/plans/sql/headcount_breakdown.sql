-- Headcount by each of department, position and status, null kept as a value.
SELECT 'department' AS dimension, department AS value, count(*)::BIGINT AS headcount FROM employees GROUP BY department
UNION ALL
SELECT 'position', position, count(*)::BIGINT FROM employees GROUP BY position
UNION ALL
SELECT 'status', status, count(*)::BIGINT FROM employees GROUP BY status
