-- The ten employees with the smallest ids, all columns.
SELECT * FROM employees ORDER BY employee_id LIMIT 10
