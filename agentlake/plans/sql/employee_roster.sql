-- Active staff (status exactly as stored), all five columns.
SELECT employee_id, name, department, position, status
FROM employees
WHERE status = 'ปฏิบัติงาน'
