-- Active members of the largest department.
WITH top AS (
  SELECT department FROM employees WHERE status = 'ปฏิบัติงาน' AND department IS NOT NULL
  GROUP BY department ORDER BY count(*) DESC, department ASC LIMIT 1)
SELECT employee_id, name, position, status
FROM employees WHERE status = 'ปฏิบัติงาน' AND department IN (SELECT department FROM top)
