-- Active headcount by department, then the top three employees by project value.
WITH head AS (
  SELECT department, headcount,
         row_number() OVER (ORDER BY headcount DESC, department ASC NULLS LAST)::INTEGER AS rank
  FROM (SELECT department, count(*)::BIGINT AS headcount
        FROM employees WHERE status = 'ปฏิบัติงาน' GROUP BY department)),
totals AS (
  SELECT employee_id, CAST(sum(project_value) AS DECIMAL(28,2)) AS total_value
  FROM projects WHERE employee_id IS NOT NULL AND project_value IS NOT NULL GROUP BY employee_id),
top AS (
  SELECT row_number() OVER (ORDER BY t.total_value DESC, t.employee_id ASC)::INTEGER AS rank,
         t.employee_id, e.name, e.department, t.total_value
  FROM totals t JOIN employees e ON e.employee_id = t.employee_id)
SELECT 'headcount' AS section, rank, department, headcount, NULL::BIGINT AS employee_id,
       NULL::VARCHAR AS name, NULL::DECIMAL(28,2) AS total_value FROM head
UNION ALL
SELECT 'top_value', rank, department, NULL::BIGINT, employee_id, name, total_value FROM top WHERE rank <= 3
