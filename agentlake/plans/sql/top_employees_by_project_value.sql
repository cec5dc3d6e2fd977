-- Top five employees by exact summed project value, ties by employee id.
WITH totals AS (
  SELECT employee_id, CAST(sum(project_value) AS DECIMAL(28,2)) AS total_value
  FROM projects WHERE employee_id IS NOT NULL AND project_value IS NOT NULL
  GROUP BY employee_id),
ranked AS (
  SELECT row_number() OVER (ORDER BY t.total_value DESC, t.employee_id ASC)::INTEGER AS rank,
         t.employee_id, e.name, e.department, t.total_value
  FROM totals t JOIN employees e ON e.employee_id = t.employee_id)
SELECT * FROM ranked WHERE rank <= 5
