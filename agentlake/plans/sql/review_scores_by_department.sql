-- Mean performance-review score per stored department.
SELECT e.department, count(*)::BIGINT AS reviews, count(DISTINCT h.employee_id)::BIGINT AS employees,
       sum(h.score)::DOUBLE / count(*)::DOUBLE AS avg_score
FROM hr_records h JOIN employees e ON e.employee_id = h.employee_id
WHERE h.kind = 'performance_review' AND h.score IS NOT NULL
GROUP BY e.department
