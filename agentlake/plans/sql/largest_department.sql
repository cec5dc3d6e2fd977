-- Non-null department with the most active employees; ties to the smallest name.
SELECT department, count(*)::BIGINT AS headcount
FROM employees WHERE status = 'ปฏิบัติงาน' AND department IS NOT NULL
GROUP BY department ORDER BY headcount DESC, department ASC LIMIT 1
