-- All employees, active employees, distinct non-null departments.
SELECT count(*)::BIGINT AS employees,
       count(*) FILTER (WHERE status = 'ปฏิบัติงาน')::BIGINT AS active,
       count(DISTINCT department)::BIGINT AS departments
FROM employees
