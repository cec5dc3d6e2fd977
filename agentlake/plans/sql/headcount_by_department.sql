-- Active headcount per stored department, ranked largest first.
SELECT department, headcount,
       row_number() OVER (ORDER BY headcount DESC, department ASC NULLS LAST)::INTEGER AS rank
FROM (SELECT department, count(*)::BIGINT AS headcount
      FROM employees WHERE status = 'ปฏิบัติงาน' GROUP BY department)
