-- Per employee: HR record counts by kind, mean review score, project count and value.
WITH r AS (
  SELECT employee_id,
    count(*) FILTER (WHERE kind = 'performance_review') AS reviews,
    count(*) FILTER (WHERE kind = 'skill') AS skills,
    count(*) FILTER (WHERE kind = 'training') AS trainings,
    count(*) FILTER (WHERE kind = 'certification') AS certifications,
    count(*) FILTER (WHERE kind = 'education') AS educations,
    count(*) FILTER (WHERE kind = 'position_history') AS position_changes,
    sum(score) FILTER (WHERE kind = 'performance_review') AS s,
    count(score) FILTER (WHERE kind = 'performance_review') AS n
  FROM hr_records GROUP BY employee_id),
p AS (SELECT employee_id, count(*) AS projects, sum(project_value) AS project_value
      FROM projects GROUP BY employee_id)
SELECT e.employee_id, e.department,
  coalesce(r.reviews, 0)::BIGINT AS reviews, coalesce(r.skills, 0)::BIGINT AS skills,
  coalesce(r.trainings, 0)::BIGINT AS trainings, coalesce(r.certifications, 0)::BIGINT AS certifications,
  coalesce(r.educations, 0)::BIGINT AS educations, coalesce(r.position_changes, 0)::BIGINT AS position_changes,
  CASE WHEN r.n > 0 THEN r.s::DOUBLE / r.n::DOUBLE END AS avg_review_score,
  coalesce(p.projects, 0)::BIGINT AS projects,
  CAST(coalesce(p.project_value, 0) AS DECIMAL(28,2)) AS project_value
FROM employees e LEFT JOIN r USING (employee_id) LEFT JOIN p USING (employee_id)
