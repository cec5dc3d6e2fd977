-- The skill each routing reply names.
WITH routes AS (
  SELECT call_id, request_id, nullif(regexp_extract(content, 'SKILL:[\s\x0b\x1c-\x1f\x85\p{Z}]*([a-zA-Z_]+)', 1), '') AS skill
  FROM completions WHERE purpose = 'route')
SELECT * FROM routes
