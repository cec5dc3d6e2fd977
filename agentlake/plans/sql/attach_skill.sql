-- System prompt of each routed request with the chosen skill document appended.
WITH f AS (SELECT dir, replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS body FROM skill_files),
p AS (SELECT dir, body, regexp_matches(body, '(?s)\A---\n(.*?)\n---') AS has_fm,
             regexp_extract(body, '(?s)\A---\n(.*?)\n---', 1) AS block FROM f),
q AS (SELECT dir, body,
        CASE WHEN has_fm THEN regexp_replace(regexp_extract(block, '(?m)^name:[\s\x0b\x1c-\x1f\x85\p{Z}]*(.+)$', 1), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') ELSE '' END AS name0,
        CASE WHEN has_fm THEN regexp_replace(regexp_extract(block, '(?m)^description:[\s\x0b\x1c-\x1f\x85\p{Z}]*(.+)$', 1), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') ELSE '' END AS description
      FROM p),
parsed AS (
  SELECT name, arg_max_null(dir, dir) AS dir, arg_max_null(description, dir) AS description,
         row_number() OVER (ORDER BY min(dir))::INTEGER AS pos, arg_max_null(body, dir) AS body
  FROM (SELECT dir, CASE WHEN name0 = '' THEN dir ELSE name0 END AS name, description, body FROM q)
  GROUP BY name),
routes AS (
  SELECT call_id, request_id, nullif(regexp_extract(content, 'SKILL:[\s\x0b\x1c-\x1f\x85\p{Z}]*([a-zA-Z_]+)', 1), '') AS skill
  FROM completions WHERE purpose = 'route')
SELECT r.call_id, r.request_id, p.name AS skill,
       CASE WHEN p.name IS NOT NULL AND p.body <> ''
            THEN 'You are a helpful data assistant. Follow the attached skill when there is one.' || chr(10) || chr(10)
                 || '[skill for this task]' || chr(10) || p.body
            ELSE 'You are a helpful data assistant. Follow the attached skill when there is one.' END AS system
FROM routes r LEFT JOIN parsed p ON p.name = r.skill
WHERE r.request_id IS NOT NULL
