-- The routing index text and the number of skills in it.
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
  GROUP BY name)
SELECT 'Available skills (pick the one that fits):' || chr(10)
       || coalesce(string_agg('- ' || name || ': ' || description, chr(10) ORDER BY pos) || chr(10), '')
       || chr(10) || 'Before answering, pick the single best skill and write its name on the first line as ''SKILL: <name>''.' AS index_text,
       count(*)::BIGINT AS skills
FROM parsed
