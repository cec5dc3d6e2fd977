-- Merged tool registry: local plan tools first and owning their names, then servers in order.
WITH local(name, local_idx) AS (VALUES ('todo_write', 1), ('todo_update', 2)),
per_name AS (
  SELECT name, count(*) AS listings, arg_max_null(server, (server_seq, pos)) AS owner,
         min((server_seq, pos)) AS first
  FROM tool_catalog GROUP BY name),
both_ AS (
  SELECT coalesce(p.name, l.name) AS name, l.local_idx, p.listings, p.owner, p.first
  FROM per_name p FULL OUTER JOIN local l ON p.name = l.name)
SELECT name, CASE WHEN local_idx IS NOT NULL THEN 'local' ELSE owner END AS owner,
       row_number() OVER (ORDER BY CASE WHEN local_idx IS NOT NULL THEN 0 ELSE 1 END, local_idx, first)::INTEGER AS first_pos,
       coalesce(listings, 0)::BIGINT AS listings
FROM both_
