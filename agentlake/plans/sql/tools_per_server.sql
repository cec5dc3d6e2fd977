-- Per server: catalog rows, distinct names and the names it owns after the merge.
WITH owners AS (
  SELECT name, arg_max_null(server_seq, (server_seq, pos)) AS owner_seq FROM tool_catalog
  WHERE name NOT IN ('todo_write', 'todo_update') GROUP BY name),
owned AS (SELECT owner_seq AS server_seq, count(*) AS owned FROM owners GROUP BY owner_seq)
SELECT c.server_seq, c.server, count(*)::BIGINT AS listed, count(DISTINCT c.name)::BIGINT AS distinct_names,
       coalesce(max(o.owned), 0)::BIGINT AS owned
FROM tool_catalog c LEFT JOIN owned o ON o.server_seq = c.server_seq
GROUP BY c.server_seq, c.server
