-- Per server: required tools it does not list.
WITH servers AS (SELECT DISTINCT server_seq, server FROM tool_catalog),
req(name) AS (VALUES ('get_database_context'), ('execute_query_tool')),
missing AS (
  SELECT s.server_seq, list(r.name ORDER BY r.name) AS missing
  FROM servers s, req r
  WHERE NOT EXISTS (SELECT 1 FROM tool_catalog c WHERE c.server_seq = s.server_seq AND c.name = r.name)
  GROUP BY s.server_seq)
SELECT s.server_seq, s.server, coalesce(m.missing, []::VARCHAR[]) AS missing, coalesce(len(m.missing), 0) = 0 AS ok
FROM servers s LEFT JOIN missing m USING (server_seq)
