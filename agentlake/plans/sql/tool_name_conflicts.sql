-- Names listed by two or more servers, the servers by first listing order, and the winner.
WITH per_server AS (SELECT name, server, min(server_seq) AS first_seq FROM tool_catalog GROUP BY name, server)
SELECT p.name, list(p.server ORDER BY p.first_seq, p.server) AS servers,
       (SELECT arg_max_null(server, (server_seq, pos)) FROM tool_catalog c WHERE c.name = p.name) AS owner
FROM per_server p GROUP BY p.name HAVING count(*) >= 2
