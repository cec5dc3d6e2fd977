-- Per run: items done, doing and other, and whether the plan finished.
WITH e AS (SELECT DISTINCT ON (run_id, seq) * FROM plan_events),
w AS (SELECT run_id, max(seq) AS write_seq, arg_max_null(items, seq) AS items, arg_max_null(thread_id, seq) AS thread_id
      FROM e WHERE op = 'write' GROUP BY run_id),
u AS (SELECT e.run_id, e.seq, e.status,
             CASE WHEN e.idx >= 1 AND e.idx <= coalesce(len(w.items), 0) THEN e.idx
                  WHEN e.idx = 0 AND coalesce(len(w.items), 0) >= 1 THEN 1 END AS t
      FROM e JOIN w ON e.run_id = w.run_id WHERE e.op = 'update' AND e.seq > w.write_seq),
l AS (SELECT run_id, t AS idx, arg_max_null(status, seq) AS status FROM u WHERE t IS NOT NULL GROUP BY run_id, t),
it AS (SELECT run_id, i::INTEGER AS idx, items[i] AS task FROM (SELECT * FROM w WHERE items IS NOT NULL), range(1, len(items) + 1) r(i)),
final AS (SELECT it.run_id, it.idx, it.task, CASE WHEN l.idx IS NULL THEN 'todo' ELSE l.status END AS status
          FROM it LEFT JOIN l ON it.run_id = l.run_id AND it.idx = l.idx)
SELECT f.run_id, w.thread_id, count(*)::BIGINT AS items,
       count(*) FILTER (WHERE f.status = 'done')::BIGINT AS done,
       count(*) FILTER (WHERE f.status = 'doing')::BIGINT AS doing,
       (count(*) - count(*) FILTER (WHERE f.status = 'done') - count(*) FILTER (WHERE f.status = 'doing'))::BIGINT AS other,
       count(*) = count(*) FILTER (WHERE f.status = 'done') AS all_done
FROM final f JOIN w ON w.run_id = f.run_id GROUP BY f.run_id, w.thread_id
