-- Per model: calls, failures, error rate and successful call time.
SELECT model, count(*)::BIGINT AS calls, count(error)::BIGINT AS failed,
       count(error)::DOUBLE / count(*)::DOUBLE AS error_rate,
       avg(seconds) FILTER (WHERE error IS NULL AND seconds IS NOT NULL) AS avg_seconds,
       max(seconds) FILTER (WHERE error IS NULL AND seconds IS NOT NULL) AS max_seconds
FROM completions GROUP BY model
