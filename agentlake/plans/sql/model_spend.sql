-- Calls and exact cost per UTC month, model and purpose, at the price in force when each call started.
WITH prices AS (SELECT DISTINCT model, valid_from, prompt_price, completion_price FROM model_prices),
calls AS (
  SELECT c.started_at, c.model, c.purpose, c.prompt_tokens IS NULL OR c.completion_tokens IS NULL AS unmetered,
         c.prompt_tokens::DECIMAL(20, 0) * p.prompt_price + c.completion_tokens::DECIMAL(20, 0) * p.completion_price AS cost
  FROM completions c ASOF LEFT JOIN prices p ON c.model = p.model AND c.started_at >= p.valid_from)
SELECT date_trunc('month', CAST(started_at AT TIME ZONE 'UTC' AS DATE))::DATE AS month, model, purpose, count(*)::BIGINT AS calls,
       count(cost)::BIGINT AS priced, count(*) FILTER (WHERE NOT unmetered AND cost IS NULL)::BIGINT AS unpriced,
       count(*) FILTER (WHERE unmetered)::BIGINT AS unmetered, coalesce(sum(cost), 0)::DECIMAL(38, 9) AS cost
FROM calls GROUP BY 1, 2, 3
