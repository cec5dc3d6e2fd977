-- Every customer's cases numbered by opening time, then case id.
SELECT customer_id,
  row_number() OVER (PARTITION BY customer_id ORDER BY opened_at, case_id)::BIGINT AS case_no,
  case_id, opened_at, closed_at, channel, category, priority, status, subject
FROM service_cases
