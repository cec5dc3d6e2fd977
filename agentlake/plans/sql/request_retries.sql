-- Messages sent again to the same thread under new request ids.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, message,
                  CASE WHEN thread_id IS NULL OR thread_id = '' THEN 'default' ELSE thread_id END AS thread_id
           FROM chat_requests),
g AS (SELECT thread_id, message, count(*) AS requests, arg_min(request_id, (received_at, request_id)) AS first_request_id,
             min(received_at) AS first_at, max(received_at) AS last_at
      FROM r WHERE message IS NOT NULL GROUP BY thread_id, message)
SELECT thread_id, message, first_request_id, requests::BIGINT AS requests,
       trunc((epoch_us(last_at) - epoch_us(first_at)) / 1000)::BIGINT AS span_ms
FROM g WHERE requests >= 2
