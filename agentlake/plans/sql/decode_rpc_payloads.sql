-- First JSON payload of each plain-JSON or server-sent-events body, and whether it is an object.
WITH decoded AS (
  SELECT payload_id, server, method, payload,
         CASE WHEN payload IS NULL THEN NULL ELSE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END END AS valid
  FROM (
    SELECT payload_id, server, method,
      CASE WHEN body IS NULL OR t = '' THEN NULL
           WHEN starts_with(t, '{') THEN t
           ELSE list_filter(
                  list_transform(string_split_regex(t, '\r\n|\r|\n'),
                    lambda l: CASE WHEN starts_with(regexp_replace(l, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 'data:')
                                   THEN regexp_replace(substr(regexp_replace(l, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 6), '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') END),
                  lambda d: d IS NOT NULL AND d <> '' AND d <> '[DONE]')[1] END AS payload
    FROM (SELECT *, regexp_replace(body, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t FROM rpc_payloads)))
SELECT payload_id, method, payload, valid FROM decoded
