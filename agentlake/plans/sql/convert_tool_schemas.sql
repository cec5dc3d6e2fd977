-- One function spec per tool listed in a valid tools/list payload.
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
    FROM (SELECT *, regexp_replace(body, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t FROM rpc_payloads))),
listed AS (
  SELECT payload_id, server, json_extract(payload, '$.result.tools')::JSON[] AS tools
  FROM decoded WHERE method = 'tools/list' AND (CASE WHEN valid THEN json_type(payload, '$.result.tools') END) = 'ARRAY')
SELECT payload_id, server, i::INTEGER AS pos, json_extract_string(tools[i], '$.name') AS name,
       coalesce(json_extract_string(tools[i], '$.description'), '') AS description,
       CASE WHEN json_type(tools[i], '$.inputSchema') IS NULL OR json_type(tools[i], '$.inputSchema') = 'NULL'
            THEN '{"type":"object","properties":{}}' ELSE json_extract(tools[i], '$.inputSchema')::VARCHAR END AS parameters
FROM listed, range(1, len(tools) + 1) r(i)
