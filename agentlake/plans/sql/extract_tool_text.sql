-- Text handed back to the model for each tools/call response.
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
parts AS (
  SELECT payload_id, payload, valid,
         CASE WHEN valid AND (CASE WHEN valid THEN json_type(payload, '$.result.content') END) = 'ARRAY'
              THEN list_transform(
                     list_filter(json_extract(payload, '$.result.content')::JSON[],
                                 lambda c: json_extract_string(c, '$.type') = 'text'),
                     lambda c: coalesce(json_extract_string(c, '$.text'), ''))
              ELSE [] END AS texts
  FROM decoded WHERE method = 'tools/call')
SELECT payload_id,
       CASE WHEN payload IS NULL THEN 'null' WHEN NOT valid THEN NULL
            WHEN len(texts) > 0 THEN array_to_string(texts, chr(10)) ELSE payload END AS text,
       CASE WHEN payload IS NULL THEN 0 WHEN NOT valid THEN NULL ELSE len(texts) END::INTEGER AS text_parts,
       coalesce(NOT valid, false) AS error
FROM parts
