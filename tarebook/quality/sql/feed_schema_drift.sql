SELECT json_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       json_key IN (SELECT json_key FROM {{sources/feed_keys}}) AS is_expected,
       count(*) AS records,
       count(DISTINCT response_id) AS responses,
       min(response_id) AS first_response_id
FROM {{sources/feed_entries}}
GROUP BY 1, 2
