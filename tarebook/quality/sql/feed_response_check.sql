WITH absent AS (
    SELECT response_id, string_agg(json_key, ',' ORDER BY json_key) AS missing_keys
    FROM (
        SELECT response_id, unnest((SELECT list(json_key) FROM {{sources/feed_keys}})) AS json_key
        FROM {{sources/feed_arrays}}
        WHERE len(records) > 0
        EXCEPT
        SELECT response_id, json_key FROM {{sources/feed_entries}}
    )
    GROUP BY response_id
)
SELECT response_id,
       CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN records IS NULL THEN 'not_records'
            WHEN missing_keys IS NOT NULL THEN 'missing_keys'
            ELSE 'accepted' END AS verdict,
       len(records) AS record_count,
       missing_keys
FROM feed_responses
LEFT JOIN {{sources/feed_arrays}} USING (response_id)
LEFT JOIN absent USING (response_id)
