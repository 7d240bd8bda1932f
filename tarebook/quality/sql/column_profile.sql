WITH counted AS (SELECT field, value, count(*) AS n FROM {{quality/field_values}} GROUP BY ALL)
SELECT field AS column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
       count(value) AS distinct_count,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM {{sources/feed_keys}}
LEFT JOIN counted USING (field)
GROUP BY field
