-- One row per record and top-level key.
WITH records AS (
    SELECT response_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM {{sources/feed_arrays}}
), entries AS (
    SELECT response_id, record_no,
           generate_subscripts(json_keys(record), 1) AS position,
           unnest(json_keys(record)) AS json_key,
           unnest(json_type(record, '$.*')) AS kind,
           unnest(json_extract_string(record, '$.*')) AS text
    FROM records
)
SELECT * FROM entries
QUALIFY position = max(position) OVER (PARTITION BY response_id, record_no, json_key)
