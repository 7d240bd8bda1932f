WITH shipments AS MATERIALIZED {{ingest/feed_ingest}},
records AS MATERIALIZED (
    SELECT *,
           material_description IS NOT NULL
               AND planning_date >= strftime(fetched_at::DATE - 8, '%Y%m%d') AS is_counted,
           is_counted AND day(weighout_datetime) = day(fetched_at) AS is_departed
    FROM {{operators/timed_shipments}}
    JOIN (SELECT response_id, fetched_at FROM feed_responses) USING (response_id)
),
totals AS (
    SELECT response_id,
           bool_or(malformed_steps <> '') AS is_malformed,
           coalesce(sum(planned_qty) FILTER (is_counted AND weighin_datetime IS NULL), 0)
               ::DECIMAL(28,3) AS qty,
           count(*) FILTER (is_counted AND weighin_datetime IS NULL) AS trucks_awaiting_weigh_in,
           count(*) FILTER (is_counted AND day(weighin_datetime) = day(fetched_at))
               AS trucks_inside,
           count(*) FILTER (is_departed) AS trucks_departed
    FROM records
    GROUP BY response_id
),
fractional AS (
    SELECT response_id
    FROM records
    WHERE is_departed AND division = '01' AND plant IN ('2000', '1000')
      AND customer_name IS NOT NULL
    GROUP BY response_id, plant, customer_name, material_description
    HAVING sum(planned_qty) % 1 <> 0
),
runs AS (
    SELECT response_id,
           row_number() OVER (ORDER BY fetched_at, response_id) AS run_no,
           CASE WHEN verdict <> 'accepted' THEN 'rejected'
                WHEN record_count = 0 THEN 'empty'
                WHEN is_malformed THEN 'malformed_time'
                WHEN response_id IN (FROM fractional) THEN 'fractional_bagged'
                ELSE 'published' END AS outcome
    FROM feed_responses
    JOIN {{quality/feed_response_check}} USING (response_id)
    LEFT JOIN totals USING (response_id)
)
SELECT runs.response_id, runs.outcome,
       shown.response_id AS shown_response_id,
       runs.run_no - coalesce(shown.run_no, 0) AS failed_runs,
       qty, trucks_awaiting_weigh_in, trucks_inside, trucks_departed
FROM runs
ASOF LEFT JOIN (FROM runs WHERE outcome = 'published') AS shown ON runs.run_no >= shown.run_no
LEFT JOIN totals ON totals.response_id = shown.response_id
