WITH waiting AS (
    SELECT DISTINCT shipment_no, plant, truck_number
    FROM {{plans/filter_waiting}}
    WHERE shipment_no || plant || truck_number IS NOT NULL
), last_seen AS (
    SELECT *
    FROM {{tracking/usable_points}}
    WHERE greatest(recorded_at, received_at) <= TIMESTAMP '2024-03-05 14:30:00'
    QUALIFY row_number() OVER (PARTITION BY truck_number ORDER BY recorded_at DESC, point_id) = 1
)
SELECT waiting.*, point_id, recorded_at,
       date_sub('second', recorded_at, TIMESTAMP '2024-03-05 14:30:00') AS age_seconds,
       if(a.latitude + b.latitude IS NULL, NULL, {{tracking/distance_km}}) AS distance_km
FROM waiting
LEFT JOIN last_seen AS a USING (truck_number)
LEFT JOIN plants AS b USING (plant)
