SELECT *, row_number() OVER (PARTITION BY truck_number ORDER BY recorded_at) AS step
FROM (
    SELECT * FROM {{tracking/usable_points}}
    QUALIFY point_id = min(point_id) OVER (PARTITION BY truck_number, recorded_at)
)
