WITH shipments AS (
    SELECT * FROM shipment_changes WHERE NOT deleted AND shipment_no <> '' AND truck_number <> ''
), reported AS (
    SELECT DISTINCT shipment_no, truck_number, weighout_datetime FROM {{operators/departures}}
)
SELECT reported.*, count(point_id) AS points,
       min(recorded_at) AS first_point_at, max(recorded_at) AS last_point_at
FROM reported
LEFT JOIN {{tracking/usable_points}} AS fixes
    ON fixes.truck_number = reported.truck_number
   AND recorded_at > weighout_datetime AND recorded_at <= weighout_datetime + INTERVAL 1 HOUR
GROUP BY ALL
