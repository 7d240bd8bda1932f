WITH track AS {{tracking/track}},
hops AS (
    SELECT b.point_id, {{tracking/distance_km}} AS km,
           epoch(b.recorded_at - a.recorded_at) AS seconds,
           seconds > 1800 OR km / (seconds / 3600) > 150 AS rejected
    FROM track AS a
    JOIN track AS b ON a.truck_number = b.truck_number AND a.step + 1 = b.step
)
SELECT truck_number, recorded_at::DATE AS track_date, count(*) AS points,
       coalesce(sum(km) FILTER (NOT rejected), 0) AS distance_km,
       count(*) FILTER (rejected) AS rejected_hops
FROM track
LEFT JOIN hops USING (point_id)
GROUP BY ALL
