WITH gaps AS (
    SELECT *,
           lag(recorded_at) OVER (PARTITION BY truck_number ORDER BY recorded_at) AS before
    FROM {{tracking/usable_points}}
), numbered AS (
    SELECT *,
           count(*) FILTER (epoch(recorded_at - before) > 1800)
               OVER (PARTITION BY truck_number ORDER BY recorded_at) AS trip
    FROM gaps
)
SELECT truck_number, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
       count(*) AS points,
       max(speed_kmh) FILTER (NOT isnan(speed_kmh)) AS max_speed_kmh
FROM numbered
GROUP BY truck_number, trip
