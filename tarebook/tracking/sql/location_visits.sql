WITH marked AS (
    SELECT *,
           coalesce(step - lag(step) OVER stay > 1
                    OR epoch(recorded_at - lag(recorded_at) OVER stay) > 1800, true) AS arrives
    FROM {{tracking/track_in_locations}}
    WINDOW stay AS (PARTITION BY truck_number, location_id ORDER BY step)
), numbered AS (
    SELECT *, sum(arrives::INT) OVER (PARTITION BY truck_number, location_id ORDER BY step) AS visit
    FROM marked
)
SELECT truck_number, location_id, min(recorded_at) AS arrived_at, max(recorded_at) AS left_at,
       date_sub('second', arrived_at, left_at) AS dwell_seconds, count(*) AS points, location_kind
FROM numbered
GROUP BY truck_number, location_id, location_kind, visit
