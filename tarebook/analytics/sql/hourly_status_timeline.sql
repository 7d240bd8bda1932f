WITH orderly AS (
    SELECT plant, planned_qty,
           date_trunc('hour', planning_datetime) AS planned_in,
           date_trunc('hour', weighin_datetime) AS entered_in,
           date_trunc('hour', weighout_datetime) AS left_in
    FROM {{operators/sound_shipments}}
    WHERE plant IS NOT NULL AND planning_datetime IS NOT NULL
      AND NOT (weighout_datetime IS NOT NULL AND weighin_datetime IS NULL)
      AND (weighin_datetime < planning_datetime OR weighout_datetime < weighin_datetime) IS NOT TRUE
), hours AS (
    SELECT DISTINCT plant, unnest([planned_in, entered_in, left_in]) AS hour_start FROM orderly
)
SELECT plant, hour_start,
       count(*) FILTER (planned_in = hour_start) AS planned,
       count(*) FILTER (entered_in = hour_start) AS weighed_in,
       count(*) FILTER (left_in = hour_start) AS departed,
       count(*) FILTER (coalesce(entered_in > hour_start, true)) AS waiting_at_end,
       coalesce(sum(planned_qty) FILTER (coalesce(entered_in > hour_start, true)), 0)
           ::DECIMAL(28,3) AS waiting_qty_at_end,
       count(*) FILTER (entered_in <= hour_start AND coalesce(left_in > hour_start, true))
           AS on_site_at_end
FROM hours
JOIN orderly USING (plant)
WHERE planned_in <= hour_start AND coalesce(left_in >= hour_start, true)
GROUP BY ALL
