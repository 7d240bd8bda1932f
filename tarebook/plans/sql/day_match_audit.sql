SELECT history_days, cutoff, plant,
       count(*) FILTER (weighin_datetime IS NULL) AS waiting,
       count(*) FILTER (day(weighin_datetime) = 5) AS inside_by_day,
       count(*) FILTER (weighin_datetime::DATE = DATE '2024-03-05') AS inside_by_date,
       count(*) FILTER (day(weighout_datetime) = 5) AS departed_by_day,
       count(*) FILTER (weighout_datetime::DATE = DATE '2024-03-05') AS departed_by_date
FROM (VALUES (8, '20240226'), (29, '20240205'), (64, '20240101')) AS lookbacks(history_days, cutoff)
JOIN {{operators/sound_shipments}} ON planning_date >= cutoff
WHERE plant IS NOT NULL
GROUP BY ALL
