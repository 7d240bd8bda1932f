SELECT plant, material_description AS material,
       count(*) AS trucks,
       count(*) FILTER (weighin_datetime < DATE '2024-03-05') AS trucks_from_earlier_days,
       coalesce(sum(planned_qty), 0)::DECIMAL(28,3) AS planned_qty,
       max(date_sub('second', weighin_datetime, TIMESTAMP '2024-03-05 14:30:00'))
           AS longest_stay_seconds
FROM {{operators/recent_shipments}}
WHERE plant IS NOT NULL AND material_description IS NOT NULL
  AND weighin_datetime <= TIMESTAMP '2024-03-05 14:30:00'
  AND coalesce(weighout_datetime > TIMESTAMP '2024-03-05 14:30:00', true)
GROUP BY ALL
