WITH shipments AS {{operators/current_versions}}
SELECT departure_date, plant, material_description AS material,
       count(*) AS trucks,
       coalesce(sum(planned_qty), 0)::DECIMAL(28,3) AS planned_qty,
       coalesce(sum(net_weight), 0)::DECIMAL(28,3) AS net_weight
FROM {{operators/departures}}
WHERE plant IS NOT NULL AND material_description IS NOT NULL
GROUP BY ALL
