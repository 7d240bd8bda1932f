SELECT departure_date, plant, customer_name, division, material_description AS material,
       count(*) AS trucks,
       coalesce(sum(delivered_qty), 0)::DECIMAL(28,3) AS qty,
       count(*) - count(delivered_qty) AS trucks_without_qty
FROM {{operators/departures}}
WHERE division IN ('01', '02') AND plant || customer_name || material_description IS NOT NULL
GROUP BY ALL
