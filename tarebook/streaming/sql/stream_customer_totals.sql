WITH shipments AS {{operators/current_versions}}
SELECT departure_date, plant, customer_name,
       count(*) AS trucks,
       coalesce(sum(planned_qty) FILTER (division = '01'), 0)::DECIMAL(28,3) AS bagged_qty,
       coalesce(sum(net_weight) FILTER (division = '02'), 0)::DECIMAL(28,3) AS bulk_qty
FROM {{operators/departures}}
WHERE division IN ('01', '02') AND plant IS NOT NULL AND customer_name IS NOT NULL
GROUP BY ALL
