WITH shipments AS {{sources/fetched_shipments}}
SELECT if(malformed_steps = '', 'store', 'quarantine') AS destination, planning_date, plant,
       count(*) AS records,
       coalesce(sum(planned_qty), 0)::DECIMAL(28,3) AS planned_qty,
       coalesce(sum(net_weight), 0)::DECIMAL(28,3) AS net_weight
FROM {{operators/timed_shipments}}
GROUP BY ALL
