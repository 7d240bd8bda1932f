WITH flagged AS (
    SELECT material_description IS NOT NULL AS in_consolidated,
           coalesce(plant IN ('2000', '1000'), false) AS listed,
           in_consolidated AND listed AS in_plant_status,
           in_plant_status AND customer_name IS NOT NULL
               AND coalesce(division IN ('01', '02'), false) AS in_customers,
           listed AND packerid IS NOT NULL AS in_packers,
           planned_qty, net_weight
    FROM {{plans/filter_departed_today}}
)
SELECT in_consolidated, in_plant_status, in_customers, in_packers,
       count(*) AS trucks,
       coalesce(sum(planned_qty), 0)::DECIMAL(28,3) AS planned_qty,
       coalesce(sum(net_weight), 0)::DECIMAL(28,3) AS net_weight
FROM flagged
GROUP BY ALL
