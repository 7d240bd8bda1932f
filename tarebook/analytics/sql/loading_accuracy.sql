SELECT plant, packerid AS packer_id,
       count(*) AS loads,
       median(net_weight::DOUBLE / planned_qty::DOUBLE) AS median_ratio,
       count(*) FILTER (net_weight > 1.01 * planned_qty::DECIMAL(28,3)) AS overloads,
       count(*) FILTER (net_weight < 0.99 * planned_qty::DECIMAL(28,3)) AS underloads,
       (sum(net_weight) - sum(planned_qty))::DECIMAL(28,3) AS excess_qty
FROM {{operators/departures}}
WHERE division = '01' AND plant IS NOT NULL AND packerid IS NOT NULL
  AND planned_qty > 0 AND net_weight > 0
GROUP BY ALL
