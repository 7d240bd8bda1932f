SELECT plant, customer_name, material_description AS material,
       coalesce(sum(net_weight), 0)::DECIMAL(28,3) AS qty
FROM {{plans/filter_departed_today}}
WHERE division = '02' AND plant || customer_name || material_description IS NOT NULL
GROUP BY ALL
