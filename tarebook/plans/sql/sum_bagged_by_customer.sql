SELECT plant, customer_name, material_description AS material,
       coalesce(sum(planned_qty), 0)::DECIMAL(28,3) AS qty
FROM {{plans/filter_departed_today}}
WHERE division = '01' AND plant || customer_name || material_description IS NOT NULL
GROUP BY ALL
