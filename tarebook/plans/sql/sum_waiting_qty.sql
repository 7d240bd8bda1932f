SELECT material_description AS material, coalesce(sum(planned_qty), 0)::DECIMAL(28,3) AS qty
FROM {{plans/filter_waiting}}
WHERE material_description IS NOT NULL
GROUP BY ALL
