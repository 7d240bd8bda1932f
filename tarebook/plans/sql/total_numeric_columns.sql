SELECT plant, 'Total' AS material, coalesce(sum(planned_qty), 0)::DECIMAL(28,3) AS qty
FROM {{plans/filter_waiting}}
WHERE plant IS NOT NULL AND material_description IS NOT NULL
GROUP BY plant
