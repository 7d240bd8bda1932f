-- One row per shipment with a material and per cohort that it is in.
SELECT cohort, plant, material_description AS material, planned_qty
FROM (
    SELECT 'waiting' AS cohort, * FROM {{plans/filter_waiting}}
    UNION ALL SELECT 'inside', * FROM {{plans/filter_weighed_in_today}}
    UNION ALL SELECT 'departed', * FROM {{plans/filter_departed_today}}
)
WHERE material_description IS NOT NULL
