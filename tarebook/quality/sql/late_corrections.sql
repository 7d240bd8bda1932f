WITH edits AS (
    SELECT DISTINCT change_id, shipment_no, modifiedon, deleted,
           NOT deleted AND weighout_date <> '' AS is_out,
           [plant, division, customer_name, material_description, packerid, planned_qty::VARCHAR,
            net_weight::VARCHAR, weighout_date, weighout_time] AS texts
    FROM shipment_changes
    WHERE shipment_no <> ''
), corrections AS (
    SELECT *, lag(texts) OVER by_age AS old_texts
    FROM edits
    WINDOW by_age AS (PARTITION BY shipment_no ORDER BY modifiedon NULLS FIRST, change_id)
    QUALIFY lag(is_out) OVER by_age AND NOT deleted
)
SELECT *
FROM (
    SELECT change_id,
           unnest(['plant', 'division', 'customer_name', 'material_description', 'packerid',
                   'planned_qty', 'net_weight', 'weighout_date', 'weighout_time']) AS field_name,
           shipment_no, modifiedon, unnest(old_texts) AS old_value, unnest(texts) AS new_value
    FROM corrections
)
WHERE old_value IS DISTINCT FROM new_value
