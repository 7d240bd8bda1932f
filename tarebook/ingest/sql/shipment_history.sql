WITH versions AS (
    SELECT *, try_cast(modifiedon AS TIMESTAMP) AS valid_from
    FROM shipment_changes
    WHERE shipment_no <> ''
      AND strftime(valid_from, '%Y-%m-%d %H:%M:%S') = modifiedon
      AND year(valid_from) BETWEEN 1 AND 9999
    QUALIFY row_number() OVER (PARTITION BY shipment_no, modifiedon ORDER BY change_id DESC) = 1
)
SELECT shipment_no,
       (row_number() OVER by_time)::INT AS version_no,
       change_id, valid_from,
       lead(valid_from) OVER by_time AS valid_to,
       valid_to IS NULL AND NOT deleted AS is_current,
       deleted, plant, material_description, planned_qty, net_weight
FROM versions
WINDOW by_time AS (PARTITION BY shipment_no ORDER BY valid_from)
