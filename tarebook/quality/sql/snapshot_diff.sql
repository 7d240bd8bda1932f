WITH old_side AS (
    SELECT * FROM shipments WHERE shipment_no <> '' AND planning_date >= '20240226'
), new_side AS (
    SELECT * FROM {{sources/fetched_shipments}}
    WHERE shipment_no <> '' AND planning_date >= '20240226'
), old_values AS (
    WITH shipments AS (FROM old_side) SELECT * FROM {{quality/field_values}}
), new_values AS (
    WITH shipments AS (FROM new_side) SELECT * FROM {{quality/field_values}}
), differing AS (
    SELECT shipment_no, string_agg(DISTINCT field, ',' ORDER BY field) AS fields
    FROM ((FROM old_values EXCEPT FROM new_values) UNION (FROM new_values EXCEPT FROM old_values))
    GROUP BY shipment_no
)
SELECT shipment_no,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       if(change_kind = 'changed', fields, NULL) AS changed_fields,
       coalesce(was, 0) AS old_rows,
       coalesce(now, 0) AS new_rows
FROM differing
LEFT JOIN (SELECT shipment_no, count(*) AS was FROM old_side GROUP BY ALL) USING (shipment_no)
LEFT JOIN (SELECT shipment_no, count(*) AS now FROM new_side GROUP BY ALL) USING (shipment_no)
