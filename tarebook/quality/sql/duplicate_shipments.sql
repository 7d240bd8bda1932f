WITH varying AS (
    SELECT shipment_no, field
    FROM (SELECT DISTINCT * FROM {{quality/field_values}})
    GROUP BY ALL
    HAVING count(*) > 1
), counts AS (
    SELECT shipment_no, count(*) AS row_count, count(DISTINCT s) AS distinct_rows,
           max(modifiedon) AS last_modifiedon
    FROM shipments AS s
    WHERE shipment_no <> ''
    GROUP BY shipment_no
)
SELECT shipment_no, row_count, distinct_rows,
       coalesce(string_agg(field, ',' ORDER BY field), '') AS differing_fields,
       last_modifiedon
FROM counts
LEFT JOIN varying USING (shipment_no)
WHERE row_count > 1
GROUP BY ALL
