SELECT *
FROM shipment_changes
WHERE shipment_no <> ''
QUALIFY row_number() OVER (
    PARTITION BY shipment_no ORDER BY modifiedon DESC NULLS LAST, change_id DESC) = 1
