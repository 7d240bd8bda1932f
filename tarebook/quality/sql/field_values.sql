-- One row per shipment row and field, with the value as text.
SELECT number AS shipment_no, field, value
FROM (SELECT shipment_no AS number, COLUMNS(*)::VARCHAR FROM shipments)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (number))))
