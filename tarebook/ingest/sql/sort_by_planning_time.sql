SELECT row_number() OVER (ORDER BY planning_datetime NULLS LAST, shipment_no NULLS LAST) AS row_no,
       planning_datetime, shipment_no
FROM {{operators/sound_shipments}}
