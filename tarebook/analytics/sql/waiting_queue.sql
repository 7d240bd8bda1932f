SELECT plant, material_description AS material, shipment_no, truck_number, planning_datetime,
       planned_qty,
       rank() OVER queue AS queue_place,
       coalesce(sum(planned_qty) OVER (queue GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           ::DECIMAL(28,3) AS qty_ahead,
       date_sub('second', planning_datetime, TIMESTAMP '2024-03-05 14:30:00') AS waited_seconds
FROM {{plans/filter_waiting}}
WHERE plant IS NOT NULL AND material_description IS NOT NULL
WINDOW queue AS (PARTITION BY plant, material_description ORDER BY planning_datetime NULLS LAST)
