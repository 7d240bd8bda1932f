WITH shipments AS {{operators/current_versions}}
SELECT shipment_no, change_id,
       CASE WHEN malformed_steps <> '' THEN 'malformed'
            WHEN weighout_datetime IS NOT NULL THEN 'departed'
            WHEN weighin_datetime IS NOT NULL THEN 'inside'
            ELSE 'waiting' END AS stage,
       CASE stage WHEN 'departed' THEN weighout_datetime
                  WHEN 'inside' THEN weighin_datetime
                  WHEN 'waiting' THEN planning_datetime END AS stage_since,
       plant, material_description, planned_qty, net_weight
FROM {{operators/timed_shipments}}
