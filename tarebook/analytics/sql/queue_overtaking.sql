SELECT plant, division, planning_datetime::DATE AS queue_date, shipment_no, dispatcher,
       rank() OVER (queue ORDER BY planning_datetime) AS planned_place,
       rank() OVER (queue ORDER BY weighin_datetime) AS served_place,
       served_place - planned_place AS places_lost,
       date_sub('second', planning_datetime, weighin_datetime) AS wait_seconds
FROM {{operators/sound_shipments}}
WHERE plant IS NOT NULL AND division IS NOT NULL AND weighin_datetime >= planning_datetime
WINDOW queue AS (PARTITION BY plant, division, planning_datetime::DATE)
