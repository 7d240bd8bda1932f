SELECT *,
       weighout_datetime::DATE AS departure_date,
       CASE division WHEN '01' THEN planned_qty WHEN '02' THEN net_weight END AS delivered_qty
FROM {{operators/sound_shipments}}
WHERE weighout_datetime IS NOT NULL
