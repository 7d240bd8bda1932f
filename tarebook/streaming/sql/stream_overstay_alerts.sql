WITH shipments AS {{operators/current_versions}},
stays AS (
    SELECT *, coalesce(weighout_datetime, (SELECT max(received_at) FROM shipment_changes)) AS until
    FROM {{operators/sound_shipments}}
)
SELECT shipment_no, plant, truck_number, weighin_datetime,
       weighout_datetime IS NULL AS still_inside,
       date_sub('second', weighin_datetime, until) AS stay_seconds
FROM stays
WHERE stay_seconds > 14400
