WITH stays AS (
    SELECT truck_number, shipment_no, weighin_datetime AS entered, weighout_datetime AS exited
    FROM {{operators/sound_shipments}}
    WHERE truck_number <> '' AND shipment_no <> '' AND weighout_datetime > weighin_datetime
)
SELECT truck_number, a.shipment_no AS shipment_a, b.shipment_no AS shipment_b,
       max(date_sub('second', greatest(a.entered, b.entered), least(a.exited, b.exited)))
           AS overlap_seconds
FROM stays AS a
JOIN stays AS b USING (truck_number)
WHERE a.shipment_no < b.shipment_no AND a.entered < b.exited AND b.entered < a.exited
GROUP BY ALL
