WITH shipments AS (SELECT * FROM shipment_changes WHERE NOT deleted AND shipment_no <> ''),
first_reports AS (
    SELECT * FROM {{operators/departures}}
    QUALIFY row_number() OVER (PARTITION BY shipment_no ORDER BY change_id) = 1
)
SELECT plant, packerid AS packer_id, date_trunc('hour', weighout_datetime) AS hour_start,
       count(*) AS trucks, coalesce(sum(planned_qty), 0)::DECIMAL(28,3) AS qty
FROM first_reports
WHERE plant IS NOT NULL AND packerid IS NOT NULL
GROUP BY ALL
