WITH shipments AS (SELECT DISTINCT * FROM shipment_changes WHERE shipment_no <> ''),
versions AS (
    SELECT *,
           weighout_datetime::DATE AS departure_date,
           min(received_at) OVER (
               PARTITION BY shipment_no ORDER BY modifiedon DESC NULLS LAST, change_id DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS outdated_at
    FROM {{operators/timed_shipments}}
), flagged AS (
    SELECT departure_date, plant, planned_qty,
           outdated_at IS NULL AS is_final,
           received_at < departure_date + 1
               AND (is_final OR outdated_at >= departure_date + 1) AS is_reported
    FROM versions
    WHERE NOT deleted AND malformed_steps = '' AND plant IS NOT NULL AND departure_date IS NOT NULL
)
SELECT departure_date, plant,
       count(*) FILTER (is_reported) AS reported_trucks,
       coalesce(sum(planned_qty) FILTER (is_reported), 0)::DECIMAL(28,3) AS reported_qty,
       count(*) FILTER (is_final) AS final_trucks,
       coalesce(sum(planned_qty) FILTER (is_final), 0)::DECIMAL(28,3) AS final_qty
FROM flagged
WHERE is_reported OR is_final
GROUP BY ALL
