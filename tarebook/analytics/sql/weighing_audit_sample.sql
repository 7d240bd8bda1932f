WITH members AS (
    SELECT DISTINCT plant, departure_date, shipment_no
    FROM {{operators/departures}}
    WHERE plant IS NOT NULL AND shipment_no <> ''
)
SELECT plant, departure_date,
       (row_number() OVER (stratum ORDER BY sha256('audit:' || shipment_no)))::INT AS draw_no,
       shipment_no,
       count(*) OVER stratum AS stratum_size,
       greatest(stratum_size / 5, 1) AS sample_weight
FROM members
WINDOW stratum AS (PARTITION BY plant, departure_date)
QUALIFY draw_no <= 5
