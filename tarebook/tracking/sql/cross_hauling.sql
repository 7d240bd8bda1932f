WITH loads AS MATERIALIZED (
    SELECT row_number() OVER () AS load_no, *
    FROM {{operators/departures}}
    WHERE delivered_qty > 0 AND material_no <> '' AND plant IN (SELECT plant FROM plants)
),
distances AS (
    SELECT a.customer_no, b.plant, min({{tracking/distance_km}}) AS km
    FROM {{tracking/usable_locations}} AS a, plants AS b
    WHERE a.customer_no <> ''
    GROUP BY ALL
),
nearest AS (
    SELECT load_no, offer.plant AS nearest_plant, km AS nearest_km
    FROM loads
    JOIN (SELECT DISTINCT departure_date, material_no, plant FROM loads) AS offer
        USING (departure_date, material_no)
    JOIN distances ON distances.customer_no = loads.customer_no AND distances.plant = offer.plant
    QUALIFY row_number() OVER (
        PARTITION BY load_no ORDER BY km, offer.plant <> loads.plant, offer.plant) = 1
)
SELECT departure_date, division, plant, nearest_plant,
       count(*) AS loads,
       sum(delivered_qty)::DECIMAL(28,3) AS qty,
       sum(delivered_qty * km) AS tonne_km,
       sum(delivered_qty * (km - nearest_km)) AS avoidable_tonne_km
FROM loads
LEFT JOIN distances USING (customer_no, plant)
LEFT JOIN nearest USING (load_no)
GROUP BY ALL
