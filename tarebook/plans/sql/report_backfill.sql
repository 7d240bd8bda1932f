WITH days AS (SELECT DATE '2024-01-01' + range::INT AS report_date FROM range(65)),
flagged AS (
    SELECT report_date, plant, material_description AS material, planned_qty,
           coalesce(weighin_datetime::DATE > report_date, true) AS waiting,
           weighin_datetime::DATE = report_date AS inside,
           weighout_datetime::DATE = report_date AS departed
    FROM days
    JOIN {{operators/sound_shipments}}
        ON planning_datetime::DATE BETWEEN report_date - 8 AND report_date
    WHERE plant IS NOT NULL AND material_description IS NOT NULL
)
SELECT report_date, plant, material,
       coalesce(sum(planned_qty) FILTER (waiting), 0)::DECIMAL(28,3) AS qty,
       count(*) FILTER (waiting) AS trucks_awaiting_weigh_in,
       count(*) FILTER (inside) AS trucks_inside,
       count(*) FILTER (departed) AS trucks_departed
FROM flagged
WHERE waiting OR inside OR departed
GROUP BY ALL
