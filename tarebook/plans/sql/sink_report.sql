WITH runs(report_date, cutoff, plant) AS (
    VALUES (DATE '2024-03-04', '20240225', 'ALL'),
           (DATE '2024-03-04', '20240225', '2000'),
           (DATE '2024-03-04', '20240225', '1000'),
           (DATE '2024-03-05', '20240226', 'ALL'),
           (DATE '2024-03-05', '20240226', '2000')
), scoped AS (
    SELECT report_date, runs.plant, s.* EXCLUDE (plant),
           weighin_datetime IS NULL AS waiting,
           day(weighin_datetime) = day(report_date) AS inside,
           day(weighout_datetime) = day(report_date) AS departed
    FROM runs
    LEFT JOIN {{operators/sound_shipments}} AS s
        ON planning_date >= cutoff AND runs.plant IN ('ALL', s.plant)
), customers AS (
    SELECT report_date, plant,
           greatest(count(DISTINCT material_description) FILTER (division = '01'), 1) AS bagged,
           greatest(count(DISTINCT material_description) FILTER (division = '02'), 1) AS bulk,
           sum(net_weight) FILTER (division = '02') AS qty_bulk
    FROM scoped
    WHERE plant <> 'ALL' AND departed AND division IN ('01', '02')
      AND customer_name IS NOT NULL AND material_description IS NOT NULL
    GROUP BY report_date, plant, customer_name
)
SELECT report_date,
       if(plant = 'ALL', 'status_consolidated', 'status_by_plant') AS table_name,
       plant,
       1 + count(DISTINCT material_description) FILTER (waiting OR inside OR departed) AS row_count,
       coalesce(sum(planned_qty) FILTER (waiting AND material_description IS NOT NULL), 0)
           ::DECIMAL(28,3) AS qty_sum
FROM scoped
GROUP BY report_date, plant
UNION ALL
SELECT report_date, 'customer_deliveries', plant,
       sum(bagged * bulk)::BIGINT, coalesce(sum(bagged * qty_bulk), 0)::DECIMAL(28,3)
FROM customers
GROUP BY report_date, plant
UNION ALL
SELECT report_date, 'packer_output', plant,
       count(DISTINCT packerid), coalesce(sum(planned_qty), 0)::DECIMAL(28,3)
FROM scoped
WHERE plant <> 'ALL' AND departed AND packerid IS NOT NULL
GROUP BY report_date, plant
