WITH loads AS (
    SELECT *, date_trunc('month', departure_date)::DATE AS month_start,
           material_description AS material
    FROM {{operators/departures}}
)
SELECT grouping(month_start, plant, distribution_channel, material)::INT AS total_level,
       month_start, plant, distribution_channel, material,
       count(*) AS trucks,
       coalesce(sum(planned_qty) FILTER (division = '01'), 0)::DECIMAL(28,3) AS bagged_qty,
       coalesce(sum(net_weight) FILTER (division = '02'), 0)::DECIMAL(28,3) AS bulk_qty
FROM loads
GROUP BY CUBE (month_start, plant, distribution_channel, material)
