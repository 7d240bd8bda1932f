WITH volumes AS (
    SELECT plant, division, date_trunc('month', departure_date)::DATE AS month_start, customer_name,
           count(*) AS trucks, coalesce(sum(delivered_qty), 0)::DECIMAL(28,3) AS qty
    FROM {{operators/departures}}
    WHERE division IN ('01', '02') AND plant IS NOT NULL AND customer_name IS NOT NULL
    GROUP BY ALL
)
SELECT plant, division, month_start, customer_name,
       (rank() OVER (PARTITION BY plant, division, month_start ORDER BY qty DESC))::INT
           AS customer_rank,
       trucks, qty
FROM volumes
QUALIFY customer_rank <= 10
