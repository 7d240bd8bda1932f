WITH volumes AS (
    SELECT division, customer_no, sum(delivered_qty)::DECIMAL(28,3) AS qty
    FROM {{operators/departures}}
    WHERE customer_no <> ''
    GROUP BY ALL
    HAVING qty > 0
)
SELECT division, customer_no, row_number() OVER by_size AS row_no, qty,
       (sum(qty) OVER by_size)::DOUBLE / (sum(qty) OVER whole)::DOUBLE AS cumulative_share,
       CASE WHEN sum(qty) OVER by_size - qty < 0.8 * sum(qty) OVER whole THEN 'A'
            WHEN sum(qty) OVER by_size - qty < 0.95 * sum(qty) OVER whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM volumes
WINDOW whole AS (PARTITION BY division),
       by_size AS (PARTITION BY division ORDER BY qty DESC, customer_no)
