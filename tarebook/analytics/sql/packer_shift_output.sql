WITH output AS (
    SELECT plant,
           time_bucket(INTERVAL 8 HOUR, weighout_datetime, INTERVAL 6 HOUR) AS shift_start,
           packerid AS packer_id,
           count(*) AS trucks,
           coalesce(sum(planned_qty), 0)::DECIMAL(28,3) AS qty
    FROM {{operators/departures}}
    WHERE plant IS NOT NULL AND packerid IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       qty::DOUBLE / nullif(sum(qty) OVER shift, 0)::DOUBLE AS qty_share,
       (rank() OVER (shift ORDER BY qty DESC))::INT AS packer_rank
FROM output
WINDOW shift AS (PARTITION BY plant, shift_start)
