-- The status table of each plant in `scope`, which the including statement defines.
WITH details AS (SELECT * FROM scope LEFT JOIN {{plans/status_details}} USING (plant))
SELECT plant,
       row_number() OVER (PARTITION BY plant ORDER BY is_total, material) AS row_no,
       * EXCLUDE (plant)
FROM (
    SELECT *, false AS is_total FROM details WHERE material IS NOT NULL
    UNION ALL
    SELECT plant, 'Total',
           coalesce(sum(qty), 0)::DECIMAL(28,3),
           coalesce(sum(trucks_awaiting_weigh_in), 0)::BIGINT,
           coalesce(sum(trucks_inside), 0)::BIGINT,
           coalesce(sum(trucks_departed), 0)::BIGINT,
           true
    FROM details
    GROUP BY plant
)
