WITH details AS {{plans/fill_zero}}
SELECT row_number() OVER (ORDER BY is_total, material) AS row_no, *
FROM (
    SELECT *, false AS is_total FROM details
    UNION ALL
    SELECT 'Total',
           coalesce(sum(qty), 0)::DECIMAL(28,3),
           coalesce(sum(trucks_awaiting_weigh_in), 0)::BIGINT,
           coalesce(sum(trucks_inside), 0)::BIGINT,
           coalesce(sum(trucks_departed), 0)::BIGINT,
           true
    FROM details
)
