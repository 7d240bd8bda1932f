WITH details AS {{plans/sum_qty_by_packer}}
SELECT *, false AS is_total FROM details
UNION ALL
SELECT plant, 'Total', sum(qty)::DECIMAL(28,3), true FROM details GROUP BY plant
