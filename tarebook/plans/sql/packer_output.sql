SELECT plant, row_number() OVER (PARTITION BY plant ORDER BY packer_id) AS row_no, packer_id, qty
FROM {{plans/sum_qty_by_packer}}
WHERE plant IN ('2000', '1000')
