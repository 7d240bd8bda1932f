SELECT plant, customer_name,
       bagged.material AS bagged_material,
       if(bagged.material IS NULL, 0, qty_bagged) AS qty_bagged,
       bulk.material AS bulk_material,
       bulk.qty AS qty_bulk
FROM {{plans/cast_exact_integer}} AS bagged
FULL JOIN {{plans/sum_bulk_by_customer}} AS bulk USING (plant, customer_name)
