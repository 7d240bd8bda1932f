SELECT plant,
       row_number() OVER (
           PARTITION BY plant ORDER BY customer_name, bagged_material, bulk_material) AS row_no,
       * EXCLUDE (plant)
FROM {{plans/join_bagged_bulk}}
