SELECT plant, customer_name,
       coalesce(bagged_material, '') AS bagged_material,
       coalesce(qty_bagged::VARCHAR, '') AS qty_bagged,
       coalesce(bulk_material, '') AS bulk_material,
       coalesce(rtrim(rtrim(qty_bulk::VARCHAR, '0'), '.'), '') AS qty_bulk
FROM {{plans/join_bagged_bulk}}
