WITH shipments AS MATERIALIZED {{sources/fetched_shipments}},
status AS (
    SELECT 1 AS section_no, * FROM {{plans/status_consolidated}}
    UNION ALL
    SELECT if(plant = '2000', 2, 3), * EXCLUDE (plant) FROM {{plans/status_by_plant}}
)
SELECT section_no, row_no,
       trim(material, ' ') AS cell_1,
       if(qty = 0, '', rtrim(rtrim(qty::VARCHAR, '0'), '.')) AS cell_2,
       ltrim(trucks_awaiting_weigh_in::VARCHAR, '0') AS cell_3,
       ltrim(trucks_inside::VARCHAR, '0') AS cell_4,
       ltrim(trucks_departed::VARCHAR, '0') AS cell_5
FROM status
UNION ALL
SELECT if(plant = '2000', 4, 5), row_no,
       trim(customer_name, ' '),
       coalesce(trim(bagged_material, ' '), ''),
       if(qty_bagged <> 0, qty_bagged::VARCHAR, ''),
       coalesce(trim(bulk_material, ' '), ''),
       if(qty_bulk <> 0, rtrim(rtrim(qty_bulk::VARCHAR, '0'), '.'), '')
FROM {{plans/customer_deliveries}}
UNION ALL
SELECT if(plant = '2000', 6, 7), row_no,
       trim(packer_id, ' '), rtrim(rtrim(qty::VARCHAR, '0'), '.'), NULL, NULL, NULL
FROM {{plans/packer_output}}
