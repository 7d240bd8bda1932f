WITH records AS (
    SELECT response_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS r
    FROM {{sources/feed_arrays}}
    JOIN {{quality/feed_response_check}} USING (response_id)
    WHERE verdict = 'accepted'
)
SELECT response_id,
       record_no::INT AS record_no,
       r ->> 'shp_shipment_no' AS shipment_no,
       r ->> 'shp_plant' AS plant,
       r ->> 'shp_division' AS division,
       r ->> 'shp_distribution_channel' AS distribution_channel,
       r ->> 'shp_customer_no' AS customer_no,
       r ->> 'shp_customer_name' AS customer_name,
       r ->> 'shp_material_no' AS material_no,
       r ->> 'shp_material_description' AS material_description,
       r ->> 'shp_truck_number' AS truck_number,
       r ->> 'shp_driver_code' AS driver_code,
       r ->> 'shp_driver_name' AS driver_name,
       r ->> 'shp_packerid' AS packerid,
       r ->> 'shp_dispatcher' AS dispatcher,
       try_cast(r ->> 'shp_planned_qty' AS DECIMAL(18,3)) AS planned_qty,
       try_cast(r ->> 'shp_weighin' AS DECIMAL(18,3)) AS weighin,
       try_cast(r ->> 'shp_weighout' AS DECIMAL(18,3)) AS weighout,
       try_cast(r ->> 'shp_net_weight' AS DECIMAL(18,3)) AS net_weight,
       r ->> 'shp_planning_date' AS planning_date,
       r ->> 'shp_planning_time' AS planning_time,
       r ->> 'shp_weighin_date' AS weighin_date,
       r ->> 'shp_weighin_time' AS weighin_time,
       r ->> 'shp_weighout_date' AS weighout_date,
       r ->> 'shp_weighout_time' AS weighout_time,
       r ->> 'createdon' AS createdon,
       r ->> 'shp_name' AS name,
       r ->> 'modifiedon' AS modifiedon
FROM records
